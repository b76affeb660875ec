"""Jobs over the trip table: counts, histograms, selections and time slices."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockwise import storage, tables
from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators import calendar, counts, quality, records
from dockwise.plans._sql import DISTINCT_MOVEMENTS, LOCAL_TS, TIME_TEXT, UNPLUG_INSTANT


def trip_count(spark: SparkSession, root: str, user_type: int | None = None) -> DataFrame:
    """Distinct trips per export month, optionally of one user type."""
    return counts.trip_count(tables.movements(spark, root), user_type)


TRIP_COUNT_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT file_month, count(*)::BIGINT AS n_trips FROM m GROUP BY file_month"""


def trips_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips per (file_month, user_type) that occurs."""
    return counts.trips_by_user_type(tables.movements(spark, root))


TRIPS_BY_USER_TYPE_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT file_month, user_type, count(*)::BIGINT AS n_trips FROM m GROUP BY ALL"""


def trips_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Per export month, seven rows (age bands 0-6) with the trip count, zero when empty."""
    return counts.trips_by_age_band(tables.movements(spark, root))


TRIPS_BY_AGE_BAND_SQL = f"""WITH {DISTINCT_MOVEMENTS},
months AS (SELECT DISTINCT file_month FROM m),
bands AS (SELECT range::INT AS age_band FROM range(7))
SELECT months.file_month, bands.age_band,
       (SELECT count(*) FROM m WHERE m.file_month = months.file_month AND m.ageRange = bands.age_band)::BIGINT AS n_trips
FROM months CROSS JOIN bands"""


def trips_by_age_band_pooled(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    """Seven rows (age bands 0-6) over the chosen months together, zero when empty."""
    return counts.trips_by_age_band_pooled(tables.movements(spark, root), months)


TRIPS_BY_AGE_BAND_POOLED_SQL = f"""WITH {DISTINCT_MOVEMENTS},
bands AS (SELECT range::INT AS age_band FROM range(7))
SELECT age_band, (SELECT count(*) FROM m WHERE m.ageRange = bands.age_band)::BIGINT AS n_trips FROM bands"""


def trips_per_rider_day(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips of each rider-day code within one user type."""
    return counts.trips_per_rider_day(tables.movements(spark, root), user_type)


TRIPS_PER_RIDER_DAY_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT user_day_code, count(*)::BIGINT AS n_trips FROM m WHERE user_type = 1 GROUP BY user_day_code"""


def trips_over_duration(spark: SparkSession, root: str, thresholds: Sequence[int] = (1800, 3600),
                        user_type: int = ANNUAL_PASS) -> DataFrame:
    """For each threshold, the trips of a user type lasting strictly longer; counts overlap."""
    return counts.trips_over_duration(tables.movements(spark, root), thresholds, user_type)


TRIPS_OVER_DURATION_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT t::BIGINT AS threshold, (SELECT count(*) FROM m WHERE user_type = 1 AND travel_time > t)::BIGINT AS n_trips
FROM (VALUES (1800), (3600)) v(t)"""


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips per (user_type, duration bucket); durations <= 0 or null count nowhere."""
    return counts.duration_histogram(tables.movements(spark, root))


DURATION_HISTOGRAM_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT user_type, (CASE WHEN travel_time >= 86401 THEN 86401 WHEN travel_time >= 3600 THEN 3600
  WHEN travel_time >= 1800 THEN 1800 WHEN travel_time >= 1200 THEN 1200 WHEN travel_time >= 900 THEN 900
  WHEN travel_time >= 600 THEN 600 WHEN travel_time >= 300 THEN 300 ELSE 0 END)::BIGINT AS bucket,
  count(*)::BIGINT AS n_trips
FROM m WHERE travel_time > 0 GROUP BY ALL"""


def dominant_user_type(spark: SparkSession, root: str, exclude: Iterable[int] = ()) -> DataFrame:
    """Per export month, the user type with most trips (ties to the smallest code)."""
    return counts.dominant_user_type(tables.movements(spark, root), exclude)


DOMINANT_USER_TYPE_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT file_month, user_type, count(*)::BIGINT AS n_trips FROM m GROUP BY ALL)
SELECT file_month, user_type, n_trips FROM c
QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY n_trips DESC, user_type ASC NULLS LAST) = 1"""


def dominant_age_band(spark: SparkSession, root: str, exclude: Iterable[int] = (0,)) -> DataFrame:
    """Per export month, the known age band with most trips (ties to the smallest band)."""
    return counts.dominant_age_band(tables.movements(spark, root), exclude)


DOMINANT_AGE_BAND_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT file_month, ageRange AS age_band, count(*)::BIGINT AS n_trips FROM m
      WHERE ageRange BETWEEN 1 AND 6 GROUP BY ALL)
SELECT file_month, age_band, n_trips FROM c
QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY n_trips DESC, age_band) = 1"""


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct record with readable user type and age band labels (null for unknown codes)."""
    return counts.label_codes(tables.movements(spark, root))


LABEL_CODES_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT record_id, user_type, ageRange,
  CASE user_type WHEN 0 THEN 'unknown' WHEN 1 THEN 'annual pass' WHEN 2 THEN 'occasional'
                 WHEN 3 THEN 'company employee' END AS user_type_label,
  CASE ageRange WHEN 0 THEN 'unknown' WHEN 1 THEN '0-16' WHEN 2 THEN '17-18' WHEN 3 THEN '19-26'
                WHEN 4 THEN '27-40' WHEN 5 THEN '41-65' WHEN 6 THEN '66+' END AS age_band_label
FROM m"""


def monthly_rider_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rider-day codes and distinct records per (file_month, user_type)."""
    return counts.monthly_rider_days(tables.movements(spark, root))


MONTHLY_RIDER_DAYS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT file_month, user_type, count(DISTINCT user_day_code)::BIGINT AS n_rider_days, count(*)::BIGINT AS n_trips
FROM m GROUP BY ALL"""


def cohort_trips(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips of one user type, with the columns route and journey questions use."""
    return records.cohort_trips(tables.movements(spark, root), user_type)


COHORT_TRIPS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT record_id, file_month, user_day_code, idunplug_station, idplug_station, travel_time, ageRange,
       unplug_hourTime FROM m WHERE user_type = 1"""


def age_band_trips(spark: SparkSession, root: str, band: int = 4) -> DataFrame:
    """Distinct trips of one age band, across all user types."""
    return records.age_band_trips(tables.movements(spark, root), band)


AGE_BAND_TRIPS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT record_id, file_month, user_type, user_day_code, idunplug_station, idplug_station, travel_time
FROM m WHERE ageRange = 4"""


def long_trips(spark: SparkSession, root: str, seconds: int = 3600, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips of a user type lasting strictly longer than ``seconds``."""
    return records.long_trips(tables.movements(spark, root), seconds, user_type)


LONG_TRIPS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT record_id, idunplug_station, idplug_station, travel_time FROM m WHERE user_type = 1 AND travel_time > 3600"""


def unreturned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips whose bike had not been docked when the export was made."""
    return records.unreturned_trips(tables.movements(spark, root))


UNRETURNED_TRIPS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT record_id, file_month, user_type, idunplug_station, unplug_hourTime, travel_time
FROM m WHERE idplug_station IS NULL"""


def union_months(spark: SparkSession, root: str, months: Sequence[str] = ("201901", "201906", "201901")) -> DataFrame:
    """``UNION ALL`` of the rows of each listed month; a month listed twice appears twice."""
    return records.union_months(spark, tables.movements(spark, root), list(months))


UNION_MONTHS_SQL = """SELECT * FROM movements WHERE file_month = '201901'
UNION ALL SELECT * FROM movements WHERE file_month = '201906'
UNION ALL SELECT * FROM movements WHERE file_month = '201901'"""


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct records in source order (file_month, then line_no), numbered."""
    return records.preview_rows(tables.movements(spark, root), n)


PREVIEW_ROWS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT (row_number() OVER (ORDER BY file_month, line_no, record_id))::INT AS ord, record_id, line_no, file_month,
       user_type, user_day_code, idunplug_station, idplug_station, travel_time, ageRange, unplug_hourTime
FROM m ORDER BY file_month, line_no, record_id LIMIT 10"""


def trip_date_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record, the date and time of day as written (offset ignored)."""
    return calendar.trip_date_hour(tables.movements(spark, root))


TRIP_DATE_HOUR_SQL = f"""WITH {DISTINCT_MOVEMENTS}, t AS (SELECT record_id, {TIME_TEXT} AS txt FROM m)
SELECT record_id, substr(txt, 1, 10) AS trip_date, substr(txt, 12, 8) AS trip_hour FROM t"""


def trip_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct record, the unplug instant (null when the text does not qualify)."""
    return calendar.trip_timestamp(tables.movements(spark, root))


TRIP_TIMESTAMP_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT record_id, {UNPLUG_INSTANT} AS unplug_ts FROM m"""


def daily_trips_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Trips per local day and user type."""
    return calendar.daily_trips_by_user_type(tables.movements(spark, root))


DAILY_TRIPS_BY_USER_TYPE_SQL = f"""WITH {DISTINCT_MOVEMENTS}, t AS (SELECT user_type, {LOCAL_TS} AS lt FROM m)
SELECT CAST(lt AS DATE) AS day, user_type, count(*)::BIGINT AS n_trips FROM t WHERE lt IS NOT NULL GROUP BY ALL"""


def hourly_departure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips per user type, local weekday (1 = Monday) and local hour."""
    return calendar.hourly_departure_profile(tables.movements(spark, root))


HOURLY_DEPARTURE_PROFILE_SQL = f"""WITH {DISTINCT_MOVEMENTS}, t AS (SELECT user_type, {LOCAL_TS} AS lt FROM m)
SELECT user_type, isodow(lt)::INT AS weekday, hour(lt)::INT AS hour, count(*)::BIGINT AS n_trips
FROM t WHERE lt IS NOT NULL GROUP BY ALL"""


def station_flow_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local day: departures, arrivals and net gain."""
    return calendar.station_flow_balance(tables.movements(spark, root))


STATION_FLOW_BALANCE_SQL = f"""WITH {DISTINCT_MOVEMENTS},
t AS (SELECT idunplug_station, idplug_station, CAST({LOCAL_TS} AS DATE) AS day FROM m),
legs AS (SELECT idunplug_station AS station_id, day, 1 AS dep, 0 AS arr FROM t WHERE day IS NOT NULL
         UNION ALL SELECT idplug_station, day, 0, 1 FROM t WHERE day IS NOT NULL AND idplug_station IS NOT NULL)
SELECT station_id, day, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net
FROM legs GROUP BY ALL"""


def late_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export month, records whose local trip month is earlier, later or equal."""
    return calendar.late_records_report(tables.movements(spark, root))


LATE_RECORDS_REPORT_SQL = f"""WITH {DISTINCT_MOVEMENTS},
t AS (SELECT file_month, strftime({LOCAL_TS}, '%Y%m') AS tm FROM m)
SELECT file_month, count(*)::BIGINT AS n_records, count_if(tm IS NULL)::BIGINT AS n_unparsed,
  count_if(tm < file_month)::BIGINT AS n_earlier, count_if(tm > file_month)::BIGINT AS n_later,
  count_if(tm = file_month)::BIGINT AS n_on_time
FROM t GROUP BY file_month"""


def dedup_movements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated trip table (one row per record_id) and report copies per export month.

    The table goes to ``out`` (a fresh folder under the checkpoint area
    when not given), partitioned by month; a rerun overwrites it with the
    same rows.
    """
    movements = tables.movements(spark, root)
    out = out or storage.fresh_path(spark, "movements-dedup")
    quality.deduplicated(movements).write.mode("overwrite").partitionBy("file_month").parquet(out)
    return quality.dedup_report(movements)


DEDUP_MOVEMENTS_SQL = """WITH c AS (SELECT file_month, record_id, count(*) AS copies FROM movements GROUP BY ALL)
SELECT file_month, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_records,
       count_if(copies > 1)::BIGINT AS n_repeated_records FROM c GROUP BY file_month"""


def trip_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export month, counts of records with missing, impossible or unmatched values."""
    return quality.trip_quality_report(tables.movements(spark, root), tables.snapshots(spark, root))


TRIP_QUALITY_REPORT_SQL = f"""WITH {DISTINCT_MOVEMENTS},
known AS (SELECT DISTINCT s.id AS id FROM (SELECT unnest(stations) AS s FROM station_snapshots) WHERE s.id IS NOT NULL)
SELECT file_month, count(*)::BIGINT AS n_records,
  count_if(idplug_station IS NULL)::BIGINT AS n_no_dest, count_if(travel_time IS NULL)::BIGINT AS n_no_duration,
  count_if(travel_time <= 0)::BIGINT AS n_nonpositive_duration, count_if(travel_time > 86400)::BIGINT AS n_over_day,
  count_if(ageRange IS NULL OR ageRange NOT BETWEEN 0 AND 6)::BIGINT AS n_age_invalid,
  count_if(({UNPLUG_INSTANT}) IS NULL)::BIGINT AS n_bad_time,
  count_if(idunplug_station NOT IN (SELECT id FROM known))::BIGINT AS n_unknown_origin
FROM m GROUP BY file_month"""


def station_net_flow_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local hour of day: departures, arrivals and net gain over all days."""
    return calendar.station_net_flow_by_hour(tables.movements(spark, root))


STATION_NET_FLOW_BY_HOUR_SQL = f"""WITH {DISTINCT_MOVEMENTS},
t AS (SELECT idunplug_station, idplug_station, hour({LOCAL_TS})::INT AS hour FROM m),
legs AS (SELECT idunplug_station AS station_id, hour, 1 AS dep, 0 AS arr FROM t WHERE hour IS NOT NULL
         UNION ALL SELECT idplug_station, hour, 0, 1 FROM t WHERE hour IS NOT NULL AND idplug_station IS NOT NULL)
SELECT station_id, hour, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net
FROM legs GROUP BY ALL"""


def first_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored trip rows in source order (file_month, line_no, record_id), copies included."""
    return records.first_rows(tables.movements(spark, root), n, ["file_month", "line_no", "record_id"])


FIRST_ROWS_SQL = """SELECT * FROM movements ORDER BY file_month, line_no, record_id LIMIT 5"""


def dominant_category(spark: SparkSession, root: str, column: str = "idunplug_station") -> DataFrame:
    """Per export month, the most frequent value of ``column`` among distinct trips (ties to the smallest)."""
    return counts.dominant_category(tables.movements(spark, root), column)


DOMINANT_CATEGORY_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT file_month, idunplug_station, count(*)::BIGINT AS n_trips FROM m GROUP BY ALL)
SELECT file_month, idunplug_station, n_trips FROM c
QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY n_trips DESC, idunplug_station) = 1"""
