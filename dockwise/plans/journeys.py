"""Jobs about rider-days: itineraries, chained trips, out-and-back pairs and chain lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise import tables
from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators import journeys
from dockwise.plans._sql import DISTINCT_MOVEMENTS, UNPLUG_INSTANT

_LEGS = f"""{DISTINCT_MOVEMENTS},
c AS (SELECT * FROM m WHERE user_type = 1),
legs AS (SELECT user_day_code, (row_number() OVER w)::INT AS leg, (count(*) OVER (PARTITION BY user_day_code))::INT AS n_legs,
         record_id, idunplug_station, idplug_station, travel_time, unplug_hourTime
         FROM c WINDOW w AS (PARTITION BY user_day_code ORDER BY file_month, line_no, record_id))"""


def rider_day_itineraries(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS,
                          hot_rows: int = journeys.HOT_ROWS) -> DataFrame:
    """One row per leg of every rider-day of a user type, in source order."""
    return journeys.rider_day_itineraries(tables.movements(spark, root), user_type, hot_rows)


RIDER_DAY_ITINERARIES_SQL = f"WITH {_LEGS} SELECT * FROM legs"


def rider_days_with_n_trips(spark: SparkSession, root: str, n: int = 2, user_type: int = ANNUAL_PASS) -> DataFrame:
    """The itinerary rows of rider-days with exactly ``n`` trips."""
    return journeys.rider_days_with_n_trips(tables.movements(spark, root), n, user_type)


RIDER_DAYS_WITH_N_TRIPS_SQL = f"WITH {_LEGS} SELECT * FROM legs WHERE n_legs = 2"


def chained_rider_days(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS,
                       order: str = "source") -> DataFrame:
    """Rider-days of exactly two trips where the second starts where the first ended."""
    return journeys.chained_rider_days(tables.movements(spark, root), user_type, order)


CHAINED_RIDER_DAYS_SQL = f"""WITH {_LEGS},
a AS (SELECT * FROM legs WHERE n_legs = 2 AND leg = 1), b AS (SELECT * FROM legs WHERE n_legs = 2 AND leg = 2)
SELECT a.user_day_code, a.idunplug_station AS origin_id, a.idplug_station AS via_id, b.idplug_station AS dest_id
FROM a JOIN b USING (user_day_code) WHERE b.idunplug_station = a.idplug_station"""


def round_trip_rider_days(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS, n: int = 4,
                          order: str = "source") -> DataFrame:
    """Rider-days of exactly ``n`` trips with an adjacent out-and-back pair (A to B, then B to A)."""
    return journeys.round_trip_rider_days(tables.movements(spark, root), user_type, n, order)


ROUND_TRIP_RIDER_DAYS_SQL = f"""WITH {_LEGS}
SELECT DISTINCT a.user_day_code FROM legs a JOIN legs b ON a.user_day_code = b.user_day_code AND b.leg = a.leg + 1
WHERE a.n_legs = 4 AND b.idunplug_station = a.idplug_station AND b.idplug_station = a.idunplug_station"""


def journey_patterns_report(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Per export month: rider-days of the cohort, those of two chained trips and of four with a reversal."""
    return journeys.journey_patterns_report(tables.movements(spark, root), user_type)


JOURNEY_PATTERNS_REPORT_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT * FROM m WHERE user_type = 1),
legs AS (SELECT file_month, user_day_code, idunplug_station, idplug_station,
         row_number() OVER w AS leg, count(*) OVER (PARTITION BY file_month, user_day_code) AS n
         FROM c WINDOW w AS (PARTITION BY file_month, user_day_code ORDER BY line_no, record_id)),
pairs AS (SELECT a.file_month, a.user_day_code, a.n,
          (b.idunplug_station = a.idplug_station) AS chained,
          (b.idunplug_station = a.idplug_station AND b.idplug_station = a.idunplug_station) AS rev
          FROM legs a JOIN legs b ON a.file_month = b.file_month AND a.user_day_code = b.user_day_code
          AND b.leg = a.leg + 1),
days AS (SELECT file_month, user_day_code, max(n) AS n, bool_or(coalesce(chained, false)) AS chained,
         bool_or(coalesce(rev, false)) AS rev FROM pairs GROUP BY ALL),
pm AS (SELECT file_month, count(DISTINCT user_day_code)::BIGINT AS n_rider_days FROM c GROUP BY ALL)
SELECT pm.file_month, n_rider_days,
  (SELECT count(*) FROM days d WHERE d.file_month = pm.file_month AND d.n = 2 AND d.chained)::BIGINT AS n_chained,
  (SELECT count(*) FROM days d WHERE d.file_month = pm.file_month AND d.n = 4 AND d.rev)::BIGINT AS n_round_trip
FROM pm"""


def rider_day_chain_lengths(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS,
                            hot_rows: int = journeys.HOT_ROWS) -> DataFrame:
    """Per rider-day: trips, the longest run of chained consecutive trips and whether such a run closes a loop."""
    return journeys.rider_day_chain_lengths(tables.movements(spark, root), user_type, hot_rows)


RIDER_DAY_CHAIN_LENGTHS_SQL = f"""WITH {_LEGS},
f AS (SELECT *, CASE WHEN lag(idplug_station) OVER w = idunplug_station THEN 0 ELSE 1 END AS st
      FROM legs WINDOW w AS (PARTITION BY user_day_code ORDER BY leg)),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_day_code ORDER BY leg ROWS UNBOUNDED PRECEDING) AS run FROM f),
r AS (SELECT user_day_code, run, max(n_legs) AS n_trips, count(*) AS len, arg_min_null(idunplug_station, leg) AS fo,
      arg_max_null(idplug_station, leg) AS ld FROM g GROUP BY ALL),
b AS (SELECT user_day_code, max(n_trips)::BIGINT AS n_trips, max(len)::INT AS longest_chain FROM r GROUP BY ALL)
SELECT b.user_day_code, b.n_trips, b.longest_chain,
  coalesce(bool_or(r.len = b.longest_chain AND r.ld = r.fo), false) AS closes_loop
FROM b JOIN r USING (user_day_code) GROUP BY ALL"""


def rider_day_durations(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Per rider-day of a user type: trips, seconds ridden and first and last unplug instants."""
    return journeys.rider_day_durations(tables.movements(spark, root), user_type)


RIDER_DAY_DURATIONS_SQL = f"""WITH {DISTINCT_MOVEMENTS},
t AS (SELECT user_day_code, travel_time, {UNPLUG_INSTANT} AS ts FROM m WHERE user_type = 1)
SELECT user_day_code, count(*)::BIGINT AS n_trips,
       coalesce(sum(CASE WHEN travel_time BETWEEN 1 AND 86400 THEN travel_time END), 0)::BIGINT AS riding_seconds,
       min(ts) AS first_unplug, max(ts) AS last_unplug
FROM t GROUP BY user_day_code"""
