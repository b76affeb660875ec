"""Jobs about departure stations and directed routes."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import tables
from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators import records, routes
from dockwise.plans._sql import DISTINCT_MOVEMENTS
from dockwise.sources import exports


def trips_by_origin(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS,
                    months: Iterable[str] | None = None) -> DataFrame:
    """Distinct departures per origin station (station 0 included)."""
    return routes.trips_by_origin(tables.movements(spark, root), user_type, months)


TRIPS_BY_ORIGIN_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT idunplug_station, count(*)::BIGINT AS n_trips FROM m WHERE user_type = 1 GROUP BY ALL"""


def top_origins(spark: SparkSession, root: str, k: int | None = 3, user_type: int = ANNUAL_PASS,
                months: Iterable[str] | None = None) -> DataFrame:
    """The flagship question: which stations do annual-pass riders leave from most?"""
    return routes.top_origins(tables.movements(spark, root), k, user_type, months)


TOP_ORIGINS_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT idunplug_station, count(*)::BIGINT AS n_trips FROM m WHERE user_type = 1 GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_trips DESC, idunplug_station))::INT AS rank, idunplug_station, n_trips
FROM c ORDER BY rank LIMIT 3"""


def bottom_origins(spark: SparkSession, root: str, k: int = 4, user_type: int = ANNUAL_PASS,
                   months: Iterable[str] | None = None) -> DataFrame:
    """The k least-used origins among stations with at least one departure."""
    return routes.bottom_origins(tables.movements(spark, root), k, user_type, months)


BOTTOM_ORIGINS_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT idunplug_station, count(*)::BIGINT AS n_trips FROM m WHERE user_type = 1 GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_trips, idunplug_station))::INT AS rank, idunplug_station, n_trips
FROM c ORDER BY rank LIMIT 4"""


def top_origins_by_month(spark: SparkSession, root: str, k: int = 3, user_type: int = ANNUAL_PASS) -> DataFrame:
    """For each export month, its k busiest origins."""
    return routes.top_origins_by_month(tables.movements(spark, root), k, user_type)


TOP_ORIGINS_BY_MONTH_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT file_month, idunplug_station, count(*)::BIGINT AS n_trips FROM m WHERE user_type = 1 GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY file_month ORDER BY n_trips DESC, idunplug_station))::INT AS rank FROM c)
SELECT file_month, rank, idunplug_station, n_trips FROM r WHERE rank <= 3"""


def top_origins_by_user_type(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each user type, its k busiest origins over all months."""
    return routes.top_origins_by_user_type(tables.movements(spark, root), k)


TOP_ORIGINS_BY_USER_TYPE_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT user_type, idunplug_station, count(*)::BIGINT AS n_trips FROM m GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY user_type ORDER BY n_trips DESC, idunplug_station))::INT AS rank FROM c)
SELECT user_type, rank, idunplug_station, n_trips FROM r WHERE rank <= 3"""


def trips_from_origin(spark: SparkSession, root: str, origin: int = 5, user_type: int = ANNUAL_PASS,
                      months: Iterable[str] | None = None) -> DataFrame:
    """Exactly one row: distinct departures of a user type from one station."""
    return routes.trips_from_origin(tables.movements(spark, root), origin, user_type, months)


TRIPS_FROM_ORIGIN_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT count(*)::BIGINT AS n_trips FROM m WHERE user_type = 1 AND idunplug_station = 5"""


def trips_on_route(spark: SparkSession, root: str, origin: int = 5, dest: int = 2, user_type: int = ANNUAL_PASS,
                   months: Iterable[str] | None = None) -> DataFrame:
    """Exactly one row: distinct trips of a user type on one directed route."""
    return routes.trips_on_route(tables.movements(spark, root), origin, dest, user_type, months)


TRIPS_ON_ROUTE_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT count(*)::BIGINT AS n_trips FROM m WHERE user_type = 1 AND idunplug_station = 5 AND idplug_station = 2"""


def route_counts(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips per (file_month, origin, destination) with a known destination."""
    return routes.route_counts(tables.movements(spark, root), user_type)


ROUTE_COUNTS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT file_month, idunplug_station, idplug_station, count(*)::BIGINT AS n_trips
FROM m WHERE user_type = 1 AND idplug_station IS NOT NULL GROUP BY ALL"""


def top_routes(spark: SparkSession, root: str, k: int = 10, user_type: int = ANNUAL_PASS) -> DataFrame:
    """The k busiest directed routes over all months."""
    return routes.top_routes(tables.movements(spark, root), k, user_type)


TOP_ROUTES_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT idunplug_station, idplug_station, count(*)::BIGINT AS n_trips FROM m
      WHERE user_type = 1 AND idplug_station IS NOT NULL GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_trips DESC, idunplug_station, idplug_station))::INT AS rank,
       idunplug_station, idplug_station, n_trips FROM c ORDER BY rank LIMIT 10"""


def same_station_returns(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Per origin: departures, those ending where they began, and that share."""
    return routes.same_station_returns(tables.movements(spark, root), user_type)


SAME_STATION_RETURNS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT idunplug_station, count(*)::BIGINT AS n_trips, count_if(idplug_station = idunplug_station)::BIGINT AS n_loops,
       count_if(idplug_station = idunplug_station) / count(*) AS loop_share
FROM m WHERE user_type = 1 GROUP BY ALL"""


def origin_share_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Each origin's share of the departures of each age band 0-6."""
    return routes.origin_share_by_age_band(tables.movements(spark, root))


ORIGIN_SHARE_BY_AGE_BAND_SQL = f"""WITH {DISTINCT_MOVEMENTS},
c AS (SELECT ageRange AS age_band, idunplug_station, count(*)::BIGINT AS n_trips FROM m
      WHERE ageRange BETWEEN 0 AND 6 GROUP BY ALL)
SELECT age_band, idunplug_station, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY age_band) AS share FROM c"""


def route_pairs(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """One directed (origin, destination) pair per distinct trip of a user type; repeated pairs stay."""
    cohort = records.cohort_trips(tables.movements(spark, root), user_type)
    return routes.route_pairs(cohort)


ROUTE_PAIRS_SQL = f"""WITH {DISTINCT_MOVEMENTS}
SELECT idunplug_station, idplug_station FROM m WHERE user_type = 1"""


def route_duration_outliers(spark: SparkSession, root: str, factor: float = 3.0, min_trips: int = 5) -> DataFrame:
    """Trips whose duration is far from their route's median, to flag data errors and detours."""
    return routes.route_duration_outliers(tables.movements(spark, root), factor, min_trips)


ROUTE_DURATION_OUTLIERS_SQL = f"""WITH {DISTINCT_MOVEMENTS},
t AS (SELECT record_id, idunplug_station, idplug_station, travel_time FROM m
      WHERE idplug_station IS NOT NULL AND travel_time IS NOT NULL),
r AS (SELECT idunplug_station AS o, idplug_station AS d, median(travel_time)::DOUBLE AS typical_time
      FROM t WHERE travel_time > 0 GROUP BY ALL HAVING count(*) >= 5)
SELECT record_id, idunplug_station, idplug_station, travel_time, typical_time, travel_time / typical_time AS ratio
FROM t JOIN r ON idunplug_station IS NOT DISTINCT FROM o AND idplug_station = d
WHERE travel_time > 3 * typical_time OR 3 * travel_time < typical_time"""


def station_share_change(spark: SparkSession, root: str, before: Iterable[str] = ("201704", "201705", "201706"),
                         after: Iterable[str] = ("201904", "201905", "201906")) -> DataFrame:
    """Each station's share of annual-pass departures in the raw exports of one spring and the trips of another."""
    lines = tables.export_lines(spark, root)
    earlier = exports.trip_records(lines.where(exports.file_month(F.col("file_name")).isin(*before)))
    later = records.in_months(tables.movements(spark, root), after)
    return routes.share_change(
        records.of_user_type(earlier, ANNUAL_PASS),
        records.distinct_records(records.of_user_type(later, ANNUAL_PASS), ["idunplug_station"]))
