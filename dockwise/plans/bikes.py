"""Jobs that follow bikes, docks and riders through the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import tables
from dockwise.functions.codes import ANNUAL_PASS
from dockwise.functions.times import local_wall_clock, unplug_instant
from dockwise.operators import asof, cube, docks, patterns, stations
from dockwise.operators.records import distinct_records
from dockwise.plans._sql import DISTINCT_MOVEMENTS, LOCAL_TS, UNPLUG_INSTANT
from dockwise.storage import write_table


def bike_traces(spark: SparkSession, root: str) -> DataFrame:
    """Each bike followed from dock to dock: every trip with its trace, its place there and the rest before it."""
    return docks.bike_traces(tables.movements(spark, root))


_DOCK_USES = f"""{DISTINCT_MOVEMENTS}, t AS (SELECT *, {UNPLUG_INSTANT} AS start FROM m),
u AS (SELECT idunplug_station AS station_id, idunplug_base AS base, start AS ts, 1 AS departs, file_month, line_no, record_id FROM t
      UNION ALL SELECT idplug_station, idplug_base, start + to_seconds(travel_time), 0, file_month, line_no, record_id
      FROM t WHERE travel_time > 0),
uses AS (SELECT * FROM u WHERE ts IS NOT NULL AND base IS NOT NULL AND station_id <> 0)"""

BIKE_TRACES_SQL = f"""WITH RECURSIVE {_DOCK_USES},
p AS (SELECT *, lag(departs) OVER w AS prev_departs, lag(record_id) OVER w AS up, lag(ts) OVER w AS prev_ts FROM uses
      WINDOW w AS (PARTITION BY station_id, base ORDER BY ts, departs, file_month, line_no)),
l AS (SELECT record_id, up, epoch(ts)::BIGINT - epoch(prev_ts)::BIGINT AS dwell_s FROM p WHERE departs = 1 AND prev_departs = 0),
r AS (SELECT record_id, record_id AS trace_id, 1 AS leg, NULL::BIGINT AS dwell_s FROM m WHERE record_id NOT IN (SELECT record_id FROM l)
      UNION ALL SELECT l.record_id, r.trace_id, r.leg + 1, l.dwell_s FROM r JOIN l ON l.up = r.record_id)
SELECT * FROM r"""


def idle_docks(spark: SparkSession, root: str) -> DataFrame:
    """Each dock's longest time of being passed over, and how likely that is while it works."""
    return docks.idle_docks(tables.movements(spark, root))


IDLE_DOCKS_SQL = f"""WITH {_DOCK_USES},
n AS (SELECT station_id, base, ts, lead(ts) OVER (PARTITION BY station_id, base ORDER BY ts) AS later
      FROM (SELECT DISTINCT station_id, base, ts FROM uses)),
s AS (SELECT station_id, max(ts) AS last, count(*) AS station_uses FROM uses GROUP BY ALL),
g AS (SELECT n.station_id, n.base, ts AS idle_from, coalesce(later, last) AS idle_to, station_uses FROM n JOIN s USING (station_id)),
c AS (SELECT g.station_id, g.base, idle_from, idle_to, station_uses, count(u.ts) AS missed FROM g LEFT JOIN uses u
      ON u.station_id = g.station_id AND u.base <> g.base AND u.ts > idle_from AND u.ts <= idle_to GROUP BY ALL),
b AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY station_id, base ORDER BY missed DESC, idle_from) = 1),
d AS (SELECT station_id, base, count(*)::BIGINT AS n_uses FROM uses GROUP BY ALL)
SELECT station_id, base, n_uses, idle_from, idle_to, missed::BIGINT AS missed_uses,
  CASE WHEN missed = 0 THEN 1.0 ELSE pow(1 - n_uses / station_uses, missed) END AS chance FROM b JOIN d USING (station_id, base)"""


def unexplained_bike_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, the change in docked bikes since the last count that recorded trips don't explain.

    A trip belongs to the last count before it.  Unplug times are whole hours
    and many trips tie, so trips are summed per station and second before they
    are matched with counts.
    """
    entries = stations.latest_entries(tables.snapshots(spark, root), ["dock_bikes"], key="id", extra=()).where("dock_bikes is not null")
    counts = entries.groupBy("id", F.to_date("snapshot_ts").alias("day")).agg(F.max(F.struct("snapshot_ts", "dock_bikes")).alias("c"))
    closings = write_table(counts.select(F.col("id").alias("station_id"), "day", F.col("c.snapshot_ts").alias("to_ts"),
                                         F.col("c.dock_bikes").alias("bikes_after")), "closing-counts")
    trips = distinct_records(tables.movements(spark, root), ["idunplug_station", "idplug_station", "travel_time", "unplug_hourTime"])
    start = trips.select("*", F.inline(F.array(F.struct(unplug_instant("unplug_hourTime").alias("start")))))
    end = F.timestamp_add("SECOND", F.col("travel_time"), F.col("start"))
    moves = start.select(F.inline(F.array(
        F.struct(F.col("idunplug_station").alias("station_id"), F.col("start").alias("at"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("idplug_station").alias("station_id"), end.alias("at"), F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    # A move at the very time of a count belongs to it, hence the microsecond.
    moves = moves.where("station_id is not null and at is not null").select(
        "station_id", F.timestamp_add("MICROSECOND", F.lit(-1), local_wall_clock(F.col("at"))).alias("before"), "dep", "arr").groupBy(
        "station_id", "before").agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr"))
    since = asof.asof_latest(moves, closings, ["station_id"], "before", "to_ts", []).groupBy("station_id", F.col("to_ts").alias("from_ts")).agg(
        F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))
    later = write_table(stations.with_previous(closings.withColumn("_month", F.trunc("day", "month")), ["station_id"], "_month", ["to_ts"], [
        "to_ts", "bikes_after"]).where("prev_to_ts is not null"), "closing-pairs")
    net = F.coalesce("arrivals", F.lit(0)) - F.coalesce("departures", F.lit(0))
    return later.withColumnRenamed("prev_to_ts", "from_ts").join(since, ["station_id", "from_ts"], "left").select(
        "station_id", "day", "from_ts", "to_ts", F.col("prev_bikes_after").alias("bikes_before"), "bikes_after",
        F.coalesce("departures", F.lit(0)).alias("departures"), F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        (F.col("bikes_after") - F.col("prev_bikes_after") - net).cast("bigint").alias("unexplained"))


_LOCAL_END = LOCAL_TS.replace(UNPLUG_INSTANT, f"({UNPLUG_INSTANT}) + to_seconds(travel_time)")

UNEXPLAINED_BIKE_MOVES_SQL = f"""WITH {DISTINCT_MOVEMENTS},
e AS (SELECT _id, try_cast(_id AS TIMESTAMP) AS ts, unnest(stations) AS s, generate_subscripts(stations, 1) AS pos FROM station_snapshots),
i AS (SELECT s.id AS station_id, ts, s.dock_bikes AS bikes FROM e WHERE s.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY _id, s.id ORDER BY pos DESC) = 1),
c AS (SELECT station_id, ts::DATE AS day, ts, bikes FROM i WHERE bikes IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id, ts::DATE ORDER BY ts DESC) = 1),
p AS (SELECT station_id, day, lag(ts) OVER w AS from_ts, ts AS to_ts, lag(bikes) OVER w AS bikes_before, bikes AS bikes_after FROM c
      WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
v AS (SELECT idunplug_station AS station_id, {LOCAL_TS} AS at, 1 AS dep, 0 AS arr FROM m
      UNION ALL SELECT idplug_station, {_LOCAL_END}, 0, 1 FROM m),
s AS (SELECT p.*, coalesce(sum(dep), 0)::BIGINT AS departures, coalesce(sum(arr), 0)::BIGINT AS arrivals
      FROM p LEFT JOIN v ON v.station_id = p.station_id AND v.at > from_ts AND v.at <= to_ts WHERE from_ts IS NOT NULL GROUP BY ALL)
SELECT *, bikes_after - bikes_before - arrivals + departures AS unexplained FROM s"""


def ridership_cube(spark: SparkSession, root: str) -> DataFrame:
    """Trips and distinct rider-days for every combination of month, user type, age band and origin, with all subtotals."""
    return cube.ridership_cube(tables.movements(spark, root))


RIDERSHIP_CUBE_SQL = f"""WITH {DISTINCT_MOVEMENTS},
d AS (SELECT file_month, user_type, ageRange AS age_band, idunplug_station AS origin_id, user_day_code FROM m)
SELECT grouping(file_month, user_type, age_band, origin_id)::INT AS level, file_month, user_type, age_band, origin_id,
  count(*)::BIGINT AS n_trips, count(DISTINCT user_day_code)::BIGINT AS n_rider_days
FROM d GROUP BY CUBE (file_month, user_type, age_band, origin_id)"""


def frequent_station_sequences(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS, min_share: float = 0.001) -> DataFrame:
    """Sequences of stations that many riders visit in the same order within a day."""
    return patterns.frequent_sequences(tables.movements(spark, root), user_type, min_share)
