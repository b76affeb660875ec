"""Jobs over station snapshots, alone or with trips and availability requests."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise import storage, tables
from dockwise.operators import asof, dimension, stations
from dockwise.operators.calendar import with_local_time
from dockwise.operators.records import distinct_records
from dockwise.plans._sql import DISTINCT_MOVEMENTS, LOCAL_TS

# Snapshot entries with their 1-based array position, and the later entry per (snapshot, number).
_ENTRIES = """e AS (SELECT _id, snapshot_seq, file_month, try_cast(_id AS TIMESTAMP) AS snapshot_ts,
                  unnest(stations) AS s, generate_subscripts(stations, 1) AS pos FROM station_snapshots),
latest AS (SELECT _id, snapshot_ts, file_month, s.number AS number, s.id AS id, s.name AS name,
                  s.total_bases AS total_bases, s.dock_bikes AS dock_bikes, s.latitude AS latitude,
                  s.longitude AS longitude, s.activate AS activate
           FROM e WHERE s.number IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY _id, s.number ORDER BY pos DESC) = 1)"""


def snapshot_day_hour(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct snapshot with its day and time slices and wall-clock timestamp."""
    return stations.snapshot_day_hour(tables.snapshots(spark, root))


SNAPSHOT_DAY_HOUR_SQL = """SELECT DISTINCT _id, snapshot_seq, substr(_id, 1, 10) AS snapshot_day,
  substr(_id, 12, 16) AS snapshot_hour, try_cast(_id AS TIMESTAMP) AS snapshot_ts FROM station_snapshots"""


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """The station dimension from the first snapshot in source order (later entry wins)."""
    return stations.station_directory(tables.snapshots(spark, root))


STATION_DIRECTORY_SQL = """WITH first AS (SELECT * FROM station_snapshots
  WHERE snapshot_seq = (SELECT min(snapshot_seq) FROM station_snapshots) LIMIT 1),
e AS (SELECT unnest(stations) AS s, generate_subscripts(stations, 1) AS pos FROM first)
SELECT s.number AS number, s.id AS id, s.latitude AS latitude, s.longitude AS longitude, s.name AS name,
       s.total_bases AS total_bases
FROM e WHERE s.number IS NOT NULL QUALIFY row_number() OVER (PARTITION BY s.number ORDER BY pos DESC) = 1"""


def station_lookup(spark: SparkSession, root: str, number: str = "57") -> DataFrame:
    """The directory row of one display number (exact text), or no row."""
    return stations.station_lookup(tables.snapshots(spark, root), number)


STATION_LOOKUP_SQL = f"""SELECT * FROM ({STATION_DIRECTORY_SQL}) WHERE number = '57'"""


def station_history(spark: SparkSession, root: str, number: str = "57") -> DataFrame:
    """Every distinct snapshot narrowed to the entries of one number; a snapshot without it keeps one null row."""
    return stations.station_history(tables.snapshots(spark, root), number)


STATION_HISTORY_SQL = """WITH snaps AS (SELECT DISTINCT _id, list_filter(stations, lambda x: x.number = '57') AS m
                 FROM station_snapshots),
hits AS (SELECT _id, generate_subscripts(m, 1)::INT AS pos, unnest(m) AS s FROM snaps)
SELECT _id, pos, s.dock_bikes AS dock_bikes, s.total_bases AS total_bases, s.name AS name FROM hits
UNION ALL SELECT _id, NULL::INT, NULL::INT, NULL::INT, NULL::VARCHAR FROM snaps WHERE len(m) = 0"""


def station_hourly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Mean docked bikes and fill ratio per station number and hour of the snapshot's wall clock."""
    return stations.station_hourly_occupancy(tables.snapshots(spark, root))


STATION_HOURLY_OCCUPANCY_SQL = f"""WITH {_ENTRIES}
SELECT number, hour(snapshot_ts)::INT AS hour, count(*)::BIGINT AS n_obs, avg(dock_bikes) AS avg_bikes,
       avg(CASE WHEN total_bases > 0 THEN dock_bikes / total_bases END) AS avg_fill
FROM latest WHERE dock_bikes IS NOT NULL GROUP BY ALL"""


def station_service_level(spark: SparkSession, root: str) -> DataFrame:
    """Per station number and export month, the share of observations with a bike available."""
    return stations.station_service_level(tables.snapshots(spark, root))


STATION_SERVICE_LEVEL_SQL = f"""WITH {_ENTRIES}
SELECT number, file_month, count(*)::BIGINT AS n_obs, count_if(dock_bikes > 0)::BIGINT AS n_available,
       count_if(dock_bikes > 0) / count(*) AS share
FROM latest WHERE dock_bikes IS NOT NULL GROUP BY ALL"""


def station_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Departures per dock for each origin station id, with the station's most recent capacity."""
    return stations.station_utilization(tables.movements(spark, root), tables.snapshots(spark, root))


STATION_UTILIZATION_SQL = f"""WITH {DISTINCT_MOVEMENTS},
deps AS (SELECT idunplug_station AS station_id, count(*)::BIGINT AS n_departures FROM m GROUP BY ALL),
e AS (SELECT _id, try_cast(_id AS TIMESTAMP) AS ts, unnest(stations) AS s, generate_subscripts(stations, 1) AS pos
      FROM station_snapshots),
byid AS (SELECT ts, s.id AS id, s.total_bases AS total_bases FROM e WHERE s.id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY _id, s.id ORDER BY pos DESC) = 1),
cap AS (SELECT id, arg_max_null(total_bases, ts) AS total_bases FROM byid GROUP BY id)
SELECT station_id, n_departures, cap.total_bases,
       CASE WHEN cap.total_bases > 0 THEN n_departures / cap.total_bases END AS per_base
FROM deps LEFT JOIN cap ON cap.id = deps.station_id"""


def empty_station_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a station number showed no docked bike."""
    return stations.empty_station_episodes(tables.snapshots(spark, root))


_EPISODES = """o AS (SELECT number, snapshot_ts, flag,
        sum(CASE WHEN flag THEN 0 ELSE 1 END) OVER (PARTITION BY number ORDER BY snapshot_ts, _id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f),
runs AS (SELECT number, grp, min(snapshot_ts) AS start_ts, count(*)::BIGINT AS n_snapshots FROM o WHERE flag GROUP BY ALL),
ends AS (SELECT number, grp - 1 AS grp, snapshot_ts AS end_ts FROM o WHERE NOT flag)
SELECT runs.number, start_ts, end_ts, n_snapshots FROM runs LEFT JOIN ends USING (number, grp)"""

EMPTY_STATION_EPISODES_SQL = f"""WITH {_ENTRIES},
f AS (SELECT _id, number, snapshot_ts, dock_bikes = 0 AS flag FROM latest WHERE dock_bikes IS NOT NULL),
{_EPISODES}"""


def full_station_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a station number had no free dock (bikes at or above capacity)."""
    return stations.full_station_episodes(tables.snapshots(spark, root))


FULL_STATION_EPISODES_SQL = f"""WITH {_ENTRIES},
f AS (SELECT _id, number, snapshot_ts, dock_bikes >= total_bases AS flag FROM latest
      WHERE dock_bikes IS NOT NULL AND total_bases IS NOT NULL),
{_EPISODES}"""


def station_attribute_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the versioned station dimension (``out``, or a fresh folder) and return its versions.

    Later snapshots are added with :func:`dockwise.operators.dimension.append_station_snapshots`.
    """
    out = out or storage.fresh_path(spark, "station-dimension")
    dimension.write_station_versions(tables.snapshots(spark, root), out)
    return dimension.read_station_versions(spark, out).select(*stations.attribute_versions_columns())


STATION_ATTRIBUTE_HISTORY_SQL = f"""WITH {_ENTRIES},
c AS (SELECT *, CASE WHEN lag(snapshot_ts) OVER w IS NULL THEN 1
        WHEN lag(name) OVER w IS DISTINCT FROM name OR lag(total_bases) OVER w IS DISTINCT FROM total_bases
          OR lag(latitude) OVER w IS DISTINCT FROM latitude OR lag(longitude) OVER w IS DISTINCT FROM longitude
        THEN 1 ELSE 0 END AS is_new
      FROM latest WINDOW w AS (PARTITION BY number ORDER BY snapshot_ts, _id)),
v AS (SELECT *, sum(is_new) OVER (PARTITION BY number ORDER BY snapshot_ts, _id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM c),
g AS (SELECT number, version, min(snapshot_ts) AS valid_from, arg_min_null(name, snapshot_ts) AS name,
        arg_min_null(total_bases, snapshot_ts) AS total_bases, arg_min_null(latitude, snapshot_ts) AS latitude,
        arg_min_null(longitude, snapshot_ts) AS longitude, count(*)::BIGINT AS n_snapshots FROM v GROUP BY ALL)
SELECT number, valid_from, lead(valid_from) OVER (PARTITION BY number ORDER BY version) AS valid_to,
       name, total_bases, latitude, longitude, n_snapshots FROM g"""


def bike_availability(spark: SparkSession, root: str, tolerance: str | None = None) -> DataFrame:
    """For each request, the bikes docked at the station in its latest snapshot at or before the time asked."""
    requests = tables.availability_requests(spark, root)
    entries = stations.latest_entries(tables.snapshots(spark, root), ["dock_bikes"], extra=())
    found = asof.asof_latest(requests, entries, ["number"], "at_ts", "snapshot_ts", ["dock_bikes"],
                             tolerance=tolerance)
    return found.select("request_id", "number", "at_ts", "snapshot_ts", "dock_bikes",
                        (F.col("dock_bikes") > 0).alias("available"))


BIKE_AVAILABILITY_SQL = f"""WITH {_ENTRIES},
best AS (SELECT r.request_id, arg_max_null(l.snapshot_ts, l.snapshot_ts) AS snapshot_ts
         FROM availability_requests r JOIN latest l ON l.number = r.number AND l.snapshot_ts <= r.at_ts
         GROUP BY r.request_id),
pick AS (SELECT b.request_id, b.snapshot_ts, l.dock_bikes FROM best b
         JOIN availability_requests r USING (request_id)
         JOIN latest l ON l.number = r.number AND l.snapshot_ts = b.snapshot_ts)
SELECT r.request_id, r.number, r.at_ts, p.snapshot_ts, p.dock_bikes, p.dock_bikes > 0 AS available
FROM availability_requests r LEFT JOIN pick p USING (request_id)"""


def _published_before(movements: DataFrame, entries: DataFrame, ends: Sequence[str], values: Sequence[str]) -> DataFrame:
    """What each station's latest entry said before each time at which a trip used it.

    One row per distinct (id, local_ts) of the trips' ``ends``.  Unplug times
    are whole hours, so there are at most stations x hours of them, however
    many trips there are.
    """
    used = movements.select(*ends, "unplug_hourTime").distinct()
    pairs = with_local_time(used).select("local_ts", F.explode(F.array(*ends)).alias("id"))
    asked = pairs.where(F.col("id").isNotNull() & F.col("local_ts").isNotNull()).distinct()
    return asof.asof_latest(asked, entries, ["id"], "local_ts", "snapshot_ts", values)


def _trips_local(movements: DataFrame, ends: Sequence[str]) -> DataFrame:
    return with_local_time(distinct_records(movements, [*ends, "unplug_hourTime"])).drop("unplug_hourTime")


def trip_origin_availability(spark: SparkSession, root: str) -> DataFrame:
    """For each trip, the bikes its origin showed in the latest snapshot at or before the trip's local time."""
    movements = tables.movements(spark, root)
    entries = stations.latest_entries(tables.snapshots(spark, root), ["dock_bikes"], key="id", extra=())
    found = _published_before(movements, entries, ["idunplug_station"], ["dock_bikes"])
    trips = _trips_local(movements, ["idunplug_station"]).withColumnRenamed("idunplug_station", "id")
    return trips.join(found, ["id", "local_ts"], "left").select("record_id", "snapshot_ts", "dock_bikes")


_BY_ID = """e AS (SELECT _id, try_cast(_id AS TIMESTAMP) AS snapshot_ts, unnest(stations) AS s,
                  generate_subscripts(stations, 1) AS pos FROM station_snapshots),
byid AS (SELECT snapshot_ts, s.id AS id, s.number AS number, s.name AS name, s.dock_bikes AS dock_bikes,
                s.free_bases AS free_bases
         FROM e WHERE s.id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY _id, s.id ORDER BY pos DESC) = 1)"""

TRIP_ORIGIN_AVAILABILITY_SQL = f"""WITH {DISTINCT_MOVEMENTS}, {_BY_ID},
t AS (SELECT record_id, idunplug_station, {LOCAL_TS} AS lt FROM m),
best AS (SELECT t.record_id, max(b.snapshot_ts) AS snapshot_ts FROM t JOIN byid b
         ON b.id = t.idunplug_station AND b.snapshot_ts <= t.lt GROUP BY t.record_id)
SELECT t.record_id, best.snapshot_ts, b.dock_bikes FROM t LEFT JOIN best USING (record_id)
LEFT JOIN byid b ON b.id = t.idunplug_station AND b.snapshot_ts = best.snapshot_ts"""


def _name_changes(snapshots: DataFrame) -> DataFrame:
    """Each station's first entry of a day, and those with another number or name than the entry before.

    Names seldom change, so these few tell what was published at any time.
    Snapshots move whole, with these fields only, and are taken apart where
    their entries are compared.
    """
    fields = ["id", "number", "name"]
    narrow = snapshots.select("_id", F.transform("stations", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("stations"))
    entries = stations.latest_entries(narrow.repartition("_id"), ["number", "name"], key="id", extra=())
    day = Window.partitionBy("id", F.to_date("snapshot_ts")).orderBy("snapshot_ts")
    said = F.struct("number", "name")
    return entries.select("id", "snapshot_ts", "number", "name", F.lag(said).over(day).alias("before")).where(
        ~F.col("before").eqNullSafe(said)).drop("before")


def trips_with_station_names(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination numbers and names as published in the latest snapshot before each trip."""
    movements = tables.movements(spark, root)
    ends = {"origin": "idunplug_station", "dest": "idplug_station"}
    changes = storage.materialize(_name_changes(tables.snapshots(spark, root)))
    found = storage.materialize(_published_before(movements, changes, list(ends.values()), ["number", "name"]).drop("snapshot_ts"))
    trips = _trips_local(movements, list(ends.values()))
    for end, station in ends.items():
        trips = trips.join(found.select(F.col("id").alias(station), "local_ts", F.col("number").alias(f"{end}_number"),
                                        F.col("name").alias(f"{end}_name")), [station, "local_ts"], "left")
    return trips.select("record_id", "origin_number", "origin_name", "dest_number", "dest_name")


TRIPS_WITH_STATION_NAMES_SQL = f"""WITH {DISTINCT_MOVEMENTS}, {_BY_ID},
t AS (SELECT record_id, idunplug_station, idplug_station, {LOCAL_TS} AS lt FROM m),
bo AS (SELECT t.record_id, max(b.snapshot_ts) AS ts FROM t JOIN byid b
       ON b.id = t.idunplug_station AND b.snapshot_ts <= t.lt GROUP BY ALL),
bd AS (SELECT t.record_id, max(b.snapshot_ts) AS ts FROM t JOIN byid b
       ON b.id = t.idplug_station AND b.snapshot_ts <= t.lt GROUP BY ALL)
SELECT t.record_id, o.number AS origin_number, o.name AS origin_name, d.number AS dest_number, d.name AS dest_name
FROM t LEFT JOIN bo USING (record_id) LEFT JOIN byid o ON o.id = t.idunplug_station AND o.snapshot_ts = bo.ts
LEFT JOIN bd ON bd.record_id = t.record_id LEFT JOIN byid d ON d.id = t.idplug_station AND d.snapshot_ts = bd.ts"""


def station_rebalancing_needs(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked within each local hour by how soon they would be full or empty."""
    return stations.rebalancing_needs(tables.movements(spark, root), tables.snapshots(spark, root))


STATION_REBALANCING_NEEDS_SQL = f"""WITH {DISTINCT_MOVEMENTS}, {_BY_ID},
t AS (SELECT idunplug_station, idplug_station, {LOCAL_TS} AS lt FROM m WHERE user_type <> 3),
g AS (SELECT idunplug_station AS station_id, hour(lt) AS hour, -1 AS gain FROM t WHERE lt IS NOT NULL
      UNION ALL SELECT idplug_station, hour(lt), 1 FROM t WHERE lt IS NOT NULL),
net AS (SELECT station_id, hour, sum(gain) AS gain FROM g GROUP BY ALL),
s AS (SELECT id AS station_id, hour(snapshot_ts) AS hour, avg(dock_bikes) AS avg_bikes, avg(free_bases) AS avg_free_docks
      FROM byid GROUP BY ALL),
a AS (SELECT s.*, coalesce(gain / (SELECT count(DISTINCT lt::DATE) FROM t), 0)::DOUBLE AS avg_net_gain
      FROM s LEFT JOIN net USING (station_id, hour)),
h AS (SELECT *, CASE WHEN avg_net_gain > 0 THEN avg_free_docks / avg_net_gain
                     WHEN avg_net_gain < 0 THEN avg_bikes / -avg_net_gain END AS hours_to_limit FROM a)
SELECT station_id, hour::INT AS hour, avg_net_gain, avg_bikes, avg_free_docks, hours_to_limit,
  (row_number() OVER (PARTITION BY hour ORDER BY hours_to_limit NULLS LAST, station_id))::INT AS rank FROM h"""


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Gaps and faults in each month's snapshots, to judge how far availability results can be trusted."""
    return stations.snapshot_quality(tables.snapshots(spark, root))


SNAPSHOT_QUALITY_REPORT_SQL = """WITH d AS (SELECT DISTINCT ON (_id) _id, file_month, stations,
           try_cast(_id AS TIMESTAMP) AS ts FROM station_snapshots),
e AS (SELECT _id, unnest(stations) AS s FROM d),
c AS (SELECT _id, count(*) AS n_entries, count(s.number) AS named, count(DISTINCT s.number) AS listed,
        count_if(s.dock_bikes IS NULL) AS n_no_count, count_if(s.dock_bikes > s.total_bases) AS n_over_capacity,
        count_if(s.activate = 0) AS n_out_of_service FROM e GROUP BY _id),
g AS (SELECT _id, file_month, epoch(ts) - epoch(lag(ts) OVER (ORDER BY ts, _id)) AS gap FROM d)
SELECT file_month, count(*)::BIGINT AS n_snapshots, coalesce(sum(n_entries), 0)::BIGINT AS n_entries,
  sum((SELECT count(DISTINCT s.number) FROM e) - coalesce(listed, 0))::BIGINT AS n_absent,
  coalesce(sum(named - listed), 0)::BIGINT AS n_relisted, coalesce(sum(n_no_count), 0)::BIGINT AS n_no_count,
  coalesce(sum(n_over_capacity), 0)::BIGINT AS n_over_capacity,
  coalesce(sum(n_out_of_service), 0)::BIGINT AS n_out_of_service, max(gap) AS longest_gap_s
FROM g LEFT JOIN c USING (_id) GROUP BY file_month"""
