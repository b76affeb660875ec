"""Station snapshots: entries, the station dimension, occupancy and service levels.

A snapshot lists every station with its counts.  Copies of a snapshot
(same ``_id``) are identical, and a station number can be listed twice in
one snapshot, in which case its later entry counts.  Both rules are applied
by one aggregation over exploded entries keyed by (``_id``, number), which
spreads evenly because every snapshot contributes one key per station.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.codes import STAFF
from dockwise.functions.times import interval_seconds, snapshot_time
from dockwise.operators.calendar import with_local_time
from dockwise.operators.records import distinct_records
from dockwise.operators.sequences import running_sum, with_previous
from dockwise.storage import materialize

ENTRY_FIELDS = ("id", "name", "address", "latitude", "longitude", "total_bases", "dock_bikes", "free_bases",
                "activate", "no_available")


def snapshot_day_hour(snapshots: DataFrame) -> DataFrame:
    """One row per distinct snapshot with its day and time slices and wall-clock timestamp."""
    snaps = snapshots.select("_id", "snapshot_seq").distinct()
    return snaps.select(
        "_id", "snapshot_seq",
        F.substring("_id", 1, 10).alias("snapshot_day"),
        F.substring("_id", 12, 16).alias("snapshot_hour"),
        snapshot_time("_id").alias("snapshot_ts"),
    )


def _exploded(snapshots: DataFrame, fields: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    picked = snapshots.select("_id", *extra, F.posexplode("stations").alias("pos", "e"))
    return picked.select("_id", *extra, "pos", F.col("e.number").alias("number"),
                         *[F.col(f"e.{f}").alias(f) for f in fields])


def latest_entries(snapshots: DataFrame, fields: Sequence[str] = ENTRY_FIELDS, key: str = "number",
                   extra: Sequence[str] = ("file_month",)) -> DataFrame:
    """One row per (snapshot, station key): the later entry when a key is listed twice.

    Columns: ``_id``, ``snapshot_ts``, ``extra`` columns, the key and ``fields``.
    ``key`` is ``number`` (display number, exact text) or ``id``.
    """
    fields = [f for f in fields if f != key]
    rows = _exploded(snapshots, [f for f in dict.fromkeys([*fields, key]) if f != "number"], extra)
    rows = rows.where(F.col(key).isNotNull())
    entry = F.struct(*[F.col(f) for f in fields]) if fields else F.lit(None)
    agg = rows.groupBy("_id", key).agg(
        *[F.max(c).alias(c) for c in extra],
        F.max_by(entry, "pos").alias("e"),
    )
    return agg.select("_id", snapshot_time("_id").alias("snapshot_ts"), *extra, key,
                      *[F.col(f"e.{f}").alias(f) for f in fields])


def station_directory(snapshots: DataFrame) -> DataFrame:
    """The station dimension from the first snapshot in source order (later entry wins)."""
    # The smallest sequence number is read from that column alone and used as a literal,
    # so the second read is pruned to the row groups that can hold it.
    first_seq = snapshots.agg(F.min("snapshot_seq")).first()[0]
    first = snapshots.where(F.col("snapshot_seq") == F.lit(first_seq))
    fields = ["id", "latitude", "longitude", "name", "total_bases"]
    rows = _exploded(first, fields).where(F.col("number").isNotNull())
    agg = rows.groupBy("number").agg(F.max_by(F.struct(*fields), "pos").alias("e"))
    return agg.select("number", *[F.col(f"e.{f}").alias(f) for f in fields])


def station_lookup(snapshots: DataFrame, number: str) -> DataFrame:
    """The directory row of one display number (exact text), or no row."""
    return station_directory(snapshots).where(F.col("number") == F.lit(number))


def station_history(snapshots: DataFrame, number: str) -> DataFrame:
    """Every distinct snapshot narrowed to the entries of one number; a snapshot without it keeps one null row."""
    narrowed = snapshots.select(
        "_id", F.filter("stations", lambda s: s["number"] == F.lit(number)).alias("m")
    ).distinct()
    rows = narrowed.select("_id", F.posexplode_outer("m").alias("p", "e"))
    return rows.select(
        "_id", (F.col("p") + 1).cast("int").alias("pos"),
        F.col("e.dock_bikes").alias("dock_bikes"), F.col("e.total_bases").alias("total_bases"),
        F.col("e.name").alias("name"),
    )


def station_hourly_occupancy(snapshots: DataFrame) -> DataFrame:
    """Mean docked bikes and fill ratio per station number and hour of the snapshot's wall clock."""
    e = latest_entries(snapshots, ["dock_bikes", "total_bases"], extra=()).where(F.col("dock_bikes").isNotNull())
    fill = F.when(F.col("total_bases") > 0, F.col("dock_bikes") / F.col("total_bases"))
    return e.groupBy("number", F.hour("snapshot_ts").cast("int").alias("hour")).agg(
        F.count("*").alias("n_obs"), F.avg("dock_bikes").alias("avg_bikes"), F.avg(fill).alias("avg_fill"))


def station_service_level(snapshots: DataFrame) -> DataFrame:
    """Per station number and export month, the share of observations with a bike available."""
    e = latest_entries(snapshots, ["dock_bikes"]).where(F.col("dock_bikes").isNotNull())
    out = e.groupBy("number", "file_month").agg(
        F.count("*").alias("n_obs"), F.count_if(F.col("dock_bikes") > 0).alias("n_available"))
    return out.withColumn("share", F.col("n_available") / F.col("n_obs"))


def latest_capacity_by_id(snapshots: DataFrame) -> DataFrame:
    """Per station id, ``total_bases`` from the latest snapshot listing that id."""
    e = latest_entries(snapshots, ["total_bases"], key="id", extra=())
    return e.groupBy(F.col("id").alias("station_id")).agg(F.max_by("total_bases", "snapshot_ts").alias("total_bases"))


def station_utilization(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Departures per dock for each origin station id, with the station's most recent capacity.

    The capacity side has one row per station id (bounded by the network),
    and adaptive execution turns the join into a broadcast when it is small.
    """
    deps = (movements.select("record_id", "idunplug_station").distinct()
            .groupBy(F.col("idunplug_station").alias("station_id")).agg(F.count("*").alias("n_departures")))
    cap = latest_capacity_by_id(snapshots)
    out = deps.join(cap, "station_id", "left")
    per_base = F.when(F.col("total_bases") > 0, F.col("n_departures") / F.col("total_bases"))
    return out.select("station_id", "n_departures", "total_bases", per_base.alias("per_base"))


def _episodes(entries: DataFrame, flag, key: str = "number") -> DataFrame:
    """Maximal runs of consecutive flagged entries per station key, ordered by snapshot time.

    ``grp`` counts the unflagged entries seen so far, so every entry of one
    run shares it and the unflagged entry that ends run ``g`` is the one
    whose count is ``g + 1``; an equi-join on (key, grp) attaches it.
    The running count is computed per (key, day) with a carry between
    days, so the work spreads over station-days.
    """
    marked = materialize(entries.withColumn("_flag", flag).withColumn("_day", F.date_trunc("day", "snapshot_ts")))
    marked = running_sum(marked, [key], "_day", ["snapshot_ts", "_id"],
                         F.when(F.col("_flag"), 0).otherwise(1), "grp")
    runs = marked.where("_flag").groupBy(key, "grp").agg(
        F.min("snapshot_ts").alias("start_ts"), F.count("*").alias("n_snapshots"))
    ends = marked.where(~F.col("_flag")).select(key, (F.col("grp") - 1).alias("grp"),
                                                F.col("snapshot_ts").alias("end_ts"))
    return runs.join(ends, [key, "grp"], "left").select(key, "start_ts", "end_ts", "n_snapshots")


def empty_station_episodes(snapshots: DataFrame, key: str = "number") -> DataFrame:
    """Periods in which a station, told by its ``number`` or ``id``, showed no docked bike."""
    e = latest_entries(snapshots, ["dock_bikes"], key=key, extra=()).where(F.col("dock_bikes").isNotNull())
    return _episodes(e, F.col("dock_bikes") == 0, key)


def full_station_episodes(snapshots: DataFrame) -> DataFrame:
    """Periods in which a station number had no free dock (bikes at or above capacity)."""
    e = latest_entries(snapshots, ["dock_bikes", "total_bases"], extra=()).where(
        F.col("dock_bikes").isNotNull() & F.col("total_bases").isNotNull())
    return _episodes(e, F.col("dock_bikes") >= F.col("total_bases"))


VERSION_ATTRS = ("name", "total_bases", "latitude", "longitude")


def versions_of(entries: DataFrame) -> DataFrame:
    """Versions from per-number entries (``number, snapshot_ts, _id``, the attributes, ``_w`` snapshots each).

    A version starts at a number's first entry and wherever an attribute
    differs from the previous entry (null-safe, exact text).  Previous
    entries and the running version count are computed per (number, day)
    with carries between days (:mod:`dockwise.operators.sequences`).
    Columns: number, valid_from, valid_to, the attributes, n_snapshots, last_ts.
    """
    attrs = list(VERSION_ATTRS)
    e = materialize(entries.withColumn("_day", F.date_trunc("day", "snapshot_ts")))
    e = with_previous(e, ["number"], "_day", ["snapshot_ts", "_id"], ["snapshot_ts", *attrs], prefix="_p_")
    changed = F.col("_p_snapshot_ts").isNull()
    for a in attrs:
        changed = changed | ~F.col(f"_p_{a}").eqNullSafe(F.col(a))
    marked = running_sum(e, ["number"], "_day", ["snapshot_ts", "_id"], changed.cast("int"), "version")
    versions = marked.groupBy("number", "version").agg(
        F.min("snapshot_ts").alias("valid_from"),
        F.max("snapshot_ts").alias("last_ts"),
        F.min_by(F.struct(*attrs), "snapshot_ts").alias("a"),
        F.sum("_w").cast("bigint").alias("n_snapshots"),
    )
    wv = Window.partitionBy("number").orderBy("version")
    return versions.select(
        "number", "valid_from", F.lead("valid_from").over(wv).alias("valid_to"),
        *[F.col(f"a.{x}").alias(x) for x in attrs], "n_snapshots", "last_ts",
    )


def version_entries(snapshots: DataFrame) -> DataFrame:
    e = latest_entries(snapshots, list(VERSION_ATTRS), extra=())
    return e.select("number", "snapshot_ts", "_id", *VERSION_ATTRS, F.lit(1).alias("_w"))


def attribute_versions_columns() -> list[str]:
    return ["number", "valid_from", "valid_to", *VERSION_ATTRS, "n_snapshots"]


def attribute_versions(snapshots: DataFrame) -> DataFrame:
    """Versions of each number's published (name, total_bases, latitude, longitude) with validity intervals."""
    return versions_of(version_entries(snapshots)).drop("last_ts")


def rebalancing_needs(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per station and local hour, the expected net gain of bikes against free docks and bikes.

    Staff trips are rebalancing themselves and don't count.  Trips are first
    reduced to one row per station, day and hour; the days in that small table
    also give the number of days the gains are averaged over.
    """
    trips = with_local_time(distinct_records(
        movements.where(F.col("user_type") != STAFF), ["idunplug_station", "idplug_station", "unplug_hourTime"]))
    moves = trips.where(F.col("local_ts").isNotNull()).select("local_ts", F.inline(F.array(
        F.struct(F.col("idunplug_station").alias("station_id"), F.lit(-1).alias("gain")),
        F.struct(F.col("idplug_station").alias("station_id"), F.lit(1).alias("gain")))))
    daily = materialize(moves.groupBy("station_id", F.date_trunc("hour", "local_ts").alias("_at")).agg(
        F.sum("gain").alias("gain")))
    days = daily.agg(F.count_distinct(F.to_date("_at"))).scalar()
    net = daily.groupBy("station_id", F.hour("_at").alias("hour")).agg(F.sum("gain").alias("gain"))
    entries = latest_entries(snapshots, ["dock_bikes", "free_bases"], key="id", extra=())
    stock = entries.groupBy(F.col("id").alias("station_id"), F.hour("snapshot_ts").alias("hour")).agg(
        F.avg("dock_bikes").alias("avg_bikes"), F.avg("free_bases").alias("avg_free_docks"))
    gain = F.col("avg_net_gain")
    out = stock.join(net, ["station_id", "hour"], "left").withColumn(
        "avg_net_gain", F.coalesce(F.try_divide("gain", days), F.lit(0.0))).withColumn(
        "hours_to_limit", F.when(gain > 0, F.col("avg_free_docks") / gain).when(gain < 0, F.col("avg_bikes") / -gain))
    urgency = Window.partitionBy("hour").orderBy(F.asc_nulls_last("hours_to_limit"), "station_id")
    return out.select("station_id", "hour", "avg_net_gain", "avg_bikes", "avg_free_docks", "hours_to_limit",
                      F.row_number().over(urgency).cast("int").alias("rank"))


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Per export month, gaps and faults in the snapshots.

    Each snapshot is reduced to a few counts where it is read, so only those
    are shuffled, never its station list.
    """
    def entries(condition):
        return F.size(F.filter("stations", condition))

    numbers = F.filter(F.transform("stations", lambda e: e["number"]), lambda n: n.isNotNull())
    known = snapshots.select(F.explode(numbers).alias("number")).agg(F.count_distinct("number")).scalar()
    per_snapshot = materialize(snapshots.select(
        "_id", "file_month", snapshot_time("_id").alias("snapshot_ts"), F.size("stations").alias("n_entries"),
        F.size(numbers).alias("_numbers"), F.size(F.array_distinct(numbers)).alias("_listed"),
        entries(lambda e: e["dock_bikes"].isNull()).alias("n_no_count"),
        entries(lambda e: e["dock_bikes"] > e["total_bases"]).alias("n_over_capacity"),
        entries(lambda e: e["activate"] == 0).alias("n_out_of_service")).distinct().withColumn(
        "_day", F.to_date("snapshot_ts")).withColumn("_network", F.lit(1)))
    timed = with_previous(per_snapshot, ["_network"], "_day", ["snapshot_ts", "_id"], ["snapshot_ts"], prefix="_p_")
    seconds = interval_seconds(F.col("snapshot_ts") - F.col("_p_snapshot_ts"))
    return timed.groupBy("file_month").agg(
        F.count("*").alias("n_snapshots"), F.sum("n_entries").alias("n_entries"),
        F.sum(known - F.col("_listed")).alias("n_absent"), F.sum(F.col("_numbers") - F.col("_listed")).alias("n_relisted"),
        *[F.sum(c).alias(c) for c in ("n_no_count", "n_over_capacity", "n_out_of_service")],
        F.max(seconds).alias("longest_gap_s"))
