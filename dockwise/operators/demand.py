"""Departures that stations lost while they had no bike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.codes import STAFF
from dockwise.functions.times import clock_hour, interval_seconds, snapshot_time
from dockwise.operators.calendar import with_local_time
from dockwise.operators.records import distinct_records
from dockwise.operators.stations import empty_station_episodes
from dockwise.storage import materialize


def unmet_demand(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per station id: hours without a bike, and the departures expected in them.

    What a station would have seen in an hour of day is its mean number of
    departures over the clock hours in which it always had a bike.  Trips and
    empty periods are first reduced to one row per station and clock hour.
    Staff trips don't count.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    span = snapshots.agg(F.min(snapshot_time("_id")).alias("first"), F.max(snapshot_time("_id")).alias("last"))
    first_hour, last_hour = clock_hour("first"), clock_hour("last")
    clock = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence(first_hour, last_hour, hour)).alias("at"))
    per_hour_of_day = clock.groupBy(F.hour("at").alias("hour")).agg(F.count("*").alias("n_hours"))

    periods = empty_station_episodes(snapshots, "id").withColumn("last", span.select("last").scalar()).select(
        F.col("id").alias("station_id"), "start_ts", F.coalesce("end_ts", "last").alias("end_ts"))
    touched = periods.select("*", F.explode(F.sequence(
        clock_hour("start_ts"), clock_hour("end_ts"), hour)).alias("at"))
    overlap = interval_seconds(F.least("end_ts", F.col("at") + hour) - F.greatest("start_ts", "at")) / 3600
    empty = materialize(touched.withColumn("share", overlap).where(F.col("share") > 0)
                        .groupBy("station_id", "at").agg(F.sum("share").alias("share")))

    trips = with_local_time(distinct_records(movements.where(F.col("user_type") != STAFF),
                                             ["idunplug_station", "unplug_hourTime"]))
    departures = trips.groupBy(F.col("idunplug_station").alias("station_id"), clock_hour("local_ts").alias("at")).agg(
        F.count("*").alias("n")).join(clock, "at", "left_semi")
    served = departures.join(empty, ["station_id", "at"], "left_anti").groupBy(
        "station_id", F.hour("at").alias("hour")).agg(F.sum("n").alias("n"))
    by_hour = empty.groupBy("station_id", F.hour("at").alias("hour")).agg(
        F.sum("share").alias("share"), F.count("*").alias("n_empty"))
    demand = F.coalesce(F.try_divide(F.coalesce("n", F.lit(0)), F.col("n_hours") - F.col("n_empty")), F.lit(0.0))
    lost = by_hour.join(per_hour_of_day, "hour").join(served, ["station_id", "hour"], "left").groupBy("station_id").agg(
        F.sum("share").alias("empty_hours"), F.sum(F.col("share") * demand).alias("lost_departures"))
    known = snapshots.select(F.explode("stations.id").alias("station_id")).where(F.col("station_id").isNotNull()).distinct()
    return known.join(lost, "station_id", "left").select(
        "station_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("empty_hours", "lost_departures")])
