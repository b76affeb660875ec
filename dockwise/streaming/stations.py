"""Streams of station snapshots: the current status table and empty-station alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from dockwise.functions.times import snapshot_time
from dockwise.operators.sequences import with_previous
from dockwise.storage import materialize
from dockwise.streaming.batches import BATCH_BYTES, arriving, latest_per_key, read_batches, trigger, write_batch

STATUS_FIELDS = ("id", "name", "total_bases", "dock_bikes", "activate")


def _entries(snapshots: DataFrame, fields) -> DataFrame:
    rows = snapshots.select(snapshot_time("_id").alias("snapshot_ts"), F.posexplode("stations").alias("pos", "e"))
    return rows.select("snapshot_ts", "pos", F.col("e.number").alias("number"),
                       *[F.col(f"e.{f}").alias(f) for f in fields]).where(
        F.col("number").isNotNull() & F.col("snapshot_ts").isNotNull())


def start_latest_status(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                        batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Keep each number's latest published status under ``out``; an older snapshot never wins."""
    snaps = arriving(spark, source, schema, batch_bytes)
    entries = _entries(snaps, STATUS_FIELDS)
    order = F.struct("snapshot_ts", "pos")
    latest = entries.groupBy("number").agg(
        F.max_by(F.struct("snapshot_ts", *STATUS_FIELDS), order).alias("s"))
    flat = latest.select("number", "s.*")
    return (flat.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, out, bid))
            .option("checkpointLocation", checkpoint).trigger(**trigger(available_now)).start())


STATUS_SCHEMA = StructType([
    StructField("number", StringType()), StructField("snapshot_ts", TimestampNTZType()), StructField("id", IntegerType()),
    StructField("name", StringType()), StructField("total_bases", IntegerType()), StructField("dock_bikes", IntegerType()),
    StructField("activate", IntegerType())])


def latest_status_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out, STATUS_SCHEMA), ["number"], ["snapshot_ts"])


OBSERVATION_SCHEMA = StructType([
    StructField("snapshot_ts", TimestampNTZType()), StructField("pos", IntegerType()),
    StructField("number", StringType()), StructField("dock_bikes", IntegerType())])


def start_empty_station_alerts(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                               batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Store each station's bike counts under ``out`` as snapshots stream in, in any order.

    :func:`alerts_table` reads the alerts from them.  The stream itself keeps
    no state, so a late snapshot counts like any other.
    """
    snaps = arriving(spark, source, schema, batch_bytes)
    return (_entries(snaps, ["dock_bikes"]).writeStream.outputMode("append")
            .foreachBatch(lambda df, bid: write_batch(df, out, bid))
            .option("checkpointLocation", checkpoint).trigger(**trigger(available_now)).start())


def alerts_table(spark: SparkSession, out: str) -> DataFrame:
    """One alert per run of snapshots without a bike, with the bikes the station had before.

    A snapshot that arrives late can add an alert or move one to an earlier time.
    """
    seen = read_batches(spark, out, OBSERVATION_SCHEMA).groupBy("number", "snapshot_ts").agg(
        F.max_by("dock_bikes", "pos").alias("dock_bikes")).where(F.col("dock_bikes").isNotNull())
    daily = materialize(seen.withColumn("_day", F.to_date("snapshot_ts")))
    found = with_previous(daily, ["number"], "_day", ["snapshot_ts"], ["dock_bikes"], prefix="_p_")
    before = F.col("_p_dock_bikes")
    return found.where((F.col("dock_bikes") == 0) & (before.isNull() | (before > 0))).select(
        "number", F.col("snapshot_ts").alias("start_ts"), before.alias("n_prior_bikes"))
