"""Live departure counts from a stream of trip records.

Records can be delivered twice as exact copies, and months can arrive in any
order, so no record may ever be dropped as late.  The ids of all counted
records are therefore kept for good, as files by month and batch next to the
counts: each batch is compared only with the ids of its own months, and they
never have to fit in memory.  A batch then adds its new records to the counts
they change.  What a batch writes is kept under its number, so a batch that is
run again after a stop replaces its own rows and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from dockwise.functions.codes import ANNUAL_PASS
from dockwise.functions.times import unplug_instant
from dockwise.operators.ranking import ranked
from dockwise.operators.records import TRIP_COLUMNS, distinct_records
from dockwise.streaming.batches import BATCH_BYTES, arriving, before_batch, latest_per_key, read_batches, trigger, write_batch

RECORD_SCHEMA = StructType([StructField("record_id", StringType()), StructField("file_month", StringType())])
HOURLY_SCHEMA = StructType([StructField("idunplug_station", IntegerType()), StructField("hour_start", TimestampType()),
                            StructField("n_trips", LongType())])
ORIGIN_SCHEMA = StructType([StructField("idunplug_station", IntegerType()), StructField("n_trips", LongType())])


def movement_schema(spark: SparkSession, sample_path: str) -> StructType:
    return spark.read.parquet(sample_path).select(*TRIP_COLUMNS).schema


def _start_counts(records: DataFrame, out: str, checkpoint: str, keys: Sequence[str], schema: StructType,
                  available_now: bool, keyed: Callable[[DataFrame], DataFrame] = lambda trips: trips) -> StreamingQuery:
    """Keep the number of distinct ``records`` per ``keys`` under ``out``/counts current; ``keyed`` adds keys to new records."""
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = [r[0] for r in batch.select("file_month").distinct().collect()]
        counted = before_batch(read_batches(spark, f"{out}/records", RECORD_SCHEMA), batch_id).where(F.col("file_month").isin(months))
        fresh = distinct_records(batch).join(counted.select("record_id"), "record_id", "left_anti").persist()
        try:
            write_batch(fresh.select("record_id", "file_month"), f"{out}/records", batch_id, ["file_month"])
            added = keyed(fresh).groupBy(*keys).agg(F.count("*").alias("n_trips"))
            earlier = latest_per_key(before_batch(read_batches(spark, f"{out}/counts", schema), batch_id), keys, [])
            same = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
            changed = added.alias("a").join(earlier.alias("e"), same, "left").select(
                *[f"a.{k}" for k in keys], (F.col("a.n_trips") + F.coalesce("e.n_trips", F.lit(0))).alias("n_trips"))
            write_batch(changed, f"{out}/counts", batch_id)
        finally:
            fresh.unpersist()

    return (records.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(**trigger(available_now)).start())


def start_hourly_departures(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                            batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Keep per-(station, UTC hour) departure counts under ``out`` current as files land in ``source``."""
    def by_hour(trips: DataFrame) -> DataFrame:
        # The generator keeps the time from being parsed again for each use.
        timed = trips.select("idunplug_station", F.inline(F.array(F.struct(F.unix_seconds(unplug_instant("unplug_hourTime")).alias("s")))))
        # Truncated on epoch seconds, so the hour is the UTC hour whatever the session time zone.
        return timed.where(F.col("s").isNotNull()).select(
            "idunplug_station", F.timestamp_seconds(F.col("s") - F.pmod("s", F.lit(3600))).alias("hour_start"))

    trips = arriving(spark, source, schema, batch_bytes).select("record_id", "file_month", "idunplug_station", "unplug_hourTime")
    return _start_counts(trips, out, checkpoint, ["idunplug_station", "hour_start"], HOURLY_SCHEMA, available_now, by_hour)


def hourly_departures_table(spark: SparkSession, out: str) -> DataFrame:
    """The current counts: the latest upsert of each (station, hour)."""
    return latest_per_key(read_batches(spark, f"{out}/counts", HOURLY_SCHEMA), ["idunplug_station", "hour_start"], [])


def start_running_origin_counts(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                                user_type: int = ANNUAL_PASS, batch_bytes: int = BATCH_BYTES,
                                available_now: bool = True) -> StreamingQuery:
    """Keep per-origin departure counts of a user type under ``out`` current as files land."""
    trips = arriving(spark, source, schema, batch_bytes).where(F.col("user_type") == F.lit(user_type))
    return _start_counts(trips.select("record_id", "file_month", "idunplug_station"), out, checkpoint, ["idunplug_station"],
                         ORIGIN_SCHEMA, available_now)


def running_top_origins(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The live ranking from the latest counts."""
    counts = latest_per_key(read_batches(spark, f"{out}/counts", ORIGIN_SCHEMA), ["idunplug_station"], [])
    return ranked(counts, [F.desc("n_trips"), F.asc("idunplug_station")], k)
