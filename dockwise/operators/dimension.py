"""The station dimension as a versioned table that grows by appends.

Layout under a folder, each with one partition per append (``generation=<g>``):

* ``entries/``: what the snapshots of that append say about each number.
* ``closed/``: the versions that ended in it (``valid_to`` set).
* ``open/``: the current version of every number (``valid_to`` null) with the
  time of its last snapshot, and ``since``, the generation from which the
  closed versions of the number count.

The open versions are written last, so they complete a generation.  After a
stop in between, the next run writes the same generation again and replaces
what was left of it.  Starting anew in a folder replaces the whole table.

Appending later snapshots continues from the open versions: one still current
grows or closes.  Where a snapshot comes late, or again, all versions of the
numbers in it are computed anew from their entries; ``since`` then retires the
earlier ones.  The result is that of one pass over all snapshots, in whatever
order they came.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.stations import VERSION_ATTRS, version_entries, versions_of
from dockwise.storage import materialize


def _generations(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder}/open")
    except AnalysisException:
        return None


def _write(versions: DataFrame, entries: DataFrame, folder: str, generation: int) -> None:
    versions = materialize(versions)
    ended = F.col("valid_to").isNotNull()
    replaced = "dynamic" if generation else "static"
    for part, name in ((entries, "entries"), (versions.where(ended).drop("last_ts", "since"), "closed"), (versions.where(~ended), "open")):
        part.withColumn("generation", F.lit(generation)).write.mode("overwrite").option(
            "partitionOverwriteMode", replaced).partitionBy("generation").parquet(f"{folder}/{name}")


def write_station_versions(snapshots: DataFrame, folder: str) -> None:
    """Start a versioned station dimension from a set of snapshots."""
    entries = materialize(version_entries(snapshots))
    _write(versions_of(entries).withColumn("since", F.lit(0)), entries, folder, 0)


def append_station_snapshots(spark: SparkSession, folder: str, snapshots: DataFrame) -> None:
    """Extend the dimension with more snapshots, in any order, without rewriting what is there."""
    generations = _generations(spark, folder)
    if generations is None:
        write_station_versions(snapshots, folder)
        return
    last = generations.agg(F.max("generation")).first()[0]
    current = generations.where(F.col("generation") == F.lit(last)).drop("generation")
    fresh = materialize(version_entries(snapshots))
    late = materialize(fresh.join(current.select("number", "last_ts"), "number").where(
        F.col("snapshot_ts") <= F.col("last_ts")).select("number").distinct())
    # Each current version re-enters as one entry at its start, weighted by its snapshot count.
    on_time = current.join(late, "number", "left_anti")
    seeds = on_time.select("number", F.col("valid_from").alias("snapshot_ts"), F.lit("").alias("_id"),
                           *VERSION_ATTRS, F.col("n_snapshots").cast("int").alias("_w"))
    merged = versions_of(seeds.unionByName(fresh.join(late, "number", "left_anti")))
    # A seed's own last snapshot time survives when nothing new extends it.
    merged = merged.join(on_time.select("number", "valid_from", F.col("last_ts").alias("_old_last")),
                         ["number", "valid_from"], "left").withColumn(
        "last_ts", F.greatest("last_ts", "_old_last")).drop("_old_last").join(
        on_time.select("number", "since"), "number", "left").withColumn("since", F.coalesce("since", F.lit(last + 1)))
    stored = spark.read.parquet(f"{folder}/entries").where(F.col("generation") <= F.lit(last)).drop("generation")
    known = stored.join(late, "number").unionByName(fresh.join(late, "number")).dropDuplicates(["number", "_id"])
    anew = versions_of(known).withColumn("since", F.lit(last + 1))
    _write(merged.unionByName(anew.select(merged.columns)), fresh, folder, last + 1)


def read_station_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version: the closed ones and the current generation's open ones."""
    generations = spark.read.parquet(f"{folder}/open")
    last = generations.agg(F.max("generation")).first()[0]
    current = generations.where(F.col("generation") == F.lit(last)).drop("generation", "last_ts")
    open_now = current.drop("since")
    try:
        closed = spark.read.parquet(f"{folder}/closed").where(F.col("generation") <= F.lit(last)).join(
            current.select("number", "since"), "number").where(F.col("generation") >= F.col("since")).drop("generation", "since")
    except AnalysisException:  # no version has ended yet
        return open_now
    return closed.unionByName(open_now)
