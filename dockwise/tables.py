"""Locating the input tables.

Every job reads its inputs from a root folder that holds one Parquet
dataset per table (``<root>/<name>.parquet``).  Only these helpers know that
layout, so a job can be pointed at any copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVEMENTS = "movements"
SNAPSHOTS = "station_snapshots"
EXPORT_LINES = "export_lines"
AVAILABILITY_REQUESTS = "availability_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def movements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MOVEMENTS)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOTS)


def export_lines(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """Raw export lines; ``spread`` deals them out to all cores if the table lies in fewer splits than that.

    Parsing JSON costs far more than reading it, and a small export can sit in
    a single Parquet row group, which is one task.  The number of splits of a
    plain scan is known without running anything.  A table that fills the
    cluster anyway is left as it is, so no shuffle is added at scale.
    """
    lines = read_table(spark, root, EXPORT_LINES)
    cores = spark.sparkContext.defaultParallelism
    return lines.repartition(cores) if spread and lines.rdd.getNumPartitions() < cores else lines


def availability_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AVAILABILITY_REQUESTS)
