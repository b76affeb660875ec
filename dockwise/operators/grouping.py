"""Spreading costly groups over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_groups(df: DataFrame, key: str) -> DataFrame:
    """Deal the groups of ``key`` to as many tasks as a shuffle may have.

    Adaptive execution merges partitions by their bytes.  Groups that are
    small but take long to work on would end up in one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
