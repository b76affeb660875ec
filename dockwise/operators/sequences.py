"""Ordered scans over long per-key histories, split into blocks of time.

A window over a key's whole history runs in one task per key; for station
histories that caps parallelism at the number of stations, whatever the
cluster size.  These helpers compute the same results with windows over
(key, block) partitions, where a block is a time bucket, plus a small
table with one row per (key, block) that carries values across block
boundaries.  Every block is processed independently and the carry table
grows with keys x buckets, not with the rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, by: Sequence[str], block: str, order: Sequence[str], value: Column,
                out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the key up to and including this one."""
    by = list(by)
    local_w = Window.partitionBy(*by, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    marked = df.withColumn("_v", value).withColumn("_local", F.sum("_v").over(local_w))
    totals = marked.groupBy(*by, block).agg(F.sum("_v").alias("_tot"))
    carry_w = Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*by, block, F.coalesce(F.sum("_tot").over(carry_w), F.lit(0)).alias("_carry"))
    return (marked.join(carry, [*by, block]).withColumn(out, F.col("_local") + F.col("_carry"))
            .drop("_v", "_local", "_carry"))


def with_previous(df: DataFrame, by: Sequence[str], block: str, order: Sequence[str], cols: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the key (null for the first)."""
    by = list(by)
    w = Window.partitionBy(*by, block).orderBy(*order)
    row = F.struct(*[F.col(c) for c in cols])
    marked = df.withColumn("_first", F.lag(F.lit(1)).over(w).isNull()).withColumn("_prev", F.lag(row).over(w))
    last = marked.groupBy(*by, block).agg(F.max_by(row, F.struct(*[F.col(o) for o in order])).alias("_last"))
    carry_w = Window.partitionBy(*by).orderBy(block)
    carry = last.select(*by, block, F.lag("_last").over(carry_w).alias("_carry"))
    joined = marked.join(carry, [*by, block])
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.select(*df.columns, *[prev.getField(c).alias(prefix + c) for c in cols])
