"""Top-k helpers with deterministic tie-breaking.

A global top-k is planned as ``TakeOrderedAndProject`` (each task keeps its
own k best, Spark's driver merges k per task); a per-group top-k uses
``row_number`` over a window, which Spark pre-filters per task with
``WindowGroupLimit`` before the shuffle.  Ties are broken by the listed key
columns so results never depend on task order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rank rows 1, 2, ... by ``order`` and keep the first ``k`` (all when None)."""
    if k is not None:
        df = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def ranked_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                     rank_col: str = "rank") -> DataFrame:
    """Within each group of ``by``, rank rows by ``order`` and keep ranks 1..k."""
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= F.lit(int(k)))
    return out.select(*by, rank_col, *[c for c in df.columns if c not in by])
