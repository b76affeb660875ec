"""Blocked running sums and previous-row lookups equal a window over each key's whole history."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockwise.operators.sequences import running_sum, with_previous


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c", "d"])
        t = rnd.randrange(0, 500)
        rows.append((key, t, i, t // rnd.choice([10, 50, 1000]), rnd.choice([0, 1, 2, None])))
    return rows


def test_blocked_scans_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, i int, blk int, v int")
    order = ["t", "i"]
    # Blocks must follow the order; make them a coarsening of t.
    df = df.withColumn("blk", F.floor(F.col("t") / 37))
    got = running_sum(df, ["k"], "blk", order, F.coalesce("v", F.lit(0)), "s")
    got = with_previous(got, ["k"], "blk", order, ["v", "t"])
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"))
    cols = ["k", "t", "i", "s", "prev_v", "prev_t"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
