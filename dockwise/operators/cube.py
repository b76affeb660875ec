"""Ridership counted for every combination of dimensions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.records import distinct_records

# Each dimension and its part of ``level``.
DIMENSIONS = {"file_month": 8, "user_type": 4, "age_band": 2, "origin_id": 1}
# The first columns of these orders are, between them, all 16 subsets of the dimensions.
ORDERS = (("file_month", "user_type", "age_band", "origin_id"), ("user_type", "age_band", "origin_id"),
          ("age_band", "file_month", "origin_id"), ("origin_id", "file_month", "user_type"),
          ("user_type", "origin_id"), ("age_band", "origin_id"))


def _level(kept) -> int:
    return sum(part for name, part in DIMENSIONS.items() if name not in kept)


def ridership_cube(movements: DataFrame) -> DataFrame:
    """Trips and distinct rider-days by month, user type, age band and origin, with all subtotals.

    ``level`` says what a row spans: 8 all months, 4 all user types, 2 all age
    bands, 1 all origins, added up.  A null age band on a level without 2 means
    trips that state no age.

    Trips are counted per combination and rider-day first.  The rows of a
    rider-day then meet in one task, which marks for every level the first row
    of each combination, so rider-days are counted by adding up marks and only
    the small table of combinations is shuffled for the 16 levels.
    """
    trips = distinct_records(movements, ["file_month", "user_type", "ageRange", "idunplug_station", "user_day_code"])
    counted = trips.groupBy("file_month", "user_type", F.col("ageRange").alias("age_band"), F.col("idunplug_station").alias("origin_id"),
                            "user_day_code").agg(F.count("*").alias("n")).repartition("user_day_code")
    marks = {}
    for order in ORDERS:
        rows = Window.partitionBy("user_day_code").orderBy(*order)
        new = F.lag(F.lit(True)).over(rows).isNull()
        for i in range(len(order) + 1):
            if i:
                new = new | ~F.col(order[i - 1]).eqNullSafe(F.lag(order[i - 1]).over(rows))
            marks.setdefault(_level(order[:i]), F.col("user_day_code").isNotNull() & new)
    marked = counted.select("*", *[mark.alias(f"_{level}") for level, mark in marks.items()])
    types = {name: counted.schema[name].dataType for name in DIMENSIONS}
    levels = marked.select("n", F.inline(F.array(*[F.struct(
        F.lit(level).alias("level"),
        *[(F.lit(None).cast(types[name]) if level & part else F.col(name)).alias(name) for name, part in DIMENSIONS.items()],
        F.col(f"_{level}").alias("new")) for level in sorted(marks)])))
    return levels.groupBy("level", *DIMENSIONS).agg(F.sum("n").alias("n_trips"), F.count_if("new").alias("n_rider_days"))
