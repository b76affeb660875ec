"""Fastest ways to ride between stations that no trip links directly, with changes of bike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators.records import distinct_records, of_user_type
from dockwise.storage import materialize

UNKNOWN_STATION = 0
MOST_RIDES = 1 << 20


def fastest_chains(rides: DataFrame) -> DataFrame:
    """The fastest chain of one or more ``rides`` (src, dst, cost) per pair: origin, dest, cost, n_rides, path.

    Costs are positive whole numbers.  Of equally fast chains, one with the
    fewest rides counts.  Each round adds one ride to the chains that the
    round before improved, so there are about as many rounds as the longest
    fastest chain has rides.  The tables hold one row per pair of stations,
    however many trips there were.
    """
    # One number orders chains by cost and then by rides; a chain visits no station twice.
    rides = materialize(rides.where(F.col("src") != F.col("dst")).select(
        "src", "dst", (F.col("cost") * MOST_RIDES + 1).alias("ride")))
    best = improved = rides.select(F.col("src").alias("origin"), F.col("dst").alias("dest"), F.col("ride").alias("rank"),
                                   F.concat_ws(">", "src", "dst").alias("path"))
    while not improved.isEmpty():
        longer = improved.drop("path").join(rides, F.col("dest") == F.col("src")).where(F.col("dst") != F.col("origin"))
        rank = F.col("rank") + F.col("ride")
        found = longer.groupBy("origin", "dst").agg(F.min(rank).alias("new"), F.min_by("src", rank).alias("via"))
        both = best.join(found.withColumnRenamed("dst", "dest"), ["origin", "dest"], "full")
        faster = F.col("new").isNotNull() & (F.col("rank").isNull() | (F.col("new") < F.col("rank")))
        start = improved.select("origin", F.col("dest").alias("via"), F.col("path").alias("start"))
        both = materialize(both.withColumn("via", F.when(faster, F.col("via"))).join(start, ["origin", "via"], "left").select(
            "origin", "dest", F.least("rank", "new").alias("rank"), F.col("via").isNotNull().alias("faster"),
            F.when(F.col("start").isNull(), F.col("path")).otherwise(F.concat_ws(">", "start", "dest")).alias("path")))
        best, improved = both.drop("faster"), both.where("faster").drop("faster")
    return best.select("origin", "dest", F.expr(f"rank div {MOST_RIDES}").alias("cost"),
                       (F.col("rank") % MOST_RIDES).cast("int").alias("n_rides"), "path")


def fastest_ride_chains(movements: DataFrame, user_type: int | None = ANNUAL_PASS) -> DataFrame:
    """For ordered pairs of stations without a trip between them, the fastest chain of rides.

    A ride takes the median time of its trips that took any.  Trips from or to
    the unknown station don't count, and changing bikes takes no time.
    """
    ends = ["idunplug_station", "idplug_station"]
    trips = distinct_records(of_user_type(movements, user_type), [*ends, "travel_time"]).where(
        (F.col(ends[0]) != UNKNOWN_STATION) & (F.col(ends[1]) != UNKNOWN_STATION))
    seconds = F.when(F.col("travel_time") > 0, F.col("travel_time"))
    routes = materialize(trips.groupBy(F.col(ends[0]).alias("src"), F.col(ends[1]).alias("dst")).agg(
        # A median can end in a half, so half seconds are whole numbers.
        (F.median(seconds) * 2).cast("long").alias("cost")))
    linked = routes.select(F.col("src").alias("origin"), F.col("dst").alias("dest"))
    return fastest_chains(routes.where(F.col("cost").isNotNull())).join(linked, ["origin", "dest"], "left_anti").select(
        F.col("origin").alias("origin_id"), F.col("dest").alias("dest_id"), (F.col("cost") / 2).alias("total_time"),
        "n_rides", "path")
