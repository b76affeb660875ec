"""Sequences of stations that many riders visit in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators.journeys import rider_day_itineraries
from dockwise.storage import write_table


def rider_day_routes(movements: DataFrame, user_type: int = ANNUAL_PASS) -> DataFrame:
    """(user_day_code, route): the stations of a rider-day in order, each stay counted once."""
    legs = rider_day_itineraries(movements, user_type).groupBy("user_day_code").agg(F.array_sort(F.collect_list(
        F.struct("leg", "idunplug_station", "idplug_station"))).alias("legs"))
    stops = F.array_compact(F.flatten(F.transform("legs", lambda x: F.array(x["idunplug_station"], x["idplug_station"]))))
    return legs.withColumn("stops", stops).select("user_day_code", F.filter(
        "stops", lambda s, i: (i == 0) | (s != F.coalesce(F.get("stops", i - 1), F.lit(-1)))).alias("route"))


def frequent_sequences(movements: DataFrame, user_type: int = ANNUAL_PASS, min_share: float = 0.001) -> DataFrame:
    """Sequences of two or more stations that enough rider-days follow, with or without others in between.

    Sequences grow by one station a round.  Per rider-day and frequent sequence
    only the place where it is first complete matters: any later station can
    come next.  A sequence can't be more frequent than its beginning, so each
    round starts from what the last one found frequent, and there are as many
    rounds as the longest frequent sequence has stations.  A rider-day's
    stations are one row.
    """
    routes = write_table(rider_day_routes(movements, user_type), "rider-day-routes")
    days = routes.count()
    held = routes.select("user_day_code", "route", F.lit("").alias("stations"), F.lit(0).alias("upto"))
    found, n = None, 0
    while True:
        n += 1
        after = F.slice("route", F.col("upto") + 1, F.greatest(F.size("route") - F.col("upto"), F.lit(0)))
        # The first place of each station that comes later; places count from 1.
        step = held.withColumn("after", after).select(
            "user_day_code", "route", "stations", "upto", F.explode(F.array_distinct("after")).alias("station"), "after").select(
            "user_day_code", "route", F.concat("stations", F.when(F.col("stations") != "", ">").otherwise(""), F.col("station").cast(
                "string")).alias("stations"), (F.col("upto") + F.array_position("after", F.col("station"))).cast("int").alias("upto"))
        step = write_table(step, "sequence-steps")
        frequent = write_table(step.groupBy("stations").agg(F.count("*").alias("n_rider_days")).where(
            (F.col("n_rider_days") >= 2) & (F.col("n_rider_days") / F.lit(float(max(days, 1))) >= min_share)), "sequences")
        if n > 1:
            named = frequent.select("stations", F.lit(n).alias("n_stations"), "n_rider_days", (F.col("n_rider_days") / days).alias("share"))
            found = named if found is None else found.unionByName(named)
        if not frequent.limit(1).count():
            return found if found is not None else frequent.select("stations", F.lit(n).alias("n_stations"), "n_rider_days", F.lit(0.0).alias("share"))
        held = step.join(frequent.select("stations"), "stations")
