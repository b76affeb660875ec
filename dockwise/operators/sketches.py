"""Approximate aggregates for dashboards: distinct counts, quantiles and heavy-hitter routes.

All three are mergeable partial aggregates (HyperLogLog++ registers,
quantile summaries, per-route counters), so each task summarises its own
rows before the shuffle and a hot station or route costs one small record
per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.operators.records import distinct_records


def approx_rider_days_by_origin(movements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rider-day codes per origin station (HyperLogLog++, relative error ``rsd``).

    Copies of a record repeat its code, so no deduplication is needed for a
    distinct count.
    """
    return movements.groupBy("idunplug_station").agg(
        F.approx_count_distinct("user_day_code", rsd).cast("double").alias("est_rider_days"))


def approx_duration_quantiles(movements: DataFrame, fractions: Sequence[float] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Per user type, approximate duration quantiles over trips of 1 s to one day, with the exact trip count."""
    trips = distinct_records(movements, ["user_type", "travel_time"]).where(F.col("travel_time").between(1, 86400))
    q = F.percentile_approx("travel_time", list(fractions), accuracy)
    out = trips.groupBy("user_type").agg(F.count("*").alias("n_trips"), q.alias("_q"))
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return out.select("user_type", "n_trips", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_top_routes(movements: DataFrame, phi: float = 0.002) -> DataFrame:
    """Directed routes carrying at least ``phi`` of all trips with a destination.

    Per-route counters are partially aggregated in every task; their number
    is bounded by the station pairs of the network, not by the trip count,
    so the counts are exact and every heavy route is found in one scan.
    """
    trips = distinct_records(movements.where(F.col("idplug_station").isNotNull()),
                             ["idunplug_station", "idplug_station"])
    counts = trips.groupBy("idunplug_station", "idplug_station").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    heavy = counts.where(F.col("n") >= F.lit(phi) * total)
    return heavy.select("idunplug_station", "idplug_station", F.col("n").cast("double").alias("est_trips"))
