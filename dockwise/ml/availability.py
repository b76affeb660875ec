"""How likely a station has a bike at a coming time, from how often it had one before.

The share of earlier snapshots with a bike is taken per station and hour of
day; where few snapshots tell, it leans on the station's share, and that on the
share of the whole network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many snapshots weigh as much as the share they are corrected by.
PRIOR = 2
SLOT = ("number", "hour")


def _slots(entries: DataFrame) -> DataFrame:
    return entries.withColumn("hour", F.hour("snapshot_ts"))


def _leaning(with_bike: str, n: str, share: Column) -> Column:
    return (F.coalesce(with_bike, F.lit(0)) + PRIOR * share) / (F.coalesce(n, F.lit(0)) + PRIOR)


def forecast_availability(train: DataFrame, coming: DataFrame) -> DataFrame:
    """(_id, number, p_available) for ``coming`` entries, from ``train`` entries with their ``dock_bikes``."""
    slots = _slots(train).groupBy(*SLOT).agg(F.count("*").alias("n"), F.count_if(F.col("dock_bikes") > 0).alias("k"))
    stations = slots.groupBy("number").agg(F.sum("n").alias("n_station"), F.sum("k").alias("k_station"))
    network = slots.agg(F.try_divide(F.sum("k"), F.sum("n"))).scalar()
    found = _slots(coming).join(stations, "number", "left").join(slots, list(SLOT), "left").withColumn(
        "_network", F.coalesce(network, F.lit(0.5)))
    station = _leaning("k_station", "n_station", F.col("_network"))
    return found.select("_id", "number", _leaning("k", "n", station).alias("p_available"))
