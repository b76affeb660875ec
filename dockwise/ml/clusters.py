"""Groups of stations that fill and empty alike through the day (Spark ML k-means)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.storage import materialize


def daily_profiles(occupancy: DataFrame) -> DataFrame:
    """(number, profile): the average fill of hours 0 to 23; an hour without one takes the mean of the others."""
    known = occupancy.where(F.col("avg_fill").isNotNull())
    by_hour = known.groupBy("number").agg(
        F.avg("avg_fill").alias("mean"), *[F.max(F.when(F.col("hour") == h, F.col("avg_fill"))).alias(f"h{h}") for h in range(24)])
    return by_hour.select("number", F.array(*[F.coalesce(f"h{h}", "mean") for h in range(24)]).alias("profile"))


def fill_clusters(occupancy: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """(number, cluster from 1 to ``k``), iterated until no centre moves."""
    profiles = materialize(daily_profiles(occupancy).orderBy("number").select("number", array_to_vector("profile").alias("features")))
    if profiles.isEmpty():
        return profiles.select("number", F.lit(1).alias("cluster"))
    model = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-12).fit(profiles)
    return model.transform(profiles).select("number", (F.col("prediction") + 1).alias("cluster"))
