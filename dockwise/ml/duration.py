"""Trip duration prediction from the route, the rider and the time of day.

A trip's duration starts from the median of earlier trips on the same directed
route; routes never seen use the origin's median, and unseen origins the
overall one.  It is then scaled by how much longer or shorter than their
route's median such riders take: the median ratio per user type, age band and
local part of the day.  Medians are approximate quantile sketches
(``percentile_approx``), so a busy route costs bounded memory.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.operators.calendar import with_local_time

ACCURACY = 10_000
#: Hours in a part of the day.
PART_HOURS = 4
RIDER = ("_type", "_age", "_part")


class DurationModel(NamedTuple):
    """Median seconds per route, per origin and overall, and the median pace of each kind of rider."""

    routes: DataFrame
    origins: DataFrame
    overall: DataFrame
    paces: DataFrame


def _median(c):
    return F.percentile_approx(c, 0.5, ACCURACY).cast("double")


def _with_rider(trips: DataFrame) -> DataFrame:
    """Adds the rider's kind; -1 stands for what is unknown, so that it joins."""
    part = F.floor(F.hour("local_ts") / F.lit(PART_HOURS)).cast("int")
    return with_local_time(trips).select("*", *[
        F.coalesce(c, F.lit(-1)).alias(n) for n, c in zip(RIDER, (F.col("user_type"), F.col("ageRange"), part))])


def fit_durations(train: DataFrame) -> DurationModel:
    """The model of trips with their stations, ``travel_time``, user type, age band and unplug time."""
    routes = train.groupBy("idunplug_station", "idplug_station").agg(_median("travel_time").alias("route_median"))
    origins = train.groupBy("idunplug_station").agg(_median("travel_time").alias("origin_median"))
    overall = train.agg(_median("travel_time").alias("overall_median"))
    pace = F.col("travel_time") / F.col("route_median")
    paces = _with_rider(train.join(routes, ["idunplug_station", "idplug_station"])).groupBy(*RIDER).agg(
        _median(pace).alias("pace"))
    return DurationModel(routes, origins, overall, paces)


def predict_durations(model: DurationModel, trips: DataFrame) -> DataFrame:
    """(record_id, predicted_seconds) of every trip."""
    scored = (_with_rider(trips).join(model.routes, ["idunplug_station", "idplug_station"], "left")
              .join(model.origins, "idunplug_station", "left").join(model.paces, list(RIDER), "left")
              .withColumn("_overall", model.overall.scalar()))
    base = F.coalesce("route_median", "origin_median", "_overall")
    return scored.select("record_id", F.greatest(base * F.coalesce("pace", F.lit(1.0)), F.lit(1.0)).alias("predicted_seconds"))
