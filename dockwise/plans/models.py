"""Jobs that train on earlier months and predict later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import tables
from dockwise.functions.codes import ANNUAL_PASS
from dockwise.ml import classifier, duration, forecast
from dockwise.operators.records import distinct_records, in_months
from dockwise.storage import materialize

TRAIN_MONTHS = ("201901", "201902", "201903", "201904", "201905")
TEST_MONTH = "201906"


def station_demand_forecast(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2019, 6, 24),
                            hours: int = 168, weeks: int | None = None) -> DataFrame:
    """Hourly departures per station for the week from ``start``, from the history before it."""
    counts = materialize(forecast.hourly_departures(tables.movements(spark, root)))
    return forecast.seasonal_median_forecast(counts, start, hours, weeks)


def _eligible(movements: DataFrame) -> DataFrame:
    trips = distinct_records(movements, ["file_month", "idunplug_station", "idplug_station", "travel_time", "user_type",
                                         "ageRange", "unplug_hourTime"])
    return trips.where(F.col("travel_time").between(1, 86400) & F.col("idplug_station").isNotNull())


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted seconds for each eligible June trip, learned from January to May."""
    model = duration.fit_durations(materialize(_eligible(in_months(tables.movements(spark, root), TRAIN_MONTHS))))
    june = _eligible(in_months(tables.movements(spark, root), [TEST_MONTH])).drop("travel_time")
    return duration.predict_durations(model, june)


def annual_pass_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each June trip was made by an annual-pass holder, from trip attributes alone."""
    cols = ["idunplug_station", "idplug_station", "travel_time", "ageRange", "unplug_hourTime", "zip_code"]
    train = distinct_records(in_months(tables.movements(spark, root), TRAIN_MONTHS), [*cols, "user_type"])
    label = (F.col("user_type") == F.lit(ANNUAL_PASS)).cast("double")
    model = classifier.fit_classifier(train.select("record_id", *cols, label.alias("label")))
    return classifier.score(model, distinct_records(in_months(tables.movements(spark, root), [TEST_MONTH]), cols))
