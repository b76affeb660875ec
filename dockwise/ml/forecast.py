"""Hourly departure forecasts per station.

The forecast for a station and hour is the median of that station's
departures in the same hour of the week over all weeks of history (zero
when it had none).  Hourly counts of sparse stations are
mostly 0 or 1, where the median beats both the mean and last week's value
under absolute error; for busy stations it is a robust seasonal level.
Everything is grouped counts and equi-joins on (station, hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.operators.calendar import with_local_time
from dockwise.operators.records import distinct_records


def hourly_departures(movements: DataFrame) -> DataFrame:
    """(station_id, hour_start, n) departures per station and local hour; unparseable times left out."""
    trips = with_local_time(distinct_records(movements, ["idunplug_station", "unplug_hourTime"]))
    return (trips.where(F.col("local_ts").isNotNull())
            .groupBy(F.col("idunplug_station").alias("station_id"), F.date_trunc("hour", "local_ts").alias("hour_start"))
            .agg(F.count("*").alias("n")))


def seasonal_median_forecast(counts: DataFrame, start: dt.datetime, hours: int = 168,
                             weeks: int | None = None) -> DataFrame:
    """Forecast ``hours`` hourly counts from ``start`` for every station seen before ``start``.

    All weeks before ``start`` count, or only the last ``weeks``.
    """
    # Built from text: a Python datetime literal would pass through the process and session time zones.
    start_lit = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    history = counts.where(F.col("hour_start") < start_lit)
    first = history.agg(F.min("hour_start")).scalar()
    stations = history.select("station_id").distinct()
    targets = stations.select("station_id", F.explode(F.sequence(
        start_lit, start_lit + F.expr(f"INTERVAL {hours - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    week = F.expr("INTERVAL 7 DAYS")
    # The same hour in earlier weeks, back to the first one with data; hours from ``start`` on are not known yet.
    oldest = first if weeks is None else F.greatest(first, start_lit - week * weeks)
    earlier = F.sequence(F.col("hour_start") - week, oldest - week, -week)
    lags = targets.select("station_id", "hour_start", F.explode(earlier).alias("lag_hour"))
    seen = lags.join(history.select("station_id", F.col("hour_start").alias("lag_hour"), "n"),
                     ["station_id", "lag_hour"], "left")
    known = (F.col("lag_hour") < start_lit) & (F.col("lag_hour") >= oldest)
    return seen.withColumn("n", F.when(known, F.coalesce("n", F.lit(0)))).groupBy("station_id", "hour_start").agg(
        F.coalesce(F.median("n"), F.lit(0)).cast("double").alias("predicted"))
