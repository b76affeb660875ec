"""Departure stations and directed routes of the cohort."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators.ranking import ranked, ranked_per_group
from dockwise.operators.records import distinct_records, in_months, of_user_type


def _cohort(movements: DataFrame, user_type: int | None, months: Iterable[str] | None, cols) -> DataFrame:
    picked = in_months(of_user_type(movements, user_type), months)
    return distinct_records(picked.select("record_id", *cols), cols)


def route_pairs(trips: DataFrame) -> DataFrame:
    """One directed (origin, destination) pair per trip; repeated pairs stay."""
    return trips.select("idunplug_station", "idplug_station")


def trips_by_origin(movements: DataFrame, user_type: int | None = ANNUAL_PASS,
                    months: Iterable[str] | None = None) -> DataFrame:
    """Distinct departures per origin station (station 0 included)."""
    trips = _cohort(movements, user_type, months, ["idunplug_station"])
    return trips.groupBy("idunplug_station").agg(F.count("*").alias("n_trips"))


def top_origins(movements: DataFrame, k: int | None = 3, user_type: int | None = ANNUAL_PASS,
                months: Iterable[str] | None = None) -> DataFrame:
    """The k busiest origins by departures, ties to the smaller station id."""
    counts = trips_by_origin(movements, user_type, months)
    return ranked(counts, [F.desc("n_trips"), F.asc("idunplug_station")], k)


def bottom_origins(movements: DataFrame, k: int = 4, user_type: int | None = ANNUAL_PASS,
                   months: Iterable[str] | None = None) -> DataFrame:
    """The k least-used origins among stations with at least one departure."""
    counts = trips_by_origin(movements, user_type, months)
    return ranked(counts, [F.asc("n_trips"), F.asc("idunplug_station")], k)


def top_origins_by_month(movements: DataFrame, k: int = 3, user_type: int = ANNUAL_PASS) -> DataFrame:
    """For each export month, its k busiest origins."""
    trips = _cohort(movements, user_type, None, ["file_month", "idunplug_station"])
    counts = trips.groupBy("file_month", "idunplug_station").agg(F.count("*").alias("n_trips"))
    return ranked_per_group(counts, ["file_month"], [F.desc("n_trips"), F.asc("idunplug_station")], k)


def top_origins_by_user_type(movements: DataFrame, k: int = 3) -> DataFrame:
    """For each user type, its k busiest origins over all months."""
    trips = distinct_records(movements, ["user_type", "idunplug_station"])
    counts = trips.groupBy("user_type", "idunplug_station").agg(F.count("*").alias("n_trips"))
    return ranked_per_group(counts, ["user_type"], [F.desc("n_trips"), F.asc("idunplug_station")], k)


def trips_from_origin(movements: DataFrame, origin: int, user_type: int = ANNUAL_PASS,
                      months: Iterable[str] | None = None) -> DataFrame:
    """Exactly one row: distinct departures of a user type from one station."""
    picked = movements.where(F.col("idunplug_station") == F.lit(origin))
    trips = _cohort(picked, user_type, months, [])
    return trips.agg(F.count("*").alias("n_trips"))


def trips_on_route(movements: DataFrame, origin: int, dest: int, user_type: int = ANNUAL_PASS,
                   months: Iterable[str] | None = None) -> DataFrame:
    """Exactly one row: distinct trips of a user type on one directed route."""
    picked = movements.where((F.col("idunplug_station") == F.lit(origin)) & (F.col("idplug_station") == F.lit(dest)))
    trips = _cohort(picked, user_type, months, [])
    return trips.agg(F.count("*").alias("n_trips"))


def route_counts(movements: DataFrame, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips per (file_month, origin, destination) with a known destination."""
    picked = movements.where(F.col("idplug_station").isNotNull())
    trips = _cohort(picked, user_type, None, ["file_month", "idunplug_station", "idplug_station"])
    return trips.groupBy("file_month", "idunplug_station", "idplug_station").agg(F.count("*").alias("n_trips"))


def top_routes(movements: DataFrame, k: int = 10, user_type: int = ANNUAL_PASS) -> DataFrame:
    """The k busiest directed routes over all months."""
    picked = movements.where(F.col("idplug_station").isNotNull())
    trips = _cohort(picked, user_type, None, ["idunplug_station", "idplug_station"])
    counts = trips.groupBy("idunplug_station", "idplug_station").agg(F.count("*").alias("n_trips"))
    return ranked(counts, [F.desc("n_trips"), F.asc("idunplug_station"), F.asc("idplug_station")], k)


def same_station_returns(movements: DataFrame, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Per origin: departures, those ending where they began, and that share."""
    trips = _cohort(movements, user_type, None, ["idunplug_station", "idplug_station"])
    counts = trips.groupBy("idunplug_station").agg(
        F.count("*").alias("n_trips"),
        F.count_if(F.col("idplug_station") == F.col("idunplug_station")).alias("n_loops"),
    )
    return counts.withColumn("loop_share", F.col("n_loops") / F.col("n_trips"))


def origin_share_by_age_band(movements: DataFrame) -> DataFrame:
    """Each origin's share of the departures of each age band 0-6."""
    trips = distinct_records(movements, ["ageRange", "idunplug_station"]).where(F.col("ageRange").between(0, 6))
    counts = trips.groupBy(F.col("ageRange").alias("age_band"), "idunplug_station").agg(F.count("*").alias("n_trips"))
    totals = counts.groupBy("age_band").agg(F.sum("n_trips").alias("_band_total"))
    # totals has at most seven rows, so the broadcast is bounded by construction.
    joined = counts.join(F.broadcast(totals), "age_band")
    return joined.select("age_band", "idunplug_station", "n_trips",
                         (F.col("n_trips") / F.col("_band_total")).alias("share"))


def route_duration_outliers(movements: DataFrame, factor: float = 3.0, min_trips: int = 5) -> DataFrame:
    """Trips lasting over ``factor`` times, or under one ``factor``-th of, their route's median duration.

    Medians are exact over positive durations; a busy route costs one counter
    per distinct duration, not per trip.  Routes with fewer than ``min_trips``
    positive durations are left out.
    """
    trips = distinct_records(
        movements.where(F.col("idplug_station").isNotNull() & F.col("travel_time").isNotNull()),
        ["idunplug_station", "idplug_station", "travel_time"])
    typical = trips.where(F.col("travel_time") > 0).groupBy(
        F.col("idunplug_station").alias("_from"), F.col("idplug_station").alias("_to")).agg(
        F.median("travel_time").alias("typical_time"), F.count("*").alias("_n")).where(F.col("_n") >= min_trips)
    same_route = F.col("idunplug_station").eqNullSafe(F.col("_from")) & (F.col("idplug_station") == F.col("_to"))
    far = (F.col("travel_time") > F.col("typical_time") * factor) | (F.col("travel_time") * factor < F.col("typical_time"))
    return trips.join(typical, same_route).where(far).select(
        "record_id", "idunplug_station", "idplug_station", "travel_time", "typical_time",
        (F.col("travel_time") / F.col("typical_time")).alias("ratio"))


def share_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each origin's departures, share and rank in two sets of trips, and how its share changed.

    Both sides are counted per station first, so all later steps see one row
    per station.
    """
    def counted(trips, period):
        counts = trips.groupBy(F.col("idunplug_station").alias("station_id")).agg(F.count("*").alias(f"n_{period}"))
        order = Window.orderBy(F.desc(f"n_{period}"), "station_id")
        return counts.select("*", (F.col(f"n_{period}") / F.sum(f"n_{period}").over(Window.partitionBy())).alias(
            f"share_{period}"), F.row_number().over(order).cast("int").alias(f"rank_{period}"))

    both = counted(before, "before").join(counted(after, "after"), "station_id", "full").fillna(
        0, ["n_before", "n_after", "share_before", "share_after"])
    return both.select("station_id", "n_before", "n_after", "share_before", "share_after",
                       (F.col("share_after") - F.col("share_before")).alias("share_change"), "rank_before", "rank_after")
