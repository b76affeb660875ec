"""Trip counts by user type, age band, rider-day and duration.

Every count is over distinct records.  Histograms that must show empty
categories are computed in one pass: conditional counts per group
(``count_if``, partially aggregated before the shuffle) unpivoted into one
row per category, so no category needs a scan of its own.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.codes import AGE_BAND_LABELS, AGE_BANDS, ANNUAL_PASS, USER_TYPE_LABELS, label_of
from dockwise.operators.records import distinct_records, in_months, of_user_type


def trip_count(movements: DataFrame, user_type: int | None = None) -> DataFrame:
    """Distinct trips per export month, optionally of one user type."""
    trips = distinct_records(of_user_type(movements.select("record_id", "file_month", "user_type"), user_type),
                             ["file_month"])
    return trips.groupBy("file_month").agg(F.count("*").alias("n_trips"))


def trips_by_user_type(movements: DataFrame) -> DataFrame:
    """Distinct trips per (file_month, user_type) that occurs."""
    trips = distinct_records(movements, ["file_month", "user_type"])
    return trips.groupBy("file_month", "user_type").agg(F.count("*").alias("n_trips"))


def _band_histogram(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = trips.groupBy(*by).agg(
        *[F.count_if(F.col("ageRange") == F.lit(b)).alias(f"b{b}") for b in AGE_BANDS]
    )
    stacked = counts.unpivot(list(by), [f"b{b}" for b in AGE_BANDS], "band_col", "n_trips")
    return stacked.select(
        *by,
        F.substring("band_col", 2, 1).cast("int").alias("age_band"),
        F.col("n_trips").cast("bigint").alias("n_trips"),
    )


def trips_by_age_band(movements: DataFrame) -> DataFrame:
    """Per export month, seven rows (age bands 0-6) with the trip count, zero when empty."""
    return _band_histogram(distinct_records(movements, ["file_month", "ageRange"]), ["file_month"])


def trips_by_age_band_pooled(movements: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Seven rows (age bands 0-6) over the chosen months together, zero when empty."""
    trips = distinct_records(in_months(movements.select("record_id", "file_month", "ageRange"), months),
                             ["ageRange"])
    return _band_histogram(trips, [])


def trips_per_rider_day(movements: DataFrame, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips of each rider-day code within one user type."""
    trips = distinct_records(of_user_type(movements.select("record_id", "user_type", "user_day_code"), user_type),
                             ["user_day_code"])
    return trips.groupBy("user_day_code").agg(F.count("*").alias("n_trips"))


def trips_over_duration(movements: DataFrame, thresholds: Sequence[int] = (1800, 3600),
                        user_type: int = ANNUAL_PASS) -> DataFrame:
    """For each threshold, the trips of a user type lasting strictly longer; counts overlap."""
    trips = distinct_records(of_user_type(movements.select("record_id", "user_type", "travel_time"), user_type),
                             ["travel_time"])
    ts = sorted(set(int(t) for t in thresholds))
    counts = trips.agg(*[F.count_if(F.col("travel_time") > F.lit(t)).alias(f"t{i}") for i, t in enumerate(ts)])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(t).cast("bigint").alias("threshold"), F.col(f"t{i}").cast("bigint").alias("n_trips"))
        for i, t in enumerate(ts)
    ])))
    return stacked


# Lower bounds (seconds) of the fixed duration buckets; the last one is "over a day".
DURATION_BUCKETS = (0, 300, 600, 900, 1200, 1800, 3600, 86401)


def duration_histogram(movements: DataFrame) -> DataFrame:
    """Distinct trips per (user_type, duration bucket); durations <= 0 or null count nowhere."""
    trips = distinct_records(movements, ["user_type", "travel_time"]).where(F.col("travel_time") > 0)
    bucket = None
    for lower in reversed(DURATION_BUCKETS[1:]):
        cond = F.col("travel_time") >= F.lit(lower)
        bucket = F.when(cond, F.lit(lower)) if bucket is None else bucket.when(cond, F.lit(lower))
    bucket = bucket.otherwise(F.lit(0)).cast("bigint")
    return trips.groupBy("user_type", bucket.alias("bucket")).agg(F.count("*").alias("n_trips"))


def _dominant(counts: DataFrame, by: Sequence[str], code: str) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.desc("n_trips"), F.asc(code))
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def dominant_category(movements: DataFrame, column: str, by: Sequence[str] = ("file_month",),
                      exclude: Iterable[int] = (), allowed: Iterable[int] | None = None,
                      name: str | None = None) -> DataFrame:
    """Per group of ``by``, the most frequent value of ``column`` among distinct trips (ties to the smallest).

    Values in ``exclude`` are left out first; with ``allowed``, only those
    values take part (nulls never do then).
    """
    name = name or column
    trips = distinct_records(movements, [*by, column])
    ex = sorted(set(exclude))
    if ex:
        trips = trips.where(~F.col(column).isin(ex) | F.col(column).isNull())
    if allowed is not None:
        trips = trips.where(F.col(column).isin(sorted(set(allowed))))
    counts = trips.groupBy(*by, F.col(column).alias(name)).agg(F.count("*").alias("n_trips"))
    return _dominant(counts, list(by), name).select(*by, name, "n_trips")


def dominant_user_type(movements: DataFrame, exclude: Iterable[int] = ()) -> DataFrame:
    """Per export month, the user type with most trips (ties to the smallest code)."""
    return dominant_category(movements, "user_type", exclude=exclude)


def dominant_age_band(movements: DataFrame, exclude: Iterable[int] = (0,)) -> DataFrame:
    """Per export month, the known age band with most trips (ties to the smallest band)."""
    eligible = [b for b in AGE_BANDS if b not in set(exclude)]
    return dominant_category(movements, "ageRange", allowed=eligible, name="age_band")


def label_codes(movements: DataFrame) -> DataFrame:
    """Each distinct record with readable user type and age band labels (null for unknown codes)."""
    trips = distinct_records(movements, ["user_type", "ageRange"])
    return trips.select(
        "record_id", "user_type", "ageRange",
        label_of(F.col("user_type"), USER_TYPE_LABELS).alias("user_type_label"),
        label_of(F.col("ageRange"), AGE_BAND_LABELS).alias("age_band_label"),
    )


def monthly_rider_days(movements: DataFrame) -> DataFrame:
    """Distinct rider-day codes and distinct records per (file_month, user_type).

    The two distinct counts share one shuffle: records are deduplicated
    first, then rider-days are counted from (group, code) pairs partially
    aggregated before the exchange.
    """
    trips = distinct_records(movements, ["file_month", "user_type", "user_day_code"])
    per_code = trips.groupBy("file_month", "user_type", "user_day_code").agg(F.count("*").alias("n"))
    return per_code.groupBy("file_month", "user_type").agg(
        F.count("*").alias("n_rider_days"), F.sum("n").cast("bigint").alias("n_trips"))
