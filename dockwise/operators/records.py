"""Record-level selections over the trip table.

The export delivers some records twice as exact copies (rows equal in
``record_id`` are equal in every column), so every count here is over
distinct records.  Deduplication keeps only the columns a caller asks for
and takes the distinct rows of that narrow projection: copies hash to the
same partition, the plan is a key-only ``HashAggregate`` (no aggregation
buffers, whole-stage code generation) partially applied before the
shuffle, and the Parquet scan reads only those columns.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.functions.codes import ANNUAL_PASS

TRIP_COLUMNS = (
    "record_id", "line_no", "file_month", "user_type", "user_day_code", "idunplug_station",
    "idunplug_base", "idplug_station", "idplug_base", "travel_time", "ageRange",
    "unplug_hourTime", "zip_code",
)


def distinct_records(movements: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``record_id``, narrowed to ``columns`` (all columns when None)."""
    cols = list(dict.fromkeys(["record_id", *(columns if columns is not None else movements.columns)]))
    return movements.select(*cols).distinct()


def in_months(df: DataFrame, months: Iterable[str] | None) -> DataFrame:
    """Keep rows of the given export months (all rows when None)."""
    if months is None:
        return df
    return df.where(F.col("file_month").isin(sorted(set(months))))


def of_user_type(df: DataFrame, user_type: int | None) -> DataFrame:
    return df if user_type is None else df.where(F.col("user_type") == F.lit(user_type))


def cohort_trips(movements: DataFrame, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips of one user type, with the columns route and journey questions use."""
    cols = ["record_id", "file_month", "user_day_code", "idunplug_station", "idplug_station",
            "travel_time", "ageRange", "unplug_hourTime"]
    return distinct_records(of_user_type(movements.select(*cols, "user_type"), user_type), cols)


def age_band_trips(movements: DataFrame, band: int) -> DataFrame:
    """Distinct trips of one age band, across all user types."""
    cols = ["record_id", "file_month", "user_type", "user_day_code", "idunplug_station",
            "idplug_station", "travel_time"]
    picked = movements.where(F.col("ageRange") == F.lit(band)).select(*cols)
    return distinct_records(picked, cols)


def long_trips(movements: DataFrame, seconds: int = 3600, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Distinct trips of a user type lasting strictly longer than ``seconds``."""
    cols = ["record_id", "idunplug_station", "idplug_station", "travel_time"]
    picked = of_user_type(movements, user_type).where(F.col("travel_time") > F.lit(seconds))
    return distinct_records(picked.select(*cols), cols)


def unreturned_trips(movements: DataFrame) -> DataFrame:
    """Distinct trips whose bike had not been docked when the export was made."""
    cols = ["record_id", "file_month", "user_type", "idunplug_station", "unplug_hourTime", "travel_time"]
    return distinct_records(movements.where(F.col("idplug_station").isNull()).select(*cols), cols)


def union_months(spark: SparkSession, movements: DataFrame, months: Sequence[str]) -> DataFrame:
    """``UNION ALL`` of the rows of each listed month; a month listed twice appears twice.

    The table is read once, filtered to the listed months (pushed into the
    scan), and joined to the list itself, one row per listing, so a
    repeated month repeats its rows.  The list is the caller's parameter,
    so broadcasting it is bounded by construction.
    """
    if not months:
        return spark.createDataFrame([], movements.schema)
    listing = spark.createDataFrame([(m,) for m in months], "file_month string")
    picked = movements.where(F.col("file_month").isin(sorted(set(months))))
    return picked.join(F.broadcast(listing), "file_month").select(*movements.columns)


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows of any dataset in a stated order (ties broken by the order columns given)."""
    return df.orderBy(*order_by).limit(int(n))


def preview_rows(movements: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct records in source order (file_month, then line_no), numbered.

    Copies are identical rows, so the first ``n`` distinct records lie
    within the first ``m`` stored rows for some ``m >= n``.  Each round takes
    the first ``m`` rows with an ordered limit (every task keeps its own
    ``m`` best, no shuffle of the table) and doubles ``m`` until they hold
    ``n`` distinct records or the whole table; with few copies one round is
    enough.
    """
    cols = ["record_id", "line_no", "file_month", "user_type", "user_day_code", "idunplug_station",
            "idplug_station", "travel_time", "ageRange", "unplug_hourTime"]
    order = ["file_month", "line_no", "record_id"]
    rows = movements.select(*cols)
    m = max(int(n), 1) * 2
    while True:
        head = rows.orderBy(*order).limit(m)
        stats = head.agg(F.count("*").alias("rows"), F.count_distinct("record_id").alias("records")).first()
        if stats.records >= n or stats.rows < m:
            break
        m *= 2
    first = head.distinct().orderBy(*order).limit(int(n))
    ordered = Window.orderBy(*order)
    return first.select(F.row_number().over(ordered).cast("int").alias("ord"), *cols)
