"""Data-quality reports over the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.times import unplug_instant
from dockwise.operators.records import distinct_records


def dedup_report(movements: DataFrame) -> DataFrame:
    """Per export month: rows as stored, distinct records and records stored more than once.

    Copies of a record are identical, so they share the month; counting per
    (month, record) first and then per month needs one shuffle of narrow rows.
    """
    per_record = movements.groupBy("file_month", "record_id").agg(F.count("*").alias("copies"))
    return per_record.groupBy("file_month").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_records"),
        F.count_if(F.col("copies") > 1).alias("n_repeated_records"),
    )


def deduplicated(movements: DataFrame) -> DataFrame:
    """The trip table with one row per record_id."""
    return distinct_records(movements)


def trip_quality_report(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per export month, counts of records with missing, impossible or unmatched values.

    Known station ids come from every snapshot.  Records are counted per month
    and origin before origins are looked up, so the join has as many rows as
    there are origins, and a busy one is no heavier than others.
    """
    trips = distinct_records(movements, ["file_month", "idunplug_station", "idplug_station", "travel_time",
                                         "ageRange", "unplug_hourTime"])
    tt = F.col("travel_time")
    counts = {
        "n_records": F.count("*"),
        "n_no_dest": F.count_if(F.col("idplug_station").isNull()),
        "n_no_duration": F.count_if(tt.isNull()),
        "n_nonpositive_duration": F.count_if(tt <= 0),
        "n_over_day": F.count_if(tt > 86400),
        "n_age_invalid": F.count_if(F.col("ageRange").isNull() | ~F.col("ageRange").between(0, 6)),
        "n_bad_time": F.count_if(unplug_instant("unplug_hourTime").isNull()),
    }
    by_origin = trips.groupBy("file_month", "idunplug_station").agg(*[c.alias(n) for n, c in counts.items()])
    known = (snapshots.select(F.explode("stations.id").alias("idunplug_station"))
             .where(F.col("idunplug_station").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    unknown = F.when(F.col("_known").isNull(), F.col("n_records")).otherwise(F.lit(0))
    return by_origin.join(known, "idunplug_station", "left").groupBy("file_month").agg(
        *[F.sum(n).alias(n) for n in counts], F.sum(unknown).alias("n_unknown_origin"))
