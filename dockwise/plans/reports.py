"""Combined reports: the monthly ridership summary and the pooled-period summary.

Each report is one aggregation pass over the deduplicated trips: all
measures are conditional counts of the same grouped scan, stacked into
(measure, code) rows afterwards, instead of one scan per measure.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import tables
from dockwise.functions.codes import AGE_BANDS, ANNUAL_PASS
from dockwise.operators.ranking import ranked
from dockwise.operators.records import distinct_records, in_months
from dockwise.plans._sql import DISTINCT_MOVEMENTS
from dockwise.storage import materialize


def _stack(df: DataFrame, by: list[str], items: list[tuple[str, int, str]]) -> DataFrame:
    """Turn named count columns into (measure, code, n_trips) rows."""
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(c).cast("int").alias("code"),
                              F.col(col).cast("bigint").alias("n_trips")) for m, c, col in items])
    return df.select(*by, F.inline(rows))


def monthly_ridership_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export month: trips by user type and by age band (zeros shown), annual-pass trips and long ones."""
    trips = distinct_records(tables.movements(spark, root), ["file_month", "user_type", "ageRange", "travel_time"])
    cohort = F.col("user_type") == F.lit(ANNUAL_PASS)
    fixed = trips.groupBy("file_month").agg(
        *[F.count_if(F.col("ageRange") == F.lit(b)).alias(f"age{b}") for b in AGE_BANDS],
        F.count_if(cohort).alias("cohort"),
        F.count_if(cohort & (F.col("travel_time") > 1800)).alias("over1800"),
        F.count_if(cohort & (F.col("travel_time") > 3600)).alias("over3600"),
    )
    items = [("age_band", b, f"age{b}") for b in AGE_BANDS] + [
        ("cohort", ANNUAL_PASS, "cohort"), ("over_seconds", 1800, "over1800"), ("over_seconds", 3600, "over3600")]
    by_type = trips.groupBy("file_month", F.col("user_type").alias("code")).agg(F.count("*").alias("n_trips"))
    by_type = by_type.select("file_month", F.lit("user_type").alias("measure"), "code", "n_trips")
    return _stack(fixed, ["file_month"], items).unionByName(by_type)


MONTHLY_RIDERSHIP_REPORT_SQL = f"""WITH {DISTINCT_MOVEMENTS},
months AS (SELECT DISTINCT file_month FROM m)
SELECT file_month, 'user_type' AS measure, user_type::INT AS code, count(*)::BIGINT AS n_trips FROM m GROUP BY ALL
UNION ALL
SELECT months.file_month, 'age_band', b.range::INT,
  (SELECT count(*) FROM m WHERE m.file_month = months.file_month AND m.ageRange = b.range)::BIGINT
FROM months CROSS JOIN range(7) b
UNION ALL
SELECT months.file_month, 'cohort', 1, (SELECT count(*) FROM m WHERE m.file_month = months.file_month AND user_type = 1)::BIGINT
FROM months
UNION ALL
SELECT months.file_month, 'over_seconds', t.s::INT,
  (SELECT count(*) FROM m WHERE m.file_month = months.file_month AND user_type = 1 AND travel_time > t.s)::BIGINT
FROM months CROSS JOIN (VALUES (1800), (3600)) t(s)"""


def pooled_period_report(spark: SparkSession, root: str,
                         months: Iterable[str] = ("201904", "201905", "201906")) -> DataFrame:
    """Over several months pooled: age-band histogram, annual-pass trips and the three busiest annual-pass origins.

    One aggregation per origin station carries every measure; the pooled
    figures are sums over its (station-sized) result.
    """
    trips = distinct_records(in_months(tables.movements(spark, root), months),
                             ["user_type", "ageRange", "idunplug_station"])
    cohort = F.col("user_type") == F.lit(ANNUAL_PASS)
    per_station = materialize(trips.groupBy("idunplug_station").agg(
        *[F.count_if(F.col("ageRange") == F.lit(b)).alias(f"age{b}") for b in AGE_BANDS],
        F.count_if(cohort).alias("cohort")))
    fixed = per_station.agg(*[F.sum(f"age{b}").alias(f"age{b}") for b in AGE_BANDS],
                            F.sum("cohort").alias("cohort"))
    fixed = fixed.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in fixed.columns])
    items = [("age_band", b, f"age{b}") for b in AGE_BANDS] + [("cohort", ANNUAL_PASS, "cohort")]
    head = _stack(fixed, [], items).withColumn("rank", F.lit(None).cast("int"))
    counts = per_station.where(F.col("cohort") > 0).select("idunplug_station", F.col("cohort").alias("n_trips"))
    top = ranked(counts, [F.desc("n_trips"), F.asc("idunplug_station")], 3).select(
        F.lit("top_origin").alias("measure"), F.col("idunplug_station").alias("code"), "rank", "n_trips")
    return head.select("measure", "code", "rank", "n_trips").unionByName(top)


POOLED_PERIOD_REPORT_SQL = f"""WITH {DISTINCT_MOVEMENTS},
p AS (SELECT * FROM m WHERE file_month IN ('201904', '201905', '201906')),
c AS (SELECT idunplug_station, count(*) AS n FROM p WHERE user_type = 1 GROUP BY ALL)
SELECT 'age_band' AS measure, b.range::INT AS code, NULL::INT AS rank,
       (SELECT count(*) FROM p WHERE ageRange = b.range)::BIGINT AS n_trips FROM range(7) b
UNION ALL SELECT 'cohort', 1, NULL, (SELECT count(*) FROM p WHERE user_type = 1)::BIGINT
UNION ALL SELECT * FROM (SELECT 'top_origin', idunplug_station,
       (row_number() OVER (ORDER BY n DESC, idunplug_station))::INT AS rank, n::BIGINT FROM c ORDER BY rank LIMIT 3)"""
