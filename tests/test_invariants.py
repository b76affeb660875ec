"""Counts that must agree with each other, and results that must not depend on partitioning."""

from pyspark.sql import functions as F

from dockwise import tables
from dockwise.operators import counts, journeys, records, routes


def total(df, col="n_trips"):
    return df.agg(F.sum(col)).first()[0]


def test_breakdowns_sum_to_the_trip_count(spark, odd):
    m = tables.movements(spark, odd)
    all_trips = total(counts.trip_count(m))
    cohort = total(counts.trip_count(m, 1))
    assert total(counts.trips_by_user_type(m)) == all_trips
    assert total(counts.trips_per_rider_day(m)) == cohort
    assert total(routes.trips_by_origin(m)) == cohort
    pooled = {r.age_band: r.n_trips for r in counts.trips_by_age_band_pooled(m).collect()}
    monthly = counts.trips_by_age_band(m).groupBy("age_band").agg(F.sum("n_trips").alias("n")).collect()
    assert pooled == {r.age_band: r.n for r in monthly}
    over = {r.threshold: r.n_trips for r in counts.trips_over_duration(m).collect()}
    assert records.long_trips(m, 3600).count() == over[3600]
    months = [r.file_month for r in m.select("file_month").distinct().collect()]
    assert records.union_months(spark, m, months + months[:1]).count() == m.count() + m.where(
        F.col("file_month") == months[0]).count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    m = tables.movements(spark, odd)
    shuffled = m.repartition(13, "zip_code")
    for fn in (lambda x: routes.top_origins(x, k=None), counts.trips_by_age_band,
               lambda x: journeys.rider_day_itineraries(x, hot_rows=50),
               journeys.chained_rider_days, journeys.round_trip_rider_days):
        a = sorted(map(tuple, fn(m).collect()), key=str)
        b = sorted(map(tuple, fn(shuffled).collect()), key=str)
        assert a == b


def test_dedup_table_has_one_row_per_record_and_reruns_the_same(spark, odd, tmp_path):
    from dockwise.plans import trips
    out = str(tmp_path / "dedup")
    report = {r.file_month: r for r in trips.dedup_movements(spark, odd, out=out).collect()}
    first = sorted(map(tuple, spark.read.parquet(out).select("record_id", "line_no", "file_month").collect()))
    trips.dedup_movements(spark, odd, out=out).collect()
    again = sorted(map(tuple, spark.read.parquet(out).select("record_id", "line_no", "file_month").collect()))
    assert first == again
    assert len(first) == len({r[0] for r in first}) == sum(r.n_records for r in report.values())
    assert sum(r.n_rows for r in report.values()) == tables.movements(spark, odd).count()
