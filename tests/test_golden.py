"""Counts, rankings and time slices on the small invented trip table."""

import datetime as dt

from dockwise.operators import calendar, counts, records, routes
from tests import golden


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_counts_and_histograms(spark):
    jan = golden.movements(spark, months=("201901",))
    both = golden.movements(spark)
    assert as_map(counts.trip_count(jan), "file_month", "n_trips") == {"201901": 19}
    assert as_map(counts.trip_count(jan, 1), "file_month", "n_trips") == {"201901": 15}
    assert as_map(counts.trips_by_user_type(jan), "user_type", "n_trips") == {0: 1, 1: 15, 2: 2, 3: 1}
    assert as_map(counts.trips_by_age_band(jan), "age_band", "n_trips") == {0: 8, 1: 1, 2: 0, 3: 3, 4: 4, 5: 2, 6: 1}
    assert as_map(counts.trips_by_age_band_pooled(both), "age_band", "n_trips") == {
        0: 8, 1: 1, 2: 4, 3: 3, 4: 4, 5: 2, 6: 1}
    assert as_map(counts.trips_per_rider_day(jan), "user_day_code", "n_trips") == {
        "A": 2, "B": 2, "C": 4, "D": 4, "E": 3}
    assert as_map(counts.trips_over_duration(jan), "threshold", "n_trips") == {1800: 4, 3600: 2}
    assert as_map(counts.dominant_user_type(jan), "file_month", "user_type") == {"201901": 1}
    assert as_map(counts.dominant_age_band(jan), "file_month", "age_band") == {"201901": 4}
    assert as_map(counts.dominant_age_band(jan, exclude=()), "file_month", "age_band") == {"201901": 0}


def test_origins_routes_and_long_trips(spark):
    jan = golden.movements(spark, months=("201901",))
    both = golden.movements(spark)
    assert routes.trips_from_origin(jan, 5).first().n_trips == 5
    assert routes.trips_from_origin(jan, 34).first().n_trips == 1
    assert routes.trips_from_origin(jan, 163).first().n_trips == 0
    assert routes.trips_on_route(jan, 5, 2).first().n_trips == 3
    assert routes.trips_on_route(jan, 82, 83).first().n_trips == 1
    assert sorted((r.idunplug_station, r.idplug_station, r.travel_time)
                  for r in records.long_trips(jan).collect()) == [(43, 57, 7200), (82, 83, 3601)]
    top = [(r.rank, r.idunplug_station, r.n_trips) for r in routes.top_origins(jan).collect()]
    assert top == [(1, 5, 5), (2, 2, 3), (3, 57, 3)]
    assert [(r.idunplug_station, r.n_trips) for r in routes.top_origins(both).collect()] == [(57, 6), (5, 5), (2, 3)]
    bottom = [(r.idunplug_station, r.n_trips) for r in routes.bottom_origins(jan).collect()]
    assert bottom == [(34, 1), (43, 1), (82, 1), (83, 1)]
    assert routes.top_origins(jan, k=None).count() == 7


def test_union_months_keeps_duplicates(spark):
    m = golden.movements(spark)
    assert records.union_months(spark, m, ["201901", "201906"]).count() == 24
    assert records.union_months(spark, m, ["201906", "201906"]).count() == 8
    assert records.union_months(spark, m, []).count() == 0


def test_time_slices_and_instant(spark):
    first = calendar.trip_date_hour(golden.movements(spark)).where("record_id = 'r000'").first()
    assert (first.trip_date, first.trip_hour) == ("2019-01-01", "00:00:00")
    ts = calendar.trip_timestamp(golden.movements(spark)).where("record_id = 'r000'").first().unplug_ts
    assert ts == dt.datetime(2018, 12, 31, 23, 0)  # the session zone is UTC in tests
    rows = [("x1", 1, "201906", 1, "c", 1, 1, 1, 1, 1, 0, t, None) for t in (
        "2019-06-01T08:00:00+02:00", "2019-06-01T08:00:00+0200", "2019-06-01T06:00:00Z",
        "2019-06-01T06:00:00.123Z", "2019-06-01T06:00:00", "2019-05-03 08:00", "{\"$date\": \"2019-06-01T08:00:00.000+0200\"}")]
    rows = [(f"x{i}", *r[1:]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, golden.MOVEMENT_SCHEMA)
    got = {r.record_id: r.unplug_ts for r in calendar.trip_timestamp(df).collect()}
    six = dt.datetime(2019, 6, 1, 6, 0)
    assert got == {"x0": six, "x1": six, "x2": six, "x3": six.replace(microsecond=123000), "x4": None, "x5": None,
                   "x6": six}


def test_preview_is_exact_with_many_copies(spark):
    rows = golden.movements_rows(copy_first=False)
    rows = [rows[0]] * 6 + [rows[1]] * 3 + rows  # leading records delivered several times
    df = spark.createDataFrame(rows, golden.MOVEMENT_SCHEMA)
    got = [(r.ord, r.record_id) for r in records.preview_rows(df, 3).collect()]
    assert got == [(1, "r000"), (2, "r001"), (3, "r002")]
    assert records.preview_rows(df, 100).count() == 23


def test_pooled_report_on_golden_january(spark, tmp_path):
    from dockwise.plans import reports
    root = str(tmp_path / "tables")
    golden.movements(spark).write.parquet(f"{root}/movements.parquet")
    rows = {(r.measure, r.code): (r.rank, r.n_trips) for r in reports.pooled_period_report(spark, root, months=["201901"]).collect()}
    assert [rows[("age_band", b)][1] for b in range(7)] == [8, 1, 0, 3, 4, 2, 1]
    assert rows[("cohort", 1)] == (None, 15)
    assert sorted((v[0], k[1], v[1]) for k, v in rows.items() if k[0] == "top_origin") == [(1, 5, 5), (2, 2, 3), (3, 57, 3)]
