"""Jobs for planning and data quality on small tables with answers worked out by hand."""

import pytest

from dockwise.operators import routes, stations

TRIP = "record_id string, user_type int, idunplug_station int, idplug_station int, travel_time long, unplug_hourTime string"
ENTRY = "struct<number: string, id: int, total_bases: int, dock_bikes: int, free_bases: int, activate: int>"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_duration_outliers(spark):
    trips = [(f"a{i}", 1, 1, 2, t, "") for i, t in enumerate([100, 100, 110, 90, 100, 301, 300, 33, 0, None])]
    trips += [("a5", 1, 1, 2, 301, ""), ("b1", 1, 2, 1, 5, ""), ("b2", 1, 2, 1, 5000, ""), ("c", 1, 1, None, 9000, "")]
    found = rows(routes.route_duration_outliers(spark.createDataFrame(trips, TRIP)), "record_id")
    assert found == [("a5", 1, 2, 301, 100.0, 3.01), ("a7", 1, 2, 33, 100.0, 0.33), ("a8", 1, 2, 0, 100.0, 0.0)]


def test_share_change(spark):
    before = spark.createDataFrame([(1,), (1,), (1,), (2,)], "idunplug_station int")
    after = spark.createDataFrame([(2,), (3,)], "idunplug_station int")
    assert rows(routes.share_change(before, after), "station_id") == [
        (1, 3, 0, 0.75, 0.0, -0.75, 1, None), (2, 1, 1, 0.25, 0.5, 0.25, 2, 1), (3, 0, 1, 0.0, 0.5, 0.5, None, 2)]


def test_rebalancing_needs(spark):
    eight = "2019-01-0{}T07:00:00Z"
    trips = [("a", 1, 1, 2, 60, eight.format(1)), ("b", 1, 1, 2, 60, eight.format(2)), ("b", 1, 1, 2, 60, eight.format(2)),
             ("c", 3, 2, 1, 60, eight.format(3)), ("d", 2, 1, None, 60, eight.format(2)), ("e", 1, 1, 2, 60, "no time")]
    snaps = [("2019-01-01T08:10:00.000000", "201901", [("1", 1, 20, 6, 14, 1), ("2", 2, 20, 16, 4, 1), ("3", 3, 9, 1, 8, 1)])]
    table = spark.createDataFrame(snaps * 2, f"_id string, file_month string, stations array<{ENTRY}>")
    assert rows(stations.rebalancing_needs(spark.createDataFrame(trips, TRIP), table), "station_id") == [
        (1, 8, -1.5, 6.0, 14.0, 4.0, 1), (2, 8, 1.0, 16.0, 4.0, 4.0, 2), (3, 8, 0.0, 1.0, 8.0, None, 3)]


def test_snapshot_quality(spark):
    snaps = [("2019-01-31T23:59:00.000000", "201901", [("1", 1, 9, 10, 0, 1), ("1", 1, 9, 3, 6, 0), (None, 4, 9, None, 0, 1)]),
             ("2019-02-01T00:00:30.500000", "201902", []),
             ("2019-02-02T00:00:30.500000", "201902", [("1", 1, 9, 1, 8, 1), ("2", 2, 9, 1, 8, 1)])]
    table = spark.createDataFrame(snaps + snaps[:1], f"_id string, file_month string, stations array<{ENTRY}>")
    assert rows(stations.snapshot_quality(table), "file_month") == [
        ("201901", 1, 3, 1, 1, 1, 1, 1, None), ("201902", 2, 2, 2, 0, 0, 0, 0, 86400.0)]
