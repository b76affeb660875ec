"""Frequent station sequences against every sequence of every route."""

from collections import Counter

import pytest

from dockwise import tables
from dockwise.operators import patterns


def followed(route):
    """All lists of two or more stations that a route visits in this order."""
    found = {()}
    for station in route:
        found |= {s + (station,) for s in found}
    return {s for s in found if len(s) > 1}


@pytest.mark.parametrize("share", [0.0, 0.01])
def test_matches_all_sequences(spark, odd, share):
    moves = tables.movements(spark, odd)
    routes = [r.route for r in patterns.rider_day_routes(moves).collect() if len(r.route) < 16]
    short = patterns.rider_day_routes(moves).where("size(route) < 16").select("user_day_code").collect()
    kept = moves.where(moves.user_day_code.isin([r.user_day_code for r in short]))
    counts = Counter(s for route in routes for s in followed(route))
    want = {">".join(map(str, s)): (len(s), n) for s, n in counts.items() if n >= 2 and n / len(routes) >= share}
    got = {r.stations: (r.n_stations, r.n_rider_days) for r in patterns.frequent_sequences(kept, min_share=share).collect()}
    assert got == want


def test_routes(spark):
    # Made-up trips: a stay counts once, a missing destination is skipped.
    rows = [("r1", "201901", 1, 1, "d", 5, 6), ("r2", "201901", 2, 1, "d", 6, None), ("r3", "201901", 3, 1, "d", 6, 5), ("r4", "201901", 4, 1, "d", 5, 5)]
    trips = spark.createDataFrame([(*r, 10, "2019-01-01T08:00:00Z", 1) for r in rows], (
        "record_id string, file_month string, line_no bigint, user_type int, user_day_code string, idunplug_station int, "
        "idplug_station int, travel_time bigint, unplug_hourTime string, ageRange int"))
    assert patterns.rider_day_routes(trips).first().route == [5, 6, 5]
    assert patterns.frequent_sequences(trips.limit(0)).collect() == []
