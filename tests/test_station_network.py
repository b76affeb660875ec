"""Demand shifts, truck plans, ride chains and communities against plain searches on small invented tables."""

import datetime as dt
from itertools import permutations, product

import numpy as np
import pytest

from dockwise.operators import chains, communities, shifts, trucks

TRIP = "record_id string, user_type int, idunplug_station int, idplug_station int, travel_time long, unplug_hourTime string"
ENTRY = "struct<number: string, id: int, latitude: string, longitude: string, dock_bikes: int, total_bases: int, activate: int>"
SNAPSHOT = f"_id string, stations array<{ENTRY}>"


def trips(spark, rows):
    """Trips of (user_type, from, to, seconds[, time]); the first one is delivered twice."""
    rows = [(f"r{i}", *r, *["2019-01-01T10:00:00Z"][:5 - len(r)]) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows + rows[:1], TRIP)


@pytest.mark.parametrize("counts", [[0, 0, 3, 4, 5], [2, 2, 2], [1, 0], [0, 7, 0, 1, 1, 0], [5, 1, 1, 1, 1, 1, 1]])
def test_share_of_orderings(counts):
    def contrast(c):
        return max(abs(np.mean(c[k:]) - np.mean(c[:k])) * np.sqrt(k * (len(c) - k) / len(c)) for k in range(1, len(c)))
    k, greatest = shifts.greatest_contrast(np.array(counts))
    assert greatest == pytest.approx(contrast(counts))
    exact = np.mean([contrast(c) >= greatest - 1e-9 for c in permutations(counts)])
    assert shifts.share_as_great(np.array(counts), greatest, 0.01) == pytest.approx(exact, abs=0.005)


def test_demand_shifts(spark):
    start = dt.date(2019, 1, 1)
    # Station 1 goes from one departure a day to four after 15 days; station 2 has one departure in all.
    rows = [(1, 1, 2, 60, f"{start + dt.timedelta(days=d)}T10:00:00Z") for d in range(30) for _ in range(1 if d < 15 else 4)]
    rows += [(1, 2, 1, 60, "2019-01-03T10:00:00Z"), (3, 3, 1, 60, "2019-03-03T10:00:00Z"), (1, 4, 1, 60, "no time")]
    found = shifts.demand_shifts(trips(spark, rows)).orderBy("station_id", "first_day", "last_day").collect()
    day = [start + dt.timedelta(days=d) for d in range(30)]
    assert [tuple(r)[:6] + (r.shifted,) for r in found[:3]] == [
        (1, day[0], day[14], day[1], 1.0, 1.0, False), (1, day[0], day[29], day[15], 1.0, 4.0, True),
        (1, day[15], day[29], day[16], 4.0, 4.0, False)]
    assert [(r.station_id, r.shift_date, r.shifted) for r in found[3:]] == [(2, day[3], False)]
    assert shifts.demand_shifts(trips(spark, rows).limit(0)).count() == 0


def test_cheapest_moves():
    rng = np.random.default_rng(5)
    for _ in range(40):
        supply, room = rng.integers(0, 3, 3), rng.integers(0, 3, 3)
        if supply.sum() > room.sum():
            supply, room = room, supply
        cost = rng.integers(0, 9, (3, 3)).astype(float)
        sent = trucks.cheapest_moves(supply, room, cost)
        assert (sent >= 0).all() and (sent.sum(axis=1) == supply).all() and (sent.sum(axis=0) <= room).all()
        bikes = np.repeat(np.arange(3), supply)
        plans = (p for p in product(range(3), repeat=len(bikes)) if (np.bincount(p, minlength=3) <= room).all())
        assert (sent * cost).sum() == min(cost[bikes, list(p)].sum() for p in plans)


def test_truck_plan(spark):
    def station(i, lon, bikes, docks=20, active=1):
        return str(i), i, "0", lon, bikes, docks, active
    early = ("2019-01-01T08:00:00.000000", [station(1, "0", 0), station(2, "1", 20)])
    late = ("2019-01-01T20:00:00.000000", [
        station(1, "0", 0), station(1, "0", 18), station(2, "1", 3), station(3, "5", 4), station(4, "0.5", 0, active=0),
        station(5, None, 0), station(6, "0", None), station(7, "0", 0, docks=0), station(8, "0", 10)])
    calm = ("2019-01-02T20:00:00.000000", [station(1, "0", 20), station(2, "1", 10)])
    plan = trucks.truck_plan(spark.createDataFrame([early, late, late, calm], SNAPSHOT)).orderBy("to_id").collect()
    degree = np.pi * 6371 / 180
    assert [tuple(r)[:4] for r in plan] == [(dt.date(2019, 1, 1), 1, 2, 2), (dt.date(2019, 1, 1), 1, 3, 1)]
    assert [r.distance_km for r in plan] == pytest.approx([degree, 5 * degree])
    assert trucks.truck_plan(spark.createDataFrame([], SNAPSHOT)).count() == 0


def test_ride_chains(spark):
    rng = np.random.default_rng(3)
    rides = [(1, int(a), int(b), int(t)) for a, b, t in zip(*rng.integers(1, 13, (2, 30)), rng.integers(1, 40, 30))]
    rides += [(1, 0, 1, 5), (1, 1, 0, 5), (2, 1, 2, 1), (1, 3, None, 5), (1, 4, 5, None), (1, 5, 6, 0)]
    found = {(r.origin_id, r.dest_id): r for r in chains.fastest_ride_chains(trips(spark, rides)).collect()}
    counted = [r for r in rides if r[0] == 1 and r[1] and r[2]]
    times = {}
    for _, a, b, t in counted:
        if t:
            times.setdefault((a, b), []).append(t)
    ride = {pair: float(np.median(t)) for pair, t in times.items() if pair[0] != pair[1]}
    best = {pair: (t, 1) for pair, t in ride.items()}
    for _ in range(12):
        for (a, b), (t, n) in list(best.items()):
            for (c, d), more in ride.items():
                if b == c and a != d:
                    best[a, d] = min(best.get((a, d), (np.inf, 0)), (t + more, n + 1))
    direct = {(a, b) for _, a, b, _ in counted}
    assert {p: (r.total_time, r.n_rides) for p, r in found.items()} == {p: v for p, v in best.items() if p not in direct}
    for (a, b), row in found.items():
        stops = [int(s) for s in row.path.split(">")]
        assert (stops[0], stops[-1]) == (a, b)
        assert sum(ride[leg] for leg in zip(stops, stops[1:])) == row.total_time


def test_communities(spark):
    # Two triangles with one trip between them; station 9 only has trips to itself, 10 one without an end.
    rows = [(1, a, b, 60) for a, b in [(1, 2), (2, 3), (3, 1), (4, 5), (6, 5), (6, 4)] for _ in range(3)]
    rows += [(1, 3, 4, 60), (1, 9, 9, 60), (1, 10, None, 60), (2, 1, 6, 60)]
    found = communities.station_communities(trips(spark, rows), starts=3).orderBy("station_id").collect()
    assert [(r.station_id, r.community) for r in found] == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (9, 9), (10, 10)]
    assert [r.share_inside for r in found] == [1, 1, 6 / 7, pytest.approx(6 / 7), 1, 1, None, None]
    assert communities.station_communities(trips(spark, rows[-3:-1])).where("community <> station_id").count() == 0


def test_no_other_grouping_is_better():
    rng = np.random.default_rng(8)
    for _ in range(10):
        links = np.triu(rng.integers(0, 5, (6, 6)), 1)
        links = (links + links.T) / links.sum()
        best = max(communities.modularity(links, np.array(g)) for g in product(range(4), repeat=6))
        found = max(communities.modularity(links, communities.group_nodes(links, np.random.default_rng(i))) for i in range(8))
        assert found >= 0.9 * best - 1e-9
