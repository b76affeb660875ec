"""Distances, missing bikes and availability on small tables worked out by hand, and model quality on real ones."""

import numpy as np
import pandas as pd
import pytest

from dockwise import tables
from dockwise.ml import clusters
from dockwise.operators import demand, geography, stations
from dockwise.plans import planning

TRIP = ("record_id string, file_month string, user_type int, idunplug_station int, idplug_station int, travel_time long, "
        "unplug_hourTime string")
ENTRY = "struct<number: string, id: int, latitude: string, longitude: string, dock_bikes: int, total_bases: int>"
SNAPSHOT = f"_id string, stations array<{ENTRY}>"
DEGREE = np.pi * 6371 / 180


def test_coordinates_take_the_most_precise_then_the_latest(spark):
    snaps = [("2019-01-01T00:00:00.000000", [("1", 1, "40.12", "-3", 0, 9), ("1", 1, " 40.13 ", "x", 0, 9)]),
             ("2019-01-02T00:00:00.000000", [("1", 1, "41.5", "-4", 0, 9), ("2", 2, None, "1e5", 0, 9)])]
    found = geography.station_coordinates(spark.createDataFrame(snaps, SNAPSHOT)).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 40.13, -4.0), (2, None, None)]


def test_trip_distances(spark):
    snaps = [("2019-01-01T00:00:00.000000", [("1", 1, "0", "0", 0, 9), ("2", 2, "1", "0", 0, 9), ("3", 3, None, "0", 0, 9)])]
    trips = [("a", "201901", 1, 1, 2, 3600, ""), ("a", "201901", 1, 1, 2, 3600, ""), ("b", "201901", 1, 2, 2, 60, ""),
             ("c", "201901", 1, 1, 3, 60, ""), ("d", "201901", 1, 1, None, 60, ""), ("e", "201901", 1, 2, 1, 0, ""),
             ("f", "201901", 2, 3, 3, 60, "")]
    one, two = geography.trip_distances(
        spark.createDataFrame(trips, TRIP), spark.createDataFrame(snaps, SNAPSHOT)).orderBy("user_type").collect()
    assert tuple(one)[:4] == ("201901", 1, 5, 3) and tuple(two) == ("201901", 2, 1, 0, 0.0, None)
    assert (one.total_km, one.speed_kmh) == pytest.approx((2 * DEGREE, DEGREE))


def test_unmet_demand(spark):
    def station(bikes):
        return [("1", 1, "0", "0", bikes, 9)]
    snaps = [("2019-01-01T08:00:00.000000", station(3)), ("2019-01-02T08:30:00.000000", station(0)),
             ("2019-01-02T09:00:00.000000", station(1)), ("2019-01-03T08:15:00.000000", station(0))]
    # Half of the second day's 8 o'clock hour was lost; the first day's had two departures, the third's none.
    trips = [(f"r{i}", "201901", t, 1, 2, 60, at) for i, (t, at) in enumerate([
        (1, "2019-01-01T07:10:00Z"), (1, "2019-01-01T07:20:00Z"), (3, "2019-01-01T07:20:00Z"), (1, "2019-01-02T07:20:00Z")])]
    found = demand.unmet_demand(spark.createDataFrame(trips, TRIP), spark.createDataFrame(snaps, SNAPSHOT)).collect()
    assert [tuple(r) for r in found] == [(1, 0.5, 0.5)]


def test_availability_forecast_beats_the_overall_share(spark, sf001):
    entries = stations.latest_entries(tables.snapshots(spark, sf001), ["dock_bikes"], extra=()).toPandas().dropna(subset="dock_bikes")
    early = entries.snapshot_ts < pd.Timestamp("2019-06-01")
    found = planning.bike_availability_forecast(spark, sf001).toPandas().merge(entries[~early], on=["_id", "number"])
    assert len(found) == (~early).sum() and found.p_available.between(0, 1).all()
    outcome = found.dock_bikes > 0
    share = (entries[early].dock_bikes > 0).mean()
    assert ((found.p_available - outcome) ** 2).mean() <= 0.85 * ((share - outcome) ** 2).mean()


def test_fill_clusters_are_settled(spark, sf001):
    occupancy = stations.station_hourly_occupancy(tables.snapshots(spark, sf001))
    profiles = clusters.daily_profiles(occupancy).toPandas().set_index("number").profile
    group = planning.station_fill_clusters(spark, sf001).toPandas().set_index("number").cluster.reindex(profiles.index)
    points = np.stack(profiles)
    assert set(group) == {1, 2, 3, 4}
    centres = np.stack([points[group == c].mean(axis=0) for c in (1, 2, 3, 4)])
    distance = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = distance[np.arange(len(points)), group - 1]
    assert (own <= distance.min(axis=1) + 1e-9).all()
    assert own.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
