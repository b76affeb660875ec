"""Sketches, graph algorithms and models checked against exact or brute-force answers."""

import math
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest

from dockwise.ml import classifier
from dockwise.plans import graphs, models


def distinct_movements(root):
    return duckdb.sql(f"SELECT DISTINCT * FROM '{root}/movements.parquet'").df()


@pytest.fixture(scope="module")
def trips(sf001):
    return distinct_movements(sf001)


def test_approx_rider_days_within_bounds(spark, sf001, trips):
    exact = trips.groupby("idunplug_station").user_day_code.nunique()
    got = {r.idunplug_station: r.est_rider_days for r in graphs.approx_rider_days_by_origin(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for s, n in exact.items():
        assert abs(got[s] - n) <= (2 if n < 40 else 0.05 * n), (s, n, got[s])


def test_approx_quantiles_rank_error(spark, sf001, trips):
    t = trips[(trips.travel_time >= 1) & (trips.travel_time <= 86400)]
    got = {r.user_type: r for r in graphs.approx_duration_quantiles(spark, sf001).collect()}
    assert set(got) == set(t.user_type.unique())
    for ut, g in t.groupby("user_type"):
        v = np.sort(g.travel_time.values)
        n = len(v)
        assert got[ut].n_trips == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(q * n)
            value = getattr(got[ut], name)
            lo, hi = np.searchsorted(v, value, "left") + 1, np.searchsorted(v, value, "right")
            assert lo <= hi, (ut, name, value)
            assert max(lo - want_rank, want_rank - hi, 0) <= 0.01 * n, (ut, name, value)


def test_approx_top_routes_bounds(spark, sf001, trips):
    t = trips[trips.idplug_station.notna()]
    n = len(t)
    exact = t.groupby(["idunplug_station", "idplug_station"]).size()
    got = {(r.idunplug_station, r.idplug_station): r.est_trips for r in graphs.approx_top_routes(spark, sf001).collect()}
    phi = 0.002
    for route, c in exact.items():
        key = (int(route[0]), int(route[1]))
        if c >= phi * n:
            assert key in got
        if key in got:
            assert c >= phi * n / 2 and abs(got[key] - c) <= 0.0005 * n


def test_pagerank_matches_power_iteration(spark, sf001, trips):
    c = trips[trips.user_type == 1]
    nodes = sorted(set(c.idunplug_station.dropna().astype(int)) | set(c.idplug_station.dropna().astype(int)))
    ix = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), k in c[c.idplug_station.notna()].groupby(["idunplug_station", "idplug_station"]).size().items():
        w[ix[int(a)], ix[int(b)]] += k
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 0.0)
        new = 0.15 / n + 0.85 * (r @ share + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    got = {row.station_id: row.rank for row in graphs.station_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in nodes:
        assert abs(got[s] - r[ix[s]]) <= 1e-6 * r[ix[s]], s


@pytest.mark.parametrize("min_trips", [200, 20, 5])
def test_components_match_union_find(spark, sf001, trips, min_trips):
    nodes = set(trips.idunplug_station.dropna().astype(int)) | set(trips.idplug_station.dropna().astype(int))
    t = trips[trips.idplug_station.notna() & (trips.idunplug_station != trips.idplug_station)]
    pair = defaultdict(int)
    for (a, b), k in t.groupby(["idunplug_station", "idplug_station"]).size().items():
        pair[(min(a, b), max(a, b))] += k
    parent = {s: s for s in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), k in pair.items():
        if k >= min_trips:
            ra, rb = find(int(a)), find(int(b))
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for s in nodes:
        comp[find(s)].append(s)
    want = {s: min(members) for members in comp.values() for s in members}
    got = {r.station_id: r.component for r in graphs.route_graph_components(spark, sf001, min_trips).collect()}
    assert got == want


def _local_hours(df):
    from dockwise.plans._sql import LOCAL_TS
    return duckdb.sql(f"""WITH m AS (SELECT * FROM df)
        SELECT idunplug_station AS s, date_trunc('hour', {LOCAL_TS}) AS h, count(*) AS n FROM m
        WHERE {LOCAL_TS} IS NOT NULL GROUP BY ALL""").df()


def test_forecast_beats_seasonal_naive(spark, sf001, trips):
    counts = _local_hours(trips)
    counts["h"] = pd.to_datetime(counts["h"])
    pred = models.station_demand_forecast(spark, sf001).toPandas()
    pred["hour_start"] = pd.to_datetime(pred["hour_start"])
    start = pd.Timestamp("2019-06-24")
    train_stations = set(counts[counts.h < start].s)
    assert set(pred.station_id) == train_stations
    assert len(pred) == 168 * len(train_stations) and (pred.predicted >= 0).all()
    full = counts.set_index(["s", "h"]).n
    idx = pd.MultiIndex.from_arrays([pred.station_id, pred.hour_start])
    actual = full.reindex(idx).fillna(0).values
    naive = full.reindex(pd.MultiIndex.from_arrays([pred.station_id, pred.hour_start - pd.Timedelta(days=7)])).fillna(0).values
    assert np.abs(actual - pred.predicted.values).mean() <= 0.95 * np.abs(actual - naive).mean()


def test_duration_model_beats_median(spark, sf001, trips):
    e = trips[(trips.travel_time >= 1) & (trips.travel_time <= 86400) & trips.idplug_station.notna()]
    train, june = e[e.file_month < "201906"], e[e.file_month == "201906"]
    base = np.median(np.abs(june.travel_time - train.travel_time.median()))
    pred = models.trip_duration_model(spark, sf001).toPandas()
    assert set(pred.record_id) == set(june.record_id) and (pred.predicted_seconds > 0).all()
    merged = june.merge(pred, on="record_id")
    assert np.median(np.abs(merged.travel_time - merged.predicted_seconds)) <= 0.9 * base


def auc(labels, scores):
    ranks = pd.Series(scores).rank().values
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_classifier_auc(spark, sf001, trips):
    june = trips[trips.file_month == "201906"]
    pred = models.annual_pass_classifier(spark, sf001).toPandas()
    assert set(pred.record_id) == set(june.record_id)
    assert pred.p_annual.between(0, 1).all()
    merged = june.merge(pred, on="record_id")
    assert auc((merged.user_type == 1).values, merged.p_annual.values) >= 0.65


def test_classifier_reads_its_trips_once(spark):
    read = spark.sparkContext.accumulator(0)

    def made_up(i):
        read.add(1)
        return (i % 3, i % 4, 60 * i, i % 5, f"2019-01-01T{i % 24:02d}:30:00Z", "28001", float(i % 2))

    schema = ("idunplug_station int, idplug_station int, travel_time int, ageRange int, unplug_hourTime string, "
              "zip_code string, label double")
    classifier.fit_classifier(spark.createDataFrame(spark.sparkContext.range(60).map(made_up), schema))
    assert read.value == 60
