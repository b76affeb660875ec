"""Docks: uses counted by hand equal the jobs' results."""

import random
from datetime import datetime, timedelta, timezone

from dockwise.operators import docks

COLUMNS = ("record_id string, file_month string, line_no bigint, idunplug_station int, idunplug_base int, "
           "idplug_station int, idplug_base int, travel_time bigint, unplug_hourTime string")


def _trips(seed=3, n=300):
    """Made-up trips around a new year: few docks, so that uses tie and days pass without any; some values missing, some rows twice."""
    rnd = random.Random(seed)
    start = datetime(2018, 12, 29, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        at = (start + timedelta(hours=rnd.randrange(0, 150))).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((f"r{i:03}", "201812", i, rnd.choice([0, 1, 1, 2, None]), rnd.choice([1, 2, 3, None]), rnd.choice([0, 1, 2, 2, None]),
                     rnd.choice([1, 2, 3, None]), rnd.choice([None, 0, -60, 600, 3600, 3600, 90000]), rnd.choice([at] * 9 + ["soon", None])))
    return rows + rows[::10]


def _uses(rows):
    """(time, departs, file_month, line_no, record_id, station, dock) of every use, in order."""
    uses = []
    for record, month, line, station, base, to_station, to_base, seconds, text in set(rows):
        if not text or text == "soon":
            continue
        at = datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
        if station and base is not None:
            uses.append((at, 1, month, line, record, station, base))
        if to_station and to_base is not None and seconds and seconds > 0:
            uses.append((at + timedelta(seconds=seconds), 0, month, line, record, to_station, to_base))
    return sorted(uses)


def _idle(rows):
    uses = _uses(rows)
    found = set()
    for station, base in {u[5:] for u in uses}:
        here = [u for u in uses if u[5] == station]
        own = sorted({u[0] for u in here if u[6] == base})
        stretches = [(sum(since < u[0] <= upto and u[6] != base for u in here), since, upto)
                     for since, upto in zip(own, [*own[1:], here[-1][0]])]
        missed, since, upto = max(stretches, key=lambda s: (s[0], -s[1].timestamp()))
        n = sum(u[6] == base for u in here)
        found.add((station, base, n, since, upto, missed, round((1 - n / len(here)) ** missed if missed else 1.0, 9)))
    return found


def test_idle_docks_match_a_plain_count(spark):
    rows = _trips()
    got = docks.idle_docks(spark.createDataFrame(rows, COLUMNS)).selectExpr(
        "station_id", "base", "n_uses", "cast(idle_from as timestamp_ntz)", "cast(idle_to as timestamp_ntz)", "missed_uses", "round(chance, 9)").collect()
    assert len(got) == 6 and set(map(tuple, got)) == _idle(rows)


def test_idle_docks_of_a_station_with_one_use_and_of_no_trips(spark):
    one = [("r1", "201901", 1, 5, 7, None, None, None, "2019-01-01T08:00:00Z")]
    [row] = docks.idle_docks(spark.createDataFrame(one, COLUMNS)).collect()
    assert (row.n_uses, row.missed_uses, row.chance) == (1, 0, 1.0) and row.idle_from == row.idle_to
    assert docks.idle_docks(spark.createDataFrame([], COLUMNS)).count() == 0


def test_idle_docks_keep_one_row_per_dock_and_day_on_the_way(spark, monkeypatch):
    kept, write = [], docks.write_table
    monkeypatch.setattr(docks, "write_table", lambda df, name: kept.append(write(df, name)) or kept[-1])
    rows = _trips()
    docks.idle_docks(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [table.count() for table in kept] == [len({(u[0].date(), *u[5:]) for u in _uses(rows)})]


def _traces(rows):
    last, before = {}, {}
    for use in _uses(rows):
        at, departs, _, _, record, *dock = use
        if departs and tuple(dock) in last and not last[tuple(dock)][1]:
            arrived, _, _, _, previous, *_ = last[tuple(dock)]
            before[record] = previous, int((at - arrived).total_seconds())
        last[tuple(dock)] = use
    found = set()
    for record in {row[0] for row in rows}:
        first, leg = record, 1
        while first in before:
            first, leg = before[first][0], leg + 1
        found.add((record, first, leg, before.get(record, (None, None))[1]))
    return found


def test_bike_traces_match_a_plain_walk(spark):
    rows = _trips(n=400)
    got = docks.bike_traces(spark.createDataFrame(rows, COLUMNS)).select("record_id", "trace_id", "leg", "dwell_s").collect()
    assert len(got) == 400 and set(map(tuple, got)) == _traces(rows)
    assert max(row.leg for row in got) == 5


def test_bike_traces_of_trips_without_an_id_and_of_no_trips(spark):
    rows = [("r1", "201901", 1, 1, 1, 5, 7, 600, "2019-01-01T08:00:00Z"), (None, "201901", 2, 5, 7, 6, 7, 600, "2019-01-01T09:00:00Z"),
            ("r3", "201901", 3, 6, 7, 5, 7, 600, "2019-01-01T10:00:00Z"), ("r4", "201901", 4, 5, 7, None, None, None, "2019-01-01T11:00:00Z")]
    got = docks.bike_traces(spark.createDataFrame(rows, COLUMNS)).select("record_id", "trace_id", "leg", "dwell_s").collect()
    assert set(map(tuple, got)) == {("r1", "r1", 1, None), (None, None, 1, None), ("r3", "r3", 1, 3000), ("r4", "r3", 2, 3000)}
    assert docks.bike_traces(spark.createDataFrame([], COLUMNS)).count() == 0


def test_bike_traces_work_uses_out_once_and_keep_no_trip_longer_than_needed(spark, monkeypatch):
    plans, kept, write = [], [], docks.write_table

    def spy(df, *options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        kept.append(write(df, *options))
        return kept[-1]

    monkeypatch.setattr(docks, "write_table", spy)
    rows = _trips(n=400)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that plans show what is reused before they run
    try:
        legs = {row.record_id: row.leg for row in docks.bike_traces(spark.createDataFrame(rows, COLUMNS)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plans[0].count("Generate inline") == 2  # one for the time, one for the two uses of a trip
    # Trip n of a trace knows 1, 2, 4, ... trips before it, and is left alone once that is all.
    followers = [leg - 1 for leg in legs.values() if leg > 1]
    assert [table.count() for table in kept] == [len(followers), *[
        sum(before > reach for before in followers) for reach in (0, *(2 ** k for k in range(len(kept) - 2)))]]
