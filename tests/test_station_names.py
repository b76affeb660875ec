"""Station names of trips, as published last before each trip."""

from dockwise import tables
from dockwise.plans.stations import trips_with_station_names

SNAPSHOT = "_id string, stations array<struct<number: string, id: int, name: string>>"
TRIP = "record_id string, idunplug_station int, idplug_station int, unplug_hourTime string"

# Made-up snapshots every 20 minutes over two days. Station 1 is renamed and named back within a day; station 2 loses its
# name for a while; station 3 is listed twice, then missing; an entry without an id and an empty list count for nothing.
SNAPSHOTS = []
for _i in range(144):
    _at = f"2019-01-{1 + _i // 72:02}T{_i // 3 % 24:02}:{_i % 3 * 20 + 5:02}:00.000000"
    _stations = [("1", 1, "Sol" if not 30 <= _i < 36 else "SOL"), ("2", 2, None if 40 <= _i < 50 else "Prado"), ("9", None, "Nowhere")]
    SNAPSHOTS.append((_at, _stations + ([("3", 3, "Old"), ("3a", 3, "Retiro")] if _i < 60 else [])))
SNAPSHOTS += [SNAPSHOTS[31], ("2019-01-03T00:00:00.000000", []), ("2019-01-03T00:10:00.000000", None)]

TRIPS = [(f"r{h:02}-{a}-{b}", a, b, f"2019-01-{1 + h // 24:02}T{h % 24:02}:00:00+01:00") for h in range(0, 48) for a, b in ((1, 2), (3, 1))]
TRIPS += [("late", 2, 3, "2019-01-05T10:00:00+01:00"), ("open", 1, None, "2019-01-01T09:00:00+01:00"), ("untimed", 1, 2, "soon"),
          ("unknown", None, 77, "2019-01-01T09:00:00+01:00"), (None, 1, 1, "2019-01-01T09:00:00+01:00"), TRIPS[5]]


def _published(station, text):
    if station is None or text == "soon":
        return None, None
    known = [entry for at, listed in sorted(SNAPSHOTS, key=lambda s: s[0]) if at <= text[:19] for entry in listed or () if entry[1] == station]
    return (known[-1][0], known[-1][2]) if known else (None, None)


def _names(spark, tmp_path):
    spark.createDataFrame(SNAPSHOTS, SNAPSHOT).write.parquet(tables.table_path(str(tmp_path), tables.SNAPSHOTS))
    spark.createDataFrame(TRIPS, TRIP).write.parquet(tables.table_path(str(tmp_path), tables.MOVEMENTS))
    return trips_with_station_names(spark, str(tmp_path)).collect()


def test_names_are_those_published_last_before_the_trip(spark, tmp_path):
    got = _names(spark, tmp_path)
    assert len(got) == len(set(TRIPS))
    assert set(map(tuple, got)) == {(record, *_published(a, text), *_published(b, text)) for record, a, b, text in TRIPS}
