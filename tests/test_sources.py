"""JSON Lines files and zip archives on disk (invented rows, made up for the tests)."""

import datetime as dt
import json
import zipfile

import pytest

from dockwise.operators import stations
from dockwise.sources import files
from tests import golden

SNAPSHOT_LINES = [
    {"_id": "2019-01-01T00:50:10.000001", "stations": [
        {"number": "5", "id": 6, "name": "Old", "latitude": "40.42", "longitude": "-3.70", "total_bases": 24, "dock_bikes": 1},
        {"number": "57", "id": 61, "name": "Square", "latitude": "40.41", "longitude": "-3.69", "total_bases": 24, "dock_bikes": 0},
        {"number": "5", "id": 6, "name": "New", "latitude": "40.42", "longitude": "-3.70", "total_bases": 27, "dock_bikes": 2}]},
    {"_id": "2019-01-01T01:50:11.000002", "stations": [
        {"number": "1a", "id": 1, "name": "Late", "latitude": "40.40", "longitude": "-3.71", "total_bases": 18, "dock_bikes": 7}]},
    {"_id": "2019-01-01T02:50:12.000003", "stations": [
        {"number": "57", "id": 61, "name": "Square", "latitude": "40.41", "longitude": "-3.69", "total_bases": 24, "dock_bikes": 12}]},
    {"_id": "2019-01-01T03:50:13.000004", "stations": []},
]


def _trip_line(row):
    rid, _, _, ut, code, o, ob, d, db, secs, age, shown, zipc = row
    t = json.loads(shown) if shown.startswith("{") else shown
    return json.dumps({"_id": {"$oid": rid}, "user_type": ut, "user_day_code": code, "idunplug_station": o,
                       "idunplug_base": ob, "idplug_station": d, "idplug_base": db, "travel_time": secs,
                       "ageRange": age, "unplug_hourTime": t, "zip_code": zipc, "extra": [1, 2]})


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    rows = golden.movements_rows(copy_first=False)
    jan = [_trip_line(r) for r in rows if r[2] == "201901"]
    jun = [_trip_line(r) for r in rows if r[2] == "201906"]
    (folder / "201901_movements.json").write_text("\n".join(jan[:5] + ["", "   "] + jan[5:]) + "\n")
    (folder / "201906_Usage_City.json").write_text("\n".join(jun) + "\n")
    (folder / "201901_stations.json").write_text("\n".join(json.dumps(s) for s in SNAPSHOT_LINES) + "\n")
    (folder / "notes.txt").write_text("not data\n")
    bad = folder / "bad"
    bad.mkdir()
    (bad / "201902_movements.json").write_text(jan[0] + "\n" + jan[1][:40] + "\n")
    return folder


def test_scan_directory_routes_and_keeps_order(spark, export_dir):
    trips = files.scan_directory(spark, str(export_dir), "trips")
    assert trips.count() == 23
    jan = trips.where("file_month = '201901'").orderBy("line_no").select("record_id").collect()
    assert [r.record_id for r in jan][:3] == ["r000", "r001", "r002"]
    assert files.scan_directory(spark, str(export_dir), "trips", months=["201906"]).count() == 4
    snaps = files.scan_directory(spark, str(export_dir), "snapshots")
    assert snaps.count() == 4


def test_scan_periods_counts_repeats_and_fails_on_missing(spark, export_dir):
    assert files.scan_periods(spark, str(export_dir), years=[2019], months=[1, 1]).count() == 38
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        files.scan_periods(spark, str(export_dir), years=[2019], months=[1, 3]).count()


def test_empty_choices_give_empty_tables(spark, export_dir):
    folder = str(export_dir)
    columns = files.scan_trips(spark, f"{folder}/201901_movements.json").columns
    for empty in (files.scan_periods(spark, folder, years=[]), files.scan_periods(spark, folder, months=[]),
                  files.scan_trips(spark, []), files.scan_directory(spark, folder, "trips", months=[])):
        assert empty.columns == columns and empty.count() == 0
    assert files.scan_snapshots(spark, []).count() == 0


def test_scans_read_each_file_once_without_a_shuffle(spark, export_dir, capsys):
    files.scan_directory(spark, str(export_dir), "trips", strict=True).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan


def test_lines_are_numbered_across_splits(spark, tmp_path):
    # Plain numbers as lines, in files that fall into several splits.
    for name, n in (("a.txt", 5000), ("b.txt", 3), ("c.txt", 2000)):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_export_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 7003
    for name in ("a.txt", "b.txt", "c.txt"):
        held = sorted((r.line_no, int(r.line)) for r in rows if r.file_name == name)
        assert [line for _, line in held] == list(range(len(held))) and len({no for no, _ in held}) == len(held)


def test_strict_and_lenient_scans(spark, export_dir):
    path = str(export_dir / "bad" / "201902_movements.json")
    strict = files.scan_trips(spark, path, strict=True)
    with pytest.raises(Exception, match="201902_movements.json:1 malformed"):
        strict.collect()
    assert files.scan_trips(spark, path, strict=False).count() == 1


def test_strict_snapshot_scan(spark, tmp_path):
    path = tmp_path / "201901_stations.json"
    # Made-up snapshot lines: one good, one without a stations array.
    path.write_text(json.dumps(SNAPSHOT_LINES[1]) + "\n" + json.dumps({"_id": "2019-01-01T05:00:00.000001"}) + "\n")
    for strict in (files.scan_snapshots(spark, str(path)), files.scan_directory(spark, str(tmp_path), "snapshots", strict=True)):
        with pytest.raises(Exception, match="201901_stations.json:1 missing_field"):
            strict.collect()
    assert files.scan_directory(spark, str(tmp_path), "snapshots").count() == 1
    assert files.scan_snapshots(spark, str(path), strict=False).count() == 1


def test_station_history_keeps_snapshots_without_the_station(spark, export_dir):
    snaps = files.scan_snapshots(spark, str(export_dir / "201901_stations.json"))
    h57 = sorted((r._id[11:19], r.pos, r.dock_bikes) for r in stations.station_history(snaps, "57").collect())
    assert h57 == [("00:50:10", 1, 0), ("01:50:11", None, None), ("02:50:12", 1, 12), ("03:50:13", None, None)]
    h5 = sorted((r._id[11:19], r.pos, r.name) for r in stations.station_history(snaps, "5").collect())
    assert h5 == [("00:50:10", 1, "Old"), ("00:50:10", 2, "New"), ("01:50:11", None, None),
                  ("02:50:12", None, None), ("03:50:13", None, None)]
    assert stations.station_lookup(snaps, "1a").count() == 0
    assert stations.station_lookup(snaps, "5").first().total_bases == 27
