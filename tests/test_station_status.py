"""The current status of stations while made-up snapshots stream in."""

from dockwise.streaming import stations

ENTRY = "number: string, id: int, name: string, total_bases: int, dock_bikes: int, activate: int"


def test_small_files_share_a_batch(spark, tmp_path):
    rows = [(f"2019-01-01T0{i}:00:00.000000", [("1a", 1, "Sol", 20, i, 1)]) for i in range(6)]
    snapshots = spark.createDataFrame(rows, f"_id string, stations array<struct<{ENTRY}>>")
    snapshots.repartition(6).write.parquet(f"{tmp_path}/source")
    stations.start_latest_status(spark, f"{tmp_path}/source", snapshots.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert [r.dock_bikes for r in stations.latest_status_table(spark, f"{tmp_path}/out").collect()] == [5]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
