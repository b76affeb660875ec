"""Departures counted while made-up trips stream in."""

import pytest

from dockwise.streaming import departures

SCHEMA = "record_id string, file_month string, user_type int, idunplug_station int, unplug_hourTime string"


@pytest.mark.parametrize("start", [departures.start_hourly_departures, departures.start_running_origin_counts])
def test_small_files_share_a_batch_and_copies_count_once(spark, tmp_path, start):
    def arrive(numbers):
        rows = [(f"r{i}", "201901", 1, i % 2, "2019-01-01T09:30:00Z") for i in numbers]
        frame = spark.createDataFrame(rows, SCHEMA)
        frame.repartition(4).write.mode("append").parquet(f"{tmp_path}/source")
        start(spark, f"{tmp_path}/source", frame.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        counts = spark.read.parquet(f"{tmp_path}/out/counts")
        return counts.select("batch_id").distinct().count(), {
            r.idunplug_station: r.n for r in counts.groupBy("idunplug_station").agg({"n_trips": "max"}).toDF("idunplug_station", "n").collect()}

    assert arrive([*range(10), 0, 1]) == (1, {0: 5, 1: 5})
    assert arrive([*range(5, 13)]) == (2, {0: 7, 1: 6})
