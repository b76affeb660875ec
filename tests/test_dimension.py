"""The appendable station dimension equals the versions computed over all snapshots at once."""

from pyspark.sql import functions as F

from dockwise import tables
from dockwise.operators import dimension, stations


def test_appends_match_one_pass(spark, odd, tmp_path):
    snaps = tables.snapshots(spark, odd)
    seqs = sorted(r[0] for r in snaps.select("snapshot_seq").distinct().collect())
    cut1, cut2 = seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]
    folder = str(tmp_path / "dimension")
    dimension.write_station_versions(snaps.where(F.col("snapshot_seq") < cut1), folder)
    dimension.append_station_snapshots(spark, folder, snaps.where(F.col("snapshot_seq").between(cut1, cut2 - 1)))
    closed_before = spark.read.parquet(f"{folder}/closed").count()
    dimension.append_station_snapshots(spark, folder, snaps.where(F.col("snapshot_seq") >= cut2))
    # Appending never rewrites closed versions, it only adds to them.
    assert spark.read.parquet(f"{folder}/closed").count() >= closed_before
    # A run that stopped before its open versions were written leaves closed ones that nobody reads.
    spark.read.parquet(f"{folder}/closed").where("generation = 1").drop("generation").write.parquet(
        f"{folder}/closed/generation=3")
    got = dimension.read_station_versions(spark, folder)
    want = stations.attribute_versions(snaps)
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_starting_again_replaces_the_table(spark, odd, tmp_path):
    folder = str(tmp_path / "dimension")
    snaps = tables.snapshots(spark, odd)
    for _ in range(2):
        dimension.write_station_versions(snaps, folder)
        assert dimension.read_station_versions(spark, folder).count() == stations.attribute_versions(snaps).count()


def test_appends_in_any_order(spark, odd, tmp_path):
    snaps = tables.snapshots(spark, odd)
    seqs = sorted(r[0] for r in snaps.select("snapshot_seq").distinct().collect())
    cuts = [seqs[0], seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3], seqs[-1] + 1]
    folder = str(tmp_path / "dimension")
    for third in (2, 0, 1, 0):  # the first third comes twice
        dimension.append_station_snapshots(spark, folder, snaps.where(F.col("snapshot_seq").between(cuts[third], cuts[third + 1] - 1)))
    want = stations.attribute_versions(snaps)
    got = dimension.read_station_versions(spark, folder).select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
