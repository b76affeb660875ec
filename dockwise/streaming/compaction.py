"""Merging the small files that continuous ingest leaves, month by month.

The ingest writes one partition per month and batch.  Compaction writes a
month's rows again as few larger files, in a partition of its own with a
negative batch number, and then adds one row to a manifest: this month is
partition ``-n`` plus all batches after ``upto``.  Readers go by the manifest, so
the single file that holds the new rows of the manifest switches every month at
once.  After a stop before that, readers still see the old files, and the next
run writes the unfinished partition again.

Only batches that the ingest has completed are merged.  A batch that a
restarted stream repeats is either still in its own partition, which the repeat
overwrites, or already merged, in which case its partition stays unread.

Replaced files are not deleted, as somebody may still be reading them;
:func:`replaced_files` lists them.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.streaming.batches import write_batch

TABLES = ("trips", "snapshots")
MANIFEST = "table_name string, file_month string, merged bigint, upto bigint"


def _manifest(spark: SparkSession, out: str, table: str) -> dict[str, tuple[int, int]]:
    """Per compacted month: its current merged partition and the last batch in it; one entry a month."""
    try:
        entries = spark.read.schema(MANIFEST).parquet(f"{out}/_merged")
    except AnalysisException:  # nothing was merged yet
        return {}
    latest = entries.where(F.col("table_name") == table).groupBy("file_month").agg(
        F.min_by(F.struct("merged", "upto"), "merged").alias("e"))
    return {r.file_month: tuple(r.e) for r in latest.collect()}


def _current(manifest: dict[str, tuple[int, int]]) -> Column:
    """Whether a partition (file_month, batch_id) holds current rows; decided before any file is opened."""
    batch = F.col("batch_id")
    if not manifest:
        return batch >= 0
    merged, upto = (F.create_map(*[F.lit(x) for month, entry in manifest.items() for x in (month, entry[i])])[F.col("file_month")]
                    for i in (0, 1))
    return (batch == F.coalesce(merged, F.lit(0))) | (batch > F.coalesce(upto, F.lit(-1)))


def _stored(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out}/{table}").withColumn("file_month", F.col("file_month").cast("string"))
    except AnalysisException:  # the stream has written nothing for it
        return None


def read_streamed(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    """The current rows of ``trips`` or ``snapshots`` below ``out``; None before the first were written."""
    rows = _stored(spark, out, table)
    return None if rows is None else rows.where(_current(_manifest(spark, out, table))).drop("batch_id")


def _files(rows: DataFrame) -> DataFrame:
    """(file_month, path, size, n_rows) of the data files behind rows that were read from a table."""
    return rows.groupBy("file_month", F.col("_metadata.file_path").alias("path")).agg(
        F.any_value("_metadata.file_size").alias("size"), F.count("*").alias("n_rows"))


def replaced_files(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    """(file_month, path, size, n_rows) of the files that no reader needs any more."""
    rows = _stored(spark, out, table)
    return None if rows is None else _files(rows.where(~_current(_manifest(spark, out, table))))


def _months(files: DataFrame) -> DataFrame:
    """(file_month, n_rows, n_files, size, two): ``two`` is the size of the two smallest files together."""
    smallest = Window.partitionBy("file_month").orderBy("size", "path")
    return files.withColumn("place", F.row_number().over(smallest)).groupBy("file_month").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"), F.sum("size").alias("size"),
        F.when(F.count("*") > 1, F.sum(F.when(F.col("place") <= 2, F.col("size")))).alias("two"))


def _merge(spark: SparkSession, out: str, table: str, targets: dict[str, int], upto: int) -> None:
    """Write the current rows of each month again as so many files, then switch all these months over."""
    manifest = _manifest(spark, out, table)
    rows = _stored(spark, out, table).where(_current(manifest) & F.col("file_month").isin(list(targets)) & (F.col("batch_id") <= upto))
    first, numbers = 0, []
    for month, n in sorted(targets.items()):
        numbers.append((month, (first, n)))
        first += n
    places = F.create_map(*[x for month, (start, n) in numbers for x in (F.lit(month), F.struct(F.lit(start).alias("start"), F.lit(n).alias("n")))])
    place = places[F.col("file_month")]
    own = place["start"] + F.pmod(F.xxhash64("file_name", "line_no"), place["n"])
    merged = {month: manifest.get(month, (0, 0))[0] - 1 for month in targets}
    spread = rows.drop("batch_id").repartitionById(first, own.cast("int"))
    for number in sorted(set(merged.values())):
        write_batch(spread.where(F.col("file_month").isin([m for m, x in merged.items() if x == number])), f"{out}/{table}", number, ["file_month"])
    spark.createDataFrame([(table, month, merged[month], upto) for month in sorted(targets)], MANIFEST).coalesce(1).write.mode(
        "append").parquet(f"{out}/_merged")


def _compact(spark: SparkSession, out: str, table: str, least: int, upto: int) -> DataFrame | None:
    rows = _stored(spark, out, table)
    if rows is None:
        return None

    def months() -> list:
        manifest = _manifest(spark, out, table)
        return _months(_files(_stored(spark, out, table).where(_current(manifest) & (F.col("batch_id") <= upto)))).collect()

    before = found = months()
    # Merged files can turn out smaller than the sum of their parts, in which case a month is merged once more.
    while small := {m.file_month: max(1, min(m.n_files - 1, m.size // least)) for m in found if m.two is not None and m.two < least}:
        _merge(spark, out, table, small, upto)
        found = months()
    after = {m.file_month: m.n_files for m in found}
    return spark.createDataFrame([(table, m.file_month, m.n_rows, m.n_files, after[m.file_month]) for m in before],
                                 "table_name string, file_month string, n_rows bigint, n_files_before bigint, n_files_after bigint")


def compact(spark: SparkSession, out: str, min_mb: float = 64, tables: Iterable[str] = TABLES) -> DataFrame:
    """Merge the files below ``out`` so that no two of a table and month are together smaller than ``min_mb``.

    Returns one row per table and month with its rows and its files before and
    after.  The stream may go on meanwhile; what it adds is left for next time.
    """
    schema = "table_name string, file_month string, n_rows bigint, n_files_before bigint, n_files_after bigint"
    report = spark.createDataFrame([], schema)
    try:
        upto = spark.read.parquet(f"{out}/_lines").agg(F.max("batch_id")).first()[0]
    except AnalysisException:  # no batch was completed yet
        return report
    for table in tables:
        part = _compact(spark, out, table, int(min_mb * (1 << 20)), upto)
        report = report if part is None else report.unionByName(part)
    return report
