"""JSON Lines export files on disk as (file_name, line_no, line) rows.

``line_no`` is the byte where the line's input split begins plus the line's
position in the split, so it increases with the position in the file; for
files read as one split it is the plain line number.  Splits are read line by
line in file order, and a counter on the executors numbers the lines as they
come by: building a scan starts no job, and each file is read once, without a
shuffle.  That holds for strict scans, too, which fail while they are read.
"""

from __future__ import annotations

from typing import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.functions.exports import file_kind, file_month
from dockwise.sources import exports

LINES = "file_name string, line_no bigint, line string"


def _numbered(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from (file_name, block, line) in reading order."""

    def number(batches):
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column("file_name").dictionary_encode()
            block = batch.column("block").to_numpy()
            begins = np.flatnonzero(np.r_[True, (np.diff(names.indices.to_numpy()) != 0) | (np.diff(block) != 0)])
            place = np.arange(batch.num_rows) - np.repeat(begins, np.diff(np.r_[begins, batch.num_rows]))
            first_run = begins[1] if len(begins) > 1 else batch.num_rows
            if last == (names[0].as_py(), block[0]):
                place[:first_run] += seen
            last, seen = (names[-1].as_py(), block[-1]), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([batch.column("file_name"), pa.array(block + place), batch.column("line")],
                                             names=["file_name", "line_no", "line"])

    return lines.mapInArrow(number, LINES)


def read_export_files(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """Read text files into export-line rows; a missing named path fails the read, no paths give no rows."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], LINES)
    reader = spark.read.format("text").option("recursiveFileLookup", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _numbered(reader.load(paths).select(F.col("_metadata.file_name").alias("file_name"), F.col(
        "_metadata.file_block_start").alias("block"), F.col("value").alias("line")))


def scan_trips(spark: SparkSession, paths: str | Sequence[str], strict: bool = True) -> DataFrame:
    """Trip records from JSON Lines files; reading a bad line fails if ``strict``, otherwise it is dropped."""
    return exports.trip_records(read_export_files(spark, paths), routed=False, strict=strict)


def scan_snapshots(spark: SparkSession, paths: str | Sequence[str], strict: bool = True) -> DataFrame:
    """Snapshot records from JSON Lines files (every given file is read as snapshots).

    A bad line is a non-blank one that is not an object with a string ``_id``
    and a ``stations`` array; reading it fails if ``strict``, otherwise it is
    dropped.
    """
    return exports.snapshot_records(read_export_files(spark, paths), routed=False, strict=strict)


def scan_directory(spark: SparkSession, folder: str, kind: str, months: Iterable[str] | None = None,
                   strict: bool = False) -> DataFrame:
    """Load the ``.json`` files of one folder (not recursing), route them by name and tag their month.

    ``strict`` fails on a bad line of the chosen kind and months.
    """
    lines = read_export_files(spark, folder, glob="*.json")
    picked = lines.where(file_kind(F.col("file_name")) == F.lit(kind))
    if months is not None:
        picked = picked.where(file_month(F.col("file_name")).isin(sorted(set(months))))
    records = {"trips": exports.trip_records, "snapshots": exports.snapshot_records}[kind]
    return records(picked, strict=strict)


def scan_periods(spark: SparkSession, folder: str, years: Sequence[int] = (2017,),
                 months: Sequence[int] = (4,)) -> DataFrame:
    """Trip records of ``{year}{month:02}_movements.json`` for every (year, month) pair.

    A pair that is named twice counts twice; without years or months the
    result is empty.
    """
    names = [f"{y}{m:02d}_movements.json" for y in years for m in months]
    lines = read_export_files(spark, [f"{folder.rstrip('/')}/{name}" for name in sorted(set(names))])
    return exports.trip_records(exports.named_files(lines, names), routed=False)
