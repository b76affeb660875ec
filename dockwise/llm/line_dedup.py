"""Removing lines that repeat elsewhere, three consecutive lines at a time.

Single lines repeat for good reasons; three in a row rarely do.  Every window
of three consecutive lines is hashed, windows overlap, and of equal windows
anywhere in the corpus the first one (by document id, then position) stays.
The lines that the later ones cover are removed, each once, however many
windows cover it.  All steps are DataFrame operations.

Odd input: a null text has no lines; texts of fewer than three lines stay as
they are; rows equal in id and text count as one document and get the same
result; a missing id comes last; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.storage import write_table

WINDOW_LINES = 3


def line_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(doc, position, window): a 128-bit hash of each run of ``lines`` lines; ``doc`` orders and names the document."""
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select(
        F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(text).alias("text_hash")).alias("doc"),
        F.transform(F.split(text, "\n"), lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"))).alias("h"))
    runs = F.transform(F.sequence(F.lit(1), F.size("h") - (lines - 1)), lambda i: F.struct(
        i.alias("position"), F.struct(F.xxhash64(F.slice("h", i, lines)).alias("a"),
                                      F.xxhash64(F.lit(1), F.slice("h", i, lines)).alias("b")).alias("window")))
    return hashed.where(F.size("h") >= lines).select("doc", F.inline(runs)).distinct()


def repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(doc, starts): where, from 1 and in order, later windows start in each document."""
    windows = write_table(line_windows(docs, lines), "line-windows")
    place = F.struct("doc", "position")
    # Written out, so that adaptive execution can split the join at a window that very many documents have.
    first = write_table(windows.groupBy("window").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-windows")
    later = windows.join(first, "window").where(place != F.col("first"))
    return later.groupBy("doc").agg(F.array_sort(F.collect_set("position")).alias("starts"))


def without_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, n_lines, n_removed, text) for every row: the text that stays.

    Windows that overlap or touch are merged into one removed run each; what
    stays are the lines between the runs, cut out as whole slices.
    """
    far = F.lit(1 << 30)
    removed = repeated_lines(docs, lines).select(
        F.col("doc.doc_id").alias("_id"), F.col("doc.text_hash").alias("_hash"),
        F.filter("starts", lambda p, i: p > F.coalesce(F.get("starts", i - 1), -far) + lines).alias("begins"),
        F.transform(F.filter("starts", lambda p, i: p + lines < F.coalesce(F.get("starts", i + 1), far)), lambda p: p + lines).alias("ends"))
    # The lines are an input of the join, so that they are split once and not per slice.
    keyed = docs.select("doc_id", F.split("text", "\n").alias("lines"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    joined = keyed.join(removed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    starts = F.concat(F.array(F.lit(1)), "ends")
    stays = F.flatten(F.transform(starts, lambda a, i: F.slice("lines", a, F.coalesce(F.get("begins", i), n_lines + 1) - a)))
    gone = F.aggregate(F.arrays_zip("begins", "ends"), F.lit(0), lambda n, run: n + run["ends"] - run["begins"])
    return joined.select(
        "doc_id", F.when(F.col("lines").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.coalesce(gone, F.lit(0)).cast("long").alias("n_removed"),
        F.array_join(F.when(F.col("begins").isNull(), F.col("lines")).otherwise(stays), "\n").alias("text"))
