"""Labelled documents for training a classifier, and the split that keeps a third for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of ids that no classifier learns from; a missing id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[bytes], list[int]]:
    """At most ``most`` labelled texts, picked by a hash of their ids, and their labels.

    Only these rows reach the process that trains; ``most`` bounds its memory.
    Whole texts are taken.  Null labels are left out; a null text is empty.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("_id"), "_id").limit(most)
    rows = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label", F.xxhash64("_id").alias("order"))
    found = sorted((r.order, r.text.encode(), r.label) for r in rows.toLocalIterator())
    return [t for _, t, _ in found], [y for _, _, y in found]
