"""Near duplicates by SimHash fingerprints within a few differing bits.

Comparing all fingerprints is out of reach, so the 64 bits are cut into one
segment more than bits may differ.  If two fingerprints are within the
distance, then going around the segments from some start, the differences
summed so far never exceed that stretch's share of the distance.  The first
segment is then equal and the first two differ in one bit at most.  These two
segments make the join key, with single-bit variants on one side; the whole
chain is checked before the full distance.

Copies share a fingerprint, so links run between distinct fingerprints, and
connected components over them give the groups.  Odd input: a null or blank
text has fingerprint zero and is linked like any other; repeated rows keep a
row each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.batches import text_bytes, text_steps
from dockwise.operators.components import connected_components
from dockwise.storage import write_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included, as an unsigned integer.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, **hashes: Column) -> DataFrame:
    """(doc_id, ``hashes``, fingerprint) with the fingerprint's 64 bits as a signed long, like any further hashes."""
    names = ["doc_id", *hashes]

    def compute(batches):
        for batch in text_steps(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(found.view(np.int64))],
                                             names=[*names, "fingerprint"])

    return docs.select(
        F.col("doc_id").cast("long"), *(h.alias(n) for n, h in hashes.items()), F.col("text").cast("string"),
    ).mapInArrow(compute, ", ".join(f"{n} long" for n in [*names, "fingerprint"]))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(value: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))


def within_chain(difference: Column, start: int, max_bits: int) -> Column:
    """Whether the differences summed from segment ``start`` on stay within each stretch's share."""
    segments = _segments(max_bits)
    m = len(segments)
    around = [segments[(start + i) % m] for i in range(m)]
    summed, checks = F.lit(0), F.lit(True)
    for i, (first, width) in enumerate(around, 1):
        summed = summed + F.bit_count(_segment(difference, first, width))
        checks = checks & (summed * m <= i * max_bits)
    return checks


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for each pair of distinct fingerprints that differ in at most ``max_bits`` bits; pairs may repeat."""
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must be from 1 to 15")
    segments = _segments(max_bits)
    value = F.col("fingerprint")
    own, variants = [], []
    for start in range(len(segments)):
        (first, width), (second, flips) = segments[start], segments[(start + 1) % len(segments)]
        head = _segment(value, first, width)
        tail = _segment(value, second, flips)
        key = F.xxhash64(F.lit(start), head, tail)
        own.append(F.struct(F.lit(start).alias("start"), key.alias("key"), F.lit(False).alias("changed")))
        # Of two segments that differ in one bit, one has an odd number of ones: only that one sends variants.
        odd = F.bit_count(tail) % 2 == 1
        variants += [F.when(odd, F.struct(
            F.lit(start).alias("start"), F.xxhash64(F.lit(start), head, tail.bitwiseXOR(F.lit(1 << bit))).alias("key"),
            F.lit(True).alias("changed"))) for bit in range(flips)]
    held = distinct.select(value.alias("a"), F.inline(F.array(*own))).drop("changed")
    sent = distinct.select(value.alias("b"), F.explode(F.array(*own, *variants)).alias("k")).where(
        F.col("k").isNotNull()).select("b", "k.*")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for start in range(len(segments)):
        chain = chain | ((F.col("start") == start) & within_chain(difference, start, max_bits))
    return held.join(sent, ["start", "key"]).where(
        (F.col("changed") | (F.col("a") < F.col("b"))) & chain & (F.bit_count(difference) <= max_bits)).select("a", "b")


def linked_prints(prints: DataFrame, row: Column, max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """(fingerprint, first) with the smallest ``row`` of each fingerprint, and (fingerprint, component) of the linked ones."""
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-prints")
    found = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    return distinct, write_table(found.withColumnRenamed("node", "fingerprint"), "print-components")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked directly or through others share the smallest id."""
    prints = write_table(fingerprints(docs, shingle_words), "fingerprints")
    distinct, linked = linked_prints(prints, F.col("doc_id"), max_bits)
    smallest = distinct.join(linked, "fingerprint").groupBy("component").agg(F.min("first").alias("group_id"))
    # Written out, so that adaptive execution can split the join at a fingerprint that very many copies share.
    groups = write_table(distinct.join(linked.join(smallest, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first").alias("component_id")), "print-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def representatives(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id, a missing id coming last.

    Ids may be missing or repeated, so a document is named by its id and a
    128-bit hash of its text, and a group by its smallest fingerprint.
    """
    text = F.col("text").cast("string")
    hashes = {"_hash_a": F.xxhash64(text), "_hash_b": F.xxhash64(F.lit(1), text)}
    doc_id = F.col("doc_id").cast("long")
    name = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), *hashes)
    distinct, linked = linked_prints(fingerprints(docs, shingle_words, **hashes), name, max_bits)
    first = distinct.join(linked, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint")).agg(
        F.min("first").alias("_first"))
    named = docs.withColumns(hashes).withColumn("_name", name)
    return named.join(first, F.col("_name") == F.col("_first"), "left_semi").dropDuplicates(["_name"]).select(*docs.columns)
