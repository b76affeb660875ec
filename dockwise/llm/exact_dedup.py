"""Exact duplicates, found through a minimal perfect hash of the texts already known.

The distinct digests of an accepted corpus are dealt into shards, and each
shard gets a minimal perfect hash: every digest has a slot of its own and no
slot is empty.  A slot holds the whole digest and where the best copy is.
Digests of new documents are looked up in their shard; comparing the slot's
bytes tells a known text from a stranger, which the hash alone can't.  Known
texts join their slot's group, strangers form groups among themselves.

Texts are equal when they match after removing ASCII white space.  Of equal
texts the longest original stays, then the smallest id (a missing id comes
last).  Odd input: a null text is empty; of identical rows one stays; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.storage import write_table

#: Digests per shard of the index, on average.
SHARD_DIGESTS = 2048
#: Stands for a missing id, which comes after all others.
NO_ID = (1 << 63) - 1


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def digest_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_chars, n): the distinct rows and how often each occurs."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text_digest(F.col("text")).alias("digest"),
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
    ).groupBy("doc_id", "digest", "n_chars").agg(F.count("*").alias("n"))


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row per digest: the best copy's id and length, and the number of copies."""
    best = F.max_by(F.struct("doc_id", "n_chars"), F.struct("n_chars", -F.col("doc_id")))
    return rows.groupBy("digest").agg(best.alias("best"), F.sum("n").alias("n")).select(
        "digest", F.col("best.doc_id").alias("keep_id"), F.col("best.n_chars").alias("keep_chars"), "n")


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (words[:, level % 4] ^ (words[:, (level + 1) % 4] >> np.uint64(7))) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_hash(digests: list[bytes]) -> tuple[list[int], bytes, np.ndarray]:
    """Minimal perfect hash of distinct digests: level sizes, bits of all levels, and each digest's slot.

    On every level the remaining digests are thrown into as many places; those
    alone in their place set its bit and are done.  A digest's slot is the
    number of bits before its own.
    """
    words = _words(digests)
    left = np.arange(len(words))
    sizes, bits, found = [], [], np.zeros(len(words), np.int64)
    before = 0
    while len(left):
        size = len(left)
        place = _places(words[left], len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        done = alone[place]
        found[left[done]] = before + np.cumsum(alone)[place[done]] - 1
        before += int(alone.sum())
        sizes.append(size)
        bits.append(alone)
        left = left[~done]
    return sizes, np.packbits(np.concatenate(bits) if bits else np.zeros(0, bool)).tobytes(), found


def find_slots(digests: list[bytes], sizes: list[int], bits: bytes) -> np.ndarray:
    """The slot of each digest, -1 where the hash has none; strangers may get a slot, too."""
    words = _words(digests)
    flags = np.unpackbits(np.frombuffer(bits, np.uint8))[:sum(sizes)].astype(bool)
    rank = np.cumsum(flags) - 1
    slot = np.full(len(words), -1)
    start = 0
    for level, size in enumerate(sizes):
        left = np.flatnonzero(slot < 0)
        at = start + _places(words[left], level, size)
        hit = flags[at]
        slot[left[hit]] = rank[at[hit]]
        start += size
    return slot


INDEX = ("shard long, sizes array<long>, bits binary, digests binary, keep_id array<long>, keep_chars array<long>, "
         "n array<long>")
GROUPS = "digest binary, keep_id long, keep_chars long, n long"


def build_index(known: DataFrame) -> DataFrame:
    """The index: one row per shard, from rows (shard, digest, keep_id, keep_chars, n) with distinct digests."""

    def shard_index(key, table):
        digests = table.column("digest").to_pylist()
        sizes, bits, slots = build_hash(digests)
        ordered = table.take(pa.array(np.argsort(slots)))
        return pa.table({
            "shard": [key[0].as_py()], "sizes": [sizes], "bits": [bits],
            "digests": [b"".join(ordered.column("digest").to_pylist())],
            **{c: [ordered.column(c).to_pylist()] for c in ("keep_id", "keep_chars", "n")}}).cast(INDEX_SCHEMA)

    return known.groupBy("shard").applyInArrow(shard_index, INDEX)


INDEX_SCHEMA = pa.schema([
    ("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("digests", pa.binary()),
    ("keep_id", pa.list_(pa.int64())), ("keep_chars", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])


def look_up(arrivals: DataFrame, index: DataFrame) -> DataFrame:
    """All groups after the arrivals: known ones with what joined them, and those the index lacks."""

    def merge(new, slots):
        columns = {c: np.asarray(new.column(c).to_pylist(), np.int64) for c in ("keep_id", "keep_chars", "n")}
        digests = new.column("digest").to_pylist()
        out = {c: np.zeros(0, np.int64) for c in columns}
        held: list[bytes] = []
        stranger = np.ones(len(digests), bool)
        if slots.num_rows:
            row = slots.to_pylist()[0]
            held = [row["digests"][i:i + 32] for i in range(0, len(row["digests"]), 32)]
            out = {c: np.array(row[c], np.int64) for c in columns}
            slot = find_slots(digests, row["sizes"], row["bits"])
            stranger = np.array([s < 0 or held[s] != d for s, d in zip(slot.tolist(), digests)], bool)
            at = slot[~stranger]
            mine = {c: v[~stranger] for c, v in columns.items()}
            better = (mine["keep_chars"] > out["keep_chars"][at]) | (
                (mine["keep_chars"] == out["keep_chars"][at]) & (mine["keep_id"] < out["keep_id"][at]))
            for c in ("keep_id", "keep_chars"):
                out[c][at[better]] = mine[c][better]
            out["n"][at] += mine["n"]
        return pa.table({"digest": pa.array(held + [d for d, s in zip(digests, stranger) if s], pa.binary()),
                         **{c: np.concatenate([out[c], columns[c][stranger]]) for c in columns}})

    return arrivals.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(merge, GROUPS)


def exact_duplicates(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest, n_chars) for every row of ``history`` and ``arrivals``.

    Both come from :func:`digest_rows`.  Groups are joined back on the digest
    in narrow rows, where adaptive execution splits a group that holds much of
    the corpus.
    """
    rows = history.unionByName(arrivals)
    shards = 1 + history.count() // SHARD_DIGESTS

    def shard(groups):
        return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))

    groups = look_up(shard(digest_groups(arrivals)), build_index(shard(digest_groups(history))))
    found = rows.join(groups.withColumnRenamed("n", "group_size"), "digest")
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "n"))
    kept = (F.col("doc_id") == F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars")) & (F.col("copy") == 1)
    return found.withColumn("copy", copy).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"),
        "group_size", kept.alias("kept"), "digest", "n_chars")


def deduplicate(docs: DataFrame) -> DataFrame:
    """Exact duplicates within one table: a hashed half of its rows is the known corpus, the other half arrives."""
    rows = write_table(digest_rows(docs), "digests")
    first = F.xxhash64("doc_id", "n_chars") >= 0
    return exact_duplicates(rows.where(first), rows.where(~first))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without exact duplicates."""
    keep = deduplicate(docs).where("kept").select(
        F.struct("doc_id", "digest", "n_chars").alias("_kept"))
    keyed = docs.withColumn("_key", F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"),
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars")))
    return keyed.join(keep, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
