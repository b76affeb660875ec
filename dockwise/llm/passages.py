"""Removing passages that repeat anywhere in the corpus, by sorted suffixes.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts
anywhere else.  Sorting every suffix of the corpus in one place is neither
possible nor needed: equal strings hold equal pieces of ``PIECE`` bytes, and
the piece with the smallest hash is the same in both.  Neighbouring strings
mostly share that piece, so a document falls into stretches, each with one
piece as its key, and only stretches of equal key can hold equal strings.

* Keys seen once need no further look; that is most of the text.
* All different stretches of a shared key go to one shard.  There the suffixes
  are sorted in two stages: those smaller than their successors directly, the
  rest by one scan over the buckets.  Neighbours whose common prefix has
  ``LENGTH`` bytes are repeats.
* Of a stretch with copies, a second one comes along.  If the common prefix of
  the two is the whole stretch, that of any later pair of their suffixes is what
  remains of it, so their order needs no sorting.
* What is found for a stretch holds for all its copies.
* A key with very many different stretches would outgrow a shard.  Its strings
  are counted by their hashes instead, in any number of tasks.

Texts are compared as UTF-8 bytes and strings never cross documents.  Odd
input: a null text is empty; texts shorter than ``LENGTH`` stay as they are; a
repeated row repeats all its strings; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.batches import text_bytes, text_steps
from dockwise.storage import write_table

LENGTH, PIECE = 400, 200
#: Bytes hashed in one step.
STEP_BYTES = 2 << 20
#: Text per shard, on average.
SHARD_BYTES = 1 << 18
#: Different stretches of one key that a shard takes.
SHARD_STRETCHES = 2000

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)], dtype=np.uint64)
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbouring bytes."""
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)]
    hashes = (sums[size:] - sums[:-size]) * down[:len(sums) - size]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, from running minimums of blocks in both directions."""
    blocks = np.full((-(-len(values) // width) + 1) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def stretches(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int, piece: int):
    """(first, end, key): runs of string starts that share their smallest piece, for texts laid end to end."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes = piece_hashes(data, piece)
    key = sliding_minimum(hashes, length - piece + 1)
    # A run ends where a smaller piece comes in or the smallest one drops out.
    begins = np.r_[True, (key[1:] != key[:-1]) | (hashes[:len(key) - 1] == key[:-1])]
    whole = sizes >= length
    change = np.zeros(len(key) + 1, np.int64)
    np.add.at(change, starts[whole], 1)
    np.add.at(change, (starts + sizes - length + 1)[whole], -1)
    inside = np.cumsum(change[:-1]) > 0
    begins[starts[whole]] = True
    edges = np.flatnonzero(begins | ~inside)
    first = np.flatnonzero(begins & inside)
    return first, np.r_[edges, len(key)][np.searchsorted(edges, first, "right")], key[first]


def sorted_suffixes(text: bytes, depth: int) -> list[int]:
    """Start of every suffix in order of their first ``depth`` bytes, sorted in two stages."""
    n = len(text)
    if not n:
        return []
    data = np.frombuffer(text, np.uint8).astype(np.int16)
    step = np.r_[np.sign(np.diff(data)), -1]
    # Among equal neighbours, what comes after them decides.
    decided = np.flatnonzero(step)
    rises = step[decided[np.searchsorted(decided, np.arange(n))]] > 0
    direct = sorted(np.flatnonzero(rises).tolist(), key=lambda i: text[i:i + depth])
    # Within a first byte's bucket, suffixes larger than their successors come before the others.
    counts = np.bincount(data, minlength=256)
    heads = (np.cumsum(counts) - counts).tolist()
    tails = (np.cumsum(counts) - np.bincount(data[rises], minlength=256)).tolist()
    order = [-1] * n
    for i in direct:
        order[tails[text[i]]] = i
        tails[text[i]] += 1
    falls = (~rises).tolist()
    order[heads[text[n - 1]]] = n - 1
    heads[text[n - 1]] += 1
    for i in order:  # every entry is filled in before the scan gets there
        if i and falls[i - 1]:
            byte = text[i - 1]
            order[heads[byte]] = i - 1
            heads[byte] += 1
    return order


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the places where a string of ``length`` bytes starts that starts elsewhere, too."""
    joined = b"\xff".join(texts)  # a byte that UTF-8 never has
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    whole = np.zeros(len(joined) + 1, bool)
    for start, text in zip(starts.tolist(), texts):
        whole[start:start + max(0, len(text) - length + 1)] = True
    order = np.array(sorted_suffixes(joined, length), np.int64)
    order = order[whole[order]].tolist()
    found = np.zeros(len(joined) + 1, bool)
    for a, b in pairwise(order):
        if joined[a:a + length] == joined[b:b + length]:
            found[a] = found[b] = True
    return [np.flatnonzero(found[a:b]) for a, b in pairwise(starts.tolist())]


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring places as (first, last)."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.r_[0, cuts + 1]].tolist(), places[np.r_[cuts, len(places) - 1]].tolist()))


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows named by a 128-bit hash of id and text: with the text, and with compressed bytes for joins."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("d1"),
                       F.xxhash64(F.lit(1), text).alias("d2"), text.alias("text"))

    def compress(batches):
        for batch in text_steps(batches, "text"):
            texts = text_bytes(batch, "text")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(map(len, texts), pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts], pa.binary())],
                names=["doc_id", "d1", "d2", "n_bytes", "packed"])

    return rows, rows.mapInArrow(compress, "doc_id long, d1 long, d2 long, n_bytes long, packed binary")


def _unpack(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def _parts(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, offset, bytes) of the texts that can hold a string; a very long text comes in overlapping parts."""
    together = []
    for row, text in enumerate(texts):
        if len(text) <= 2 * STEP_BYTES:
            if len(text) >= length:
                together.append((row, 0, text))
            continue
        for at in range(0, len(text) - length + 1, STEP_BYTES):
            yield [(row, at, text[at:at + STEP_BYTES + length - 1])]
    if together:
        yield together


def _find_stretches(rows: DataFrame, length: int, piece: int) -> DataFrame:
    """(d1, d2, key, content, first, n): every stretch with a hash of its bytes, its first string start and their number."""

    def find(batches):
        for batch in text_steps(batches, "text", STEP_BYTES):
            for held in _parts(text_bytes(batch, "text"), length):
                joined = b"".join(part for _, _, part in held)
                sizes = np.array([len(part) for _, _, part in held])
                starts = np.cumsum(sizes) - sizes
                first, end, key = stretches(np.frombuffer(joined, np.uint8), starts, sizes, length, piece)
                content = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b + length - 1])
                                       for a, b in zip(first.tolist(), end.tolist())), np.uint64, len(first))
                part = np.searchsorted(starts, first, "right") - 1
                row = pa.array(np.array([row for row, _, _ in held])[part])
                offset = np.array([at for _, at, _ in held])[part]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("d1").take(row), batch.column("d2").take(row), pa.array(key.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(first - starts[part] + offset), pa.array(end - first)],
                    names=["d1", "d2", "key", "content", "first", "n"])

    return rows.select("d1", "d2", "text").mapInArrow(
        find, "d1 long, d2 long, key long, content long, first long, n long")


def _cut_out(packed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches, or the hashes of their strings where ``hot``.

    Columns: key, content, lead, shard, text for the former; key, content,
    lead, at, w1, w2 with one row per string for the latter.
    """
    lists = wanted.groupBy("d1", "d2").agg(F.collect_list(F.struct("first", "n", "key", "content", "lead", "shard", "hot")).alias("cuts"))
    kinds = {"key": pa.int64(), "content": pa.int64(), "lead": pa.bool_(), "shard": pa.int64(), "text": pa.binary(),
             "at": pa.int64(), "w1": pa.int64(), "w2": pa.int64()}

    def cut(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                text = _unpack(one["packed"], one["n_bytes"])
                out = []
                for c in one["cuts"]:
                    part = text[c["first"]:c["first"] + c["n"] + length - 1]
                    name = (c["key"], c["content"], c["lead"])
                    if not c["hot"]:
                        out.append((*name, c["shard"], part, None, None, None))
                        continue
                    for i in range(c["n"]):
                        digest = np.frombuffer(xxhash.xxh3_128_digest(part[i:i + length]), np.int64).tolist()
                        out.append((*name, None, None, i, *digest))
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), kinds.values())], names=list(kinds))

    return packed.dropDuplicates(["d1", "d2"]).join(lists, ["d1", "d2"]).select("n_bytes", "packed", "cuts").mapInArrow(
        cut, "key long, content long, lead boolean, shard long, text binary, at long, w1 long, w2 long")


def _repeats_in_shards(cuts: DataFrame, length: int) -> DataFrame:
    """(key, content, from, upto): bytes of a stretch that repeated strings cover, from the sorted suffixes of each shard."""

    def find(table):
        leads, copies, different = {}, {}, Counter()
        for key, content, lead, text in zip(*(table.column(c).to_pylist() for c in ("key", "content", "lead", "text"))):
            (leads if lead else copies)[key, content] = text
            different[key] += lead
        whole = {name for name, text in copies.items() if text == leads[name]}
        out = [(*name, 0, len(leads[name])) for name in whole]
        # Stretches that nothing but their own copies share a key with are settled.
        rest = [(name, text) for name, text in leads.items() if different[name[0]] > 1 or name not in whole]
        rest += [(None, text) for name, text in copies.items() if name not in whole]
        for (name, _), places in zip(rest, repeated_starts([text for _, text in rest], length)):
            if name and name not in whole:
                out += [(*name, a, b + length) for a, b in _runs(places)]
        columns = list(zip(*out)) or [()] * 4
        return pa.table({name: pa.array(v, pa.int64()) for name, v in zip(("key", "content", "from", "upto"), columns)})

    return cuts.groupBy("shard").applyInArrow(find, "key long, content long, from long, upto long")


def repeated_spans(rows: DataFrame, packed: DataFrame, length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """(d1, d2, start, end): byte ranges of each document that repeated strings cover; ranges may overlap."""
    every = write_table(_find_stretches(rows, length, piece), "stretches")
    # Written out, so that adaptive execution can split the join at a key that very many stretches have.
    keys = write_table(every.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1").drop("uses"), "shared-keys")
    shared = write_table(every.join(keys, "key"), "shared")
    place = F.struct("d1", "d2", "first", "n")
    contents = write_table(shared.groupBy("key", "content").agg(
        F.count("*").alias("uses"), F.min(place).alias("one"), F.max(place).alias("other")), "contents")
    size = contents.agg(F.coalesce(F.sum((F.col("one.n") + length) * F.least("uses", F.lit(2))), F.lit(0))).first()[0]
    hot = contents.groupBy("key").agg((F.count("*") > SHARD_STRETCHES).alias("hot"))
    copies = F.array_compact(F.array(F.struct(F.lit(True).alias("lead"), F.col("one").alias("place")), F.when(
        F.col("uses") > 1, F.struct(F.lit(False).alias("lead"), F.col("other").alias("place")))))
    wanted = contents.join(hot, "key").select(
        "key", "content", "hot", F.pmod(F.xxhash64("key"), F.lit(1 + size // SHARD_BYTES)).alias("shard"), F.inline(copies)).select(
        "key", "content", "hot", "shard", "lead", "place.*")
    cuts = write_table(_cut_out(packed, wanted, length), "cuts")
    counted = cuts.where("shard is null")
    again = counted.groupBy("w1", "w2").agg(F.count("*").alias("uses")).where("uses > 1")
    single = counted.where("lead").join(again, ["w1", "w2"]).select(
        "key", "content", F.col("at").alias("from"), (F.col("at") + length).alias("upto"))
    found = write_table(_repeats_in_shards(cuts.where("shard is not null"), length).unionByName(single), "stretch-repeats")
    return shared.join(found, ["key", "content"]).select(
        "d1", "d2", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("upto")).alias("end"))


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept) for every row.

    ``spans`` lists the removed runs as (start, end) in bytes, and ``kept`` is
    what stays, as bytes: a run may begin or end inside a character.
    """
    rows, packed = _keyed(docs)
    spans = repeated_spans(rows, packed, length, piece).groupBy("d1", "d2").agg(
        F.collect_set(F.struct("start", "end")).alias("found"))

    def remove(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                removed, kept, sizes = [], [], part.column("n_bytes").to_pylist()
                for data, size, found in zip(part.column("packed").to_pylist(), sizes, part.column("found").to_pylist()):
                    text, runs = _unpack(data, size), []
                    for start, end in sorted((f["start"], f["end"]) for f in found or ()):
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(end, runs[-1][1])
                        else:
                            runs.append([start, end])
                    edges = [0, *(x for run in runs for x in run), size]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "end": b} for a, b in runs])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"),
                     pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return packed.join(spans, ["d1", "d2"], "left").select("doc_id", "n_bytes", "packed", "found").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary")
