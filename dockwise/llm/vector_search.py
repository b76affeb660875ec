"""Exact nearest vectors by inner product, with a KD-tree per shard.

Vectors are dealt into regions of space, which median splits of a bounded
sample define; a large region consists of several shards.  A shard's tree
splits at the median of the widest dimension and keeps the tight box around
each node.  A box bounds the inner product of a query with anything inside, so
a search opens the most promising node first and stops once no box can reach
the kth score.

A query's kth score among the sample is a first bound.  The query goes only to
regions whose box can reach it, and there it closes most of the tree from the
start.  Each vector moves once and each tree is built once; queries stream past
the trees.  Of equal vectors, only those with the smallest ids can be among the
best, so only these are kept.

Odd input: vectors that are null or hold null or non-finite components take no
part; of rows with the same id the smallest vector counts; a shorter vector is
as good as one with zeros at its end; ties go to the smaller id; an empty
table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.storage import write_table

#: Vectors per shard, on average.
SHARD_VECTORS = 8192
#: Vectors that define the regions and the first bounds, at most, and regions, at most.
SAMPLE_VECTORS, REGIONS = 8192, 1024
LEAF = 128
#: No score yet.
NONE = -(1 << 62)


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x); unusable vectors are left out."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return vectors.where(usable & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long")).agg(
        F.min(whole).alias("vector"))


class Tree:
    """A KD-tree over the rows of a matrix, nodes numbered as in a heap."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF))))
        order = np.argsort(ids, kind="stable")
        self.parts = {1: order}
        low, high = np.zeros((2 << self.depth, vectors.shape[1])), np.zeros((2 << self.depth, vectors.shape[1]))
        for node in range(1, 2 << self.depth):
            rows = self.parts[node]
            low[node], high[node] = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
            if node < 1 << self.depth:
                widest = int((high[node] - low[node]).argmax())
                half = len(rows) // 2
                split = np.argpartition(vectors[rows, widest], half)
                self.parts[2 * node], self.parts[2 * node + 1] = rows[split[:half]], rows[split[half:]]
                del self.parts[node]
        self.ids, self.vectors, self.low, self.high = ids, vectors, low, high

    def search(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
        """For each query, its up to ``k`` best (score, id) that reach its floor, best first."""
        # The highest product with a box takes the upper edge where the query is positive, else the lower one.
        limits = _limits(queries, self.low, self.high)
        leaves = 1 << self.depth
        for query, own, floor, limit in zip(queries, query_ids.tolist(), floors.tolist(), limits.tolist()):
            best: list[tuple[int, int]] = []
            waiting = [(-limit[1], 1)]
            while waiting and -waiting[0][0] >= floor:
                _, node = heapq.heappop(waiting)
                if node < leaves:
                    for child in (2 * node, 2 * node + 1):
                        if limit[child] >= floor:
                            heapq.heappush(waiting, (-limit[child], child))
                    continue
                rows = self.parts[node]
                scores = self.vectors[rows] @ query
                reach = np.flatnonzero((scores >= floor) & (self.ids[rows] != own))
                for score, i in zip(scores[reach].tolist(), self.ids[rows[reach]].tolist()):
                    if len(best) < k:
                        heapq.heappush(best, (int(score), -i))
                    elif (int(score), -i) > best[0]:
                        heapq.heapreplace(best, (int(score), -i))
                if len(best) == k:
                    floor = max(floor, best[0][0])
            yield sorted(((s, -i) for s, i in best), key=lambda x: (-x[0], x[1]))


class Regions:
    """Median splits of a sample as a tree of half-spaces, numbered as in a heap; ``depth`` levels lead to the regions."""

    def __init__(self, sample: np.ndarray, wanted: int):
        self.depth = max(0, min(wanted, REGIONS, len(sample)) - 1).bit_length()
        self.dimension, self.cut = np.zeros(1 << self.depth, np.int64), np.zeros(1 << self.depth)
        parts = {1: sample}
        for node in range(1, 1 << self.depth):
            rows = parts.pop(node)
            if len(rows):
                self.dimension[node] = (rows.max(axis=0) - rows.min(axis=0)).argmax()
                self.cut[node] = np.median(rows[:, self.dimension[node]])
            right = rows[:, self.dimension[node]] > self.cut[node]
            parts[2 * node], parts[2 * node + 1] = rows[~right], rows[right]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The region of each vector."""
        node, rows = np.ones(len(vectors), np.int64), np.arange(len(vectors))
        for _ in range(self.depth):
            node = 2 * node + (vectors[rows, self.dimension[node]] > self.cut[node])
        return node - (1 << self.depth)


def _matrix(lists: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """Integer vectors as rows, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), width), kind)
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _limits(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest product that each query can have with anything in each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def _boxes(placed: DataFrame, regions: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The tight box of each region; one of an empty region holds nothing."""

    def measure(batches):
        low, high = {}, {}
        for batch in batches:
            vectors, region = _matrix(batch.column("vector"), width), batch.column("region").to_numpy()
            for r in np.unique(region).tolist():
                held = vectors[region == r]
                low[r] = np.minimum(low.get(r, held[0]), held.min(axis=0))
                high[r] = np.maximum(high.get(r, held[0]), held.max(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(low), pa.int32()), pa.array(list(low.values()), pa.list_(pa.int64())),
             pa.array(list(high.values()), pa.list_(pa.int64()))], names=["region", "low", "high"])

    def combined(name: str, best) -> list:
        return [best(F.col(name)[i]).alias(f"{name}{i}") for i in range(width)]

    parts = placed.select("vector", "region").mapInArrow(measure, "region int, low array<long>, high array<long>")
    low, high = np.zeros((regions, width)), np.zeros((regions, width))
    for row in parts.groupBy("region").agg(F.array(*combined("low", F.min)).alias("low"), F.array(*combined("high", F.max)).alias("high")).collect():
        low[row.region], high[row.region] = row.low, row.high
    return low, high


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all other vectors.

    Both tables have (vec_id, vector) with integer components, as made by
    :func:`integer_vectors`; scores must fit in 64 bits.
    """
    n, width, largest = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)),
        F.coalesce(F.max(F.array_max(F.transform("vector", F.abs))), F.lit(0))).first()
    # Doubles hold every score exactly up to 2^53, and multiply far faster than 64-bit integers.
    kind = np.float64 if width * largest * largest < 1 << 53 else np.int64
    equal = Window.partitionBy("vector").orderBy("vec_id")
    # One more than k, since a query doesn't count itself.
    useful = write_table(vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy"), "useful-vectors")
    sample = useful.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    sample_ids = sample.column("vec_id").to_numpy()
    sample_vectors = _matrix(sample.column("vector").combine_chunks(), width, kind) if len(sample_ids) else np.zeros((0, width), kind)
    regions = Regions(sample_vectors, -(-n // SHARD_VECTORS))
    count = 1 << regions.depth
    parts = 1 + n // (SHARD_VECTORS * count)

    def place(batches):
        for batch in batches:
            region = regions.of(_matrix(batch.column("vector"), width, kind))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(region.astype(np.int32))],
                                             names=["vec_id", "vector", "region"])

    placed = write_table(useful.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<long>, region int"), "placed-vectors")
    low, high = _boxes(placed, count, width)

    def send(batches):
        """Each query once per region that can hold one of its best, with its kth score among the sample."""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                asked, ids = _matrix(part.column("vector"), width, kind), part.column("vec_id").to_numpy()
                floors = np.full(len(ids), NONE)
                if len(sample_ids) > k:
                    scores = np.where(sample_ids == ids[:, None], NONE, asked @ sample_vectors.T)
                    floors = np.partition(scores, -k, axis=1)[:, -k].astype(np.int64)
                row, region = np.nonzero(_limits(asked, low.astype(kind), high.astype(kind)) >= floors[:, None])
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(row)), part.column("vector").take(pa.array(row)),
                     pa.array(region.astype(np.int32)), pa.array(floors[row])], names=["vec_id", "vector", "region", "floor"])

    sent = queries.select("vec_id", "vector").mapInArrow(send, "vec_id long, vector array<long>, region int, floor long").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    held = placed.withColumn("floor", F.lit(None).cast("long")).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    both = held.unionByName(sent).repartition("region", "part").sortWithinPartitions("region", "part", F.asc_nulls_first("floor"))

    def search(batches):
        """Rows come shard by shard, vectors before queries."""
        shard, ids, rows, tree = None, [], [], None
        for batch in batches:
            where = np.stack([batch.column(c).to_numpy() for c in ("region", "part")])
            cuts = np.r_[0, np.flatnonzero((np.diff(where) != 0).any(axis=0)) + 1, batch.num_rows]
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if begin == end:
                    continue
                if shard != (now := tuple(where[:, begin])):
                    shard, ids, rows, tree = now, [], [], None
                part = batch.slice(begin, end - begin)
                vectors_here = part.column("floor").null_count
                if vectors_here:
                    ids.append(part.column("vec_id").slice(0, vectors_here).to_numpy())
                    rows.append(_matrix(part.column("vector").slice(0, vectors_here), width, kind))
                part = part.slice(vectors_here)
                if not part.num_rows or not ids:
                    continue
                tree = tree or Tree(np.concatenate(ids), np.concatenate(rows))
                asked = part.column("vec_id").to_numpy()
                found = [(query, i, score) for query, best in zip(asked.tolist(), tree.search(
                    _matrix(part.column("vector"), width, kind), asked, part.column("floor").to_numpy(), k)) for score, i in best]
                columns = list(zip(*found)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return both.mapInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(ranks)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
