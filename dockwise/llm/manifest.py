"""A Merkle manifest of a dataset: one root digest, and proof that each document belongs to it.

Every row is a leaf: the hash of its fields.  The leaves of a source, in order
of doc_id, form a tree in which up to 16 neighbours have one parent; the tops
of all sources, in order of their names, form the tree above.

A document is proved by its siblings on the way up.  Neighbouring documents
need mostly the same ones, so proofs are made for whole partitions of
neighbouring leaves: each works out which nodes it can't derive from its own
leaves, fetches those once, derives all shared nodes, and expands the proofs of
its documents from them.  What a partition fetches are the few nodes beside its
ends, however many documents it has.

Odd input: any field may be null and is hashed as such; a missing doc_id comes
first; rows of equal doc_id are ordered by their leaves, and repeated rows are
leaves of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.storage import write_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children per node.
WIDTH = 16
#: Neighbouring leaves that are proved together, on average.
PART_LEAVES = 40_000
#: The tree above those of the sources.
TOP = -1
_HEX = 64


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 of the fields, each as its size in bytes, a colon and its text, or as ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _sorted_leaves(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """(part, rank, source, doc_id, leaf, received): leaves in order of source and doc_id, dealt out in ranges."""
    leaves = write_table(docs.select(
        F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_hash([F.col(c) for c in FIELDS]).alias("leaf"),
        leaf_hash([F.col(received.get(c, c)) for c in FIELDS]).alias("received")), "leaves")
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    parts = leaves.repartitionByRange(1 + leaves.count() // PART_LEAVES, *order).withColumn("part", F.spark_partition_id())
    # Numbered from 0 within the range; the received hash makes the order of equal leaves the same in every run.
    rank = F.row_number().over(Window.partitionBy("part").orderBy(*order, "received")) - 1
    return write_table(write_table(parts, "leaf-ranges").withColumn("rank", rank), "sorted-leaves")


def _runs(leaves: DataFrame) -> DataFrame:
    """(part, source, from_rank, first, last, n, tree): which leaves of which tree each part has.

    One row per part and source in it.  ``first`` and ``last`` are positions
    in the source's tree of ``n`` leaves; ``tree`` is the source's own
    position among the sources.
    """
    runs = write_table(leaves.groupBy("part", "source").agg(F.min("rank").alias("from_rank"), F.count("*").alias("held")), "runs")
    by_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    runs = write_table(runs.withColumn("upto", F.sum("held").over(by_source)).withColumn(
        "n", F.sum("held").over(Window.partitionBy("source"))).withColumn(
        "begins", (F.col("upto") == F.col("held")).cast("long")), "runs")
    # Sources are numbered part by part; only one row per part passes through the window over all parts.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = runs.groupBy("part").agg(F.sum("begins").alias("begun")).select(
        "part", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("begun"))
    here = Window.partitionBy("part").orderBy("from_rank").rowsBetween(Window.unboundedPreceding, 0)
    return write_table(runs.withColumn("in_part", F.sum("begins").over(here)).join(begun, "part").select(
        "part", "source", "from_rank", (F.col("upto") - F.col("held")).alias("first"), (F.col("upto") - 1).alias("last"), "n",
        (F.col("begun") + F.col("in_part") - 1).alias("tree")), "runs")


def _levels(leaves: DataFrame, largest: int) -> DataFrame:
    """(tree, level, at, n, digest) of all nodes above (tree, at, n, digest), where ``n`` is the size of a node's level."""
    level, above = leaves, []
    while largest > 1:
        children = F.array_sort(F.collect_list(F.struct("at", "digest")))
        level = write_table(level.where("n > 1").groupBy("tree", F.floor(F.col("at") / WIDTH).alias("parent")).agg(
            F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256).alias("digest"),
            F.ceil(F.max("n") / WIDTH).alias("n")).withColumnRenamed("parent", "at"), "nodes")
        above.append(level.withColumn("level", F.lit(len(above) + 1)))
        largest = -(-largest // WIDTH)
    out = leaves.select("tree", "at", "n", "digest", F.lit(0).alias("level"))
    for nodes in above:
        out = out.unionByName(nodes)
    return out


def missing_nodes(first: int, last: int, n: int) -> list[tuple[int, int]]:
    """(level, at) of the fewest nodes that, with leaves ``first`` to ``last`` of ``n``, give all of their siblings."""
    out, level = [], 0
    while n > 1:
        begin, end = first // WIDTH * WIDTH, min(n, (last // WIDTH + 1) * WIDTH)
        out += [(level, at) for at in (*range(begin, first), *range(last + 1, end))]
        first, last, n, level = first // WIDTH, last // WIDTH, -(-n // WIDTH), level + 1
    return out


class Branch:
    """The nodes between neighbouring leaves and the top of their tree, with all siblings."""

    def __init__(self, first: int, n: int, digests: list[str], fetched: Mapping[tuple[int, int], str]):
        self.first, self.levels = first, []
        last, level = first + len(digests) - 1, 0
        while n > 1:
            begin, end = first // WIDTH * WIDTH, min(n, (last // WIDTH + 1) * WIDTH)
            digests = [*(fetched[level, at] for at in range(begin, first)), *digests,
                       *(fetched[level, at] for at in range(last + 1, end))]
            families = ["".join(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)]
            self.levels.append((begin // WIDTH, families))
            digests = [sha256(f.encode()).hexdigest() for f in families]
            first, last, n, level = first // WIDTH, last // WIDTH, -(-n // WIDTH), level + 1
        self.top = digests[0]
        self._above: dict[tuple[int, int], str] = {}

    def siblings(self, at: int, level: int = 0) -> str:
        """The digests beside a node and beside all nodes above it, in order; what lies above a family is joined once."""
        if level == len(self.levels):
            return ""
        begin, families = self.levels[level]
        parent, place = divmod(at, WIDTH)
        if (level, parent) not in self._above:
            self._above[level, parent] = self.siblings(parent, level + 1)
        family = families[parent - begin]
        return family[:place * _HEX] + family[(place + 1) * _HEX:] + self._above[level, parent]

    def folded(self, at: int, digest: str) -> str:
        """The top that follows from a leaf's digest and its siblings."""
        for begin, families in self.levels:
            at, place = divmod(at, WIDTH)
            family = families[at - begin]
            digest = sha256((family[:place * _HEX] + digest + family[(place + 1) * _HEX:]).encode()).hexdigest()
        return digest


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proofs of one part's leaves from the nodes that it fetched."""
    nodes: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, at, digest in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "at", "digest"))):
        nodes.setdefault(tree, {})[level, at] = digest
    leaves = leaves.sort_by("rank")
    rows = zip(*(leaves.column(c).to_pylist() for c in ("tree", "at", "n", "leaf", "received")))
    trees = []
    for (tree, n), held in groupby(rows, key=lambda r: (r[0], r[2])):
        held = list(held)
        trees.append((tree, held, Branch(held[0][1], n, [r[3] for r in held], nodes.get(tree, {}))))
    top = Branch(trees[0][0], leaves.column("trees")[0].as_py(), [branch.top for _, _, branch in trees], nodes.get(TOP, {}))
    out = []
    for tree, held, branch in trees:
        above = top.siblings(tree)
        for _, at, _, _, received in held:
            out.append((branch.top, sha256((branch.siblings(at) + above).encode()).hexdigest(),
                        top.folded(tree, branch.folded(at, received))))
    subroots, proofs, folded = zip(*out)
    return pa.table({"doc_id": leaves.column("doc_id"), "leaf": leaves.column("leaf"), "subroot": pa.array(subroots),
                     "root": pa.array([top.top] * len(out)), "proof_sha256": pa.array(proofs), "folded_root": pa.array(folded)})


def verified_documents(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """Each document's leaf, the roots above it, a hash of its proof, and whether the document as received passes.

    ``received`` names columns that hold fields as they came back from
    wherever they were, e.g. ``{"text": "received_text"}``; other fields are
    taken as they are.  ``folded_root`` follows from the received leaf and the
    manifest's siblings; ``verified`` says that it equals ``root``.
    """
    leaves = _sorted_leaves(docs, received or {})
    runs = _runs(leaves)
    largest, trees = runs.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()
    placed = write_table(leaves.join(runs.withColumnRenamed("source", "_source"), (leaves["part"] == runs["part"]) & leaves[
        "source"].eqNullSafe(F.col("_source"))).select(
        leaves["part"], "rank", "tree", (F.col("first") + F.col("rank") - F.col("from_rank")).alias("at"), "n", "doc_id", "leaf",
        "received", F.lit(trees).cast("long").alias("trees")), "placed-leaves")
    nodes = _levels(placed.select("tree", "at", "n", F.col("leaf").alias("digest")), largest)
    subroots = nodes.where("n = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"),
                                           F.lit(trees).cast("long").alias("n"), "digest")
    nodes = nodes.unionByName(_levels(write_table(subroots, "subroots"), trees))

    def missing(batches):
        for batch in batches:
            rows = [(part, tree, level, at) for part, tree, first, last, n in zip(
                *(batch.column(c).to_pylist() for c in ("part", "tree", "first", "last", "n")))
                for level, at in missing_nodes(first, last, n)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int32(), pa.int64(), pa.int32(), pa.int64()))], names=["part", "tree", "level", "at"])

    above = runs.groupBy("part").agg(F.lit(TOP).cast("long").alias("tree"), F.min("tree").alias("first"), F.max("tree").alias("last"),
                                     F.lit(trees).cast("long").alias("n"))
    wanted = write_table(runs.select("part", "tree", "first", "last", "n").unionByName(above).mapInArrow(
        missing, "part int, tree long, level int, at long"), "missing-nodes")
    fetched = wanted.join(nodes.select("tree", "level", "at", "digest"), ["tree", "level", "at"])
    proved = placed.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        _prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
