"""The trie of conversation beginnings, and what storing shared beginnings once would save.

A node is a distinct sequence of first turns; its members are the conversations
that start with it.  Every conversation becomes a list of turn keys.  Equal
lists are merged first, so a conversation that was copied very often is one
row.  The distinct lists are sorted into range shards.  Each shard encodes its
turns by a dictionary and inserts its lists into a ternary search tree, medians
first, which keeps the sibling trees balanced; one scan from the last node to
the first then adds up members, leaves and savings.

Only beginnings that a shard shares with its neighbours lie in several shards.
All figures are sums over shards, because each node is *owned* by the first
shard that has it: the owner alone counts it as a child and subtracts the copy
that has to stay.  Merging is therefore a plain sum per shared node.

Odd input: a null role or text is empty; turns without a number come first;
turns of equal number are sorted by role, then by the beginning of the text,
then by its hash; rows without a conversation id are left out; a conversation
without turns belongs to the root; an empty table gives an empty result.  One
conversation's keys (16 bytes a turn) have to fit in a task.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.storage import write_table

#: Turns per shard, on average.
SHARD_TURNS = 50_000
#: Characters of a text that order turns of the same number and role.
SORT_CHARS = 100
#: Conversation ids that are joined to one piece of text before hashing.
PIECE_IDS = 1 << 14

PATH = "array<struct<key: binary, n_bytes: int>>"
_NODE = ("shard int, key binary, depth long, conv_id long, parent_conv_id long, parent_key binary, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_lists(turns: DataFrame) -> DataFrame:
    """(conv_id, path): each conversation's turns in order, as a key of role and text and the text's size in bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), role.alias("role"),
                    F.substring(text, 1, SORT_CHARS).alias("start"), key.alias("key"), F.octet_length(text).alias("n_bytes"))
    return turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")).select("conv_id", F.transform(
            "turns", lambda t: F.struct(t["key"].alias("key"), t["n_bytes"].alias("n_bytes"))).cast(PATH).alias("path"))


def _members_digest(members: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the hash of the sorted, comma-joined conversation ids of each list of turns.

    Ids are joined piece by piece wherever they are, so that the task that
    hashes a very large group only reads finished text, a piece at a time.
    """
    pieces = members.groupBy("a", "b", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        group, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if group == (a, b):
                    sha.update(b",")
                else:
                    if group:
                        done.append((*group, sha.hexdigest()))
                    group, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield _table(done, "a long, b long, ends_sha256 string")
        if group:
            yield _table([(*group, sha.hexdigest())], "a long, b long, ends_sha256 string")

    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(v, _ARROW[t]) for v, (_, t) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


class TernaryTree:
    """Lists of numbers as a trie whose siblings form binary search trees; node 0 is the root.

    ``up`` is a node's parent in the trie.  Parents are always older than
    their children, so a scan in reverse order meets children first.
    """

    def __init__(self) -> None:
        self.code, self.left, self.right, self.down, self.up = [-1], [0], [0], [0], [0]

    def _add(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.left, 0), (self.right, 0), (self.down, 0), (self.up, parent)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> list[int]:
        """The nodes of a list, root first."""
        nodes = [0]
        for code in codes:
            parent = nodes[-1]
            at = self.down[parent]
            if not at:
                at = self.down[parent] = self._add(code, parent)
            while self.code[at] != code:
                side = self.left if code < self.code[at] else self.right
                if not side[at]:
                    side[at] = self._add(code, parent)
                at = side[at]
            nodes.append(at)
        return nodes


def medians_first(n: int) -> list[int]:
    """0 to n - 1, each range's middle before its halves."""
    order, ranges = [], [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            order.append(middle)
            ranges += [(low, middle), (middle + 1, high)]
    return order


def _common(one: list | None, other: list) -> int:
    """Length of the common beginning; -1 if there is no neighbour."""
    return -1 if one is None else next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def shard_nodes(paths: list[list[bytes]], sizes: list[list[int]], n_convs: list[int], conv_ids: list[int], ends: list[str],
                before: list[bytes] | None, after: list[bytes] | None) -> list[tuple]:
    """Node rows of one shard's distinct lists, as in ``_NODE`` but for the shard.

    ``before`` and ``after`` are the neighbouring shards' nearest lists.  Nodes
    that a neighbour has, too, get a key, and their figures are this shard's
    part only.
    """
    code = {key: i for i, key in enumerate(sorted({key for path in paths for key in path}))}
    coded = [[code[key] for key in path] for path in paths]
    rank = sorted(range(len(paths)), key=coded.__getitem__)
    tree, depth, size, end = TernaryTree(), {0: 0}, {0: 0}, {}
    for i in medians_first(len(rank)):
        row = rank[i]
        nodes = tree.insert(coded[row])
        end[nodes[-1]] = row
        for d, node in enumerate(nodes[1:]):
            size[node], depth[node] = sizes[row][d], d + 1
    count = len(tree.code)

    first, last = rank[0], rank[-1]
    seen, going_on = _common(before, paths[first]), _common(after, paths[last])
    elsewhere = {node: d for d, node in enumerate(tree.insert(coded[first])[:seen + 1])}
    shared = elsewhere | {node: d for d, node in enumerate(tree.insert(coded[last])[:going_on + 1])}
    keys = {}
    for row, length in ((first, seen), (last, going_on)):
        sha = hashlib.sha256()
        for node, key in zip(tree.insert(coded[row])[:length + 1], [*paths[row], b""]):
            keys[node] = sha.digest()[:16]
            sha.update(key)

    members, smallest = [0] * count, [None] * count
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    continued = tree.insert(coded[last])[-1] if after is not None and going_on == len(paths[last]) else -1
    for node in range(count - 1, -1, -1):
        if node in end:
            row = end[node]
            members[node] += n_convs[row]
            smallest[node] = conv_ids[row] if smallest[node] is None else min(smallest[node], conv_ids[row])
        leaves[node] += not tree.down[node] and node != continued
        saved[node] += (members[node] - (node not in elsewhere)) * size[node]
        if node:
            up = tree.up[node]
            members[up] += members[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
            children[up] += node not in elsewhere
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return [(keys.get(node), depth[node], smallest[node],
             smallest[tree.up[node]] if node and tree.up[node] not in shared else None,
             keys[tree.up[node]] if node and tree.up[node] in shared else None,
             members[node], children[node], leaves[node], saved[node], ends[end[node]] if node in end else None)
            for node in range(count)]


def _neighbours(shards: DataFrame) -> DataFrame:
    """(shard, before, after): the last list of the shard before and the first one of the shard after."""
    edges = write_table(shards.groupBy("shard").agg(F.min("path.key").alias("first"), F.max("path.key").alias("last")), "shard-edges")
    # Only shard numbers, one per task of the sort, pass through this window.
    order = Window.orderBy("shard")
    near = edges.select("shard").select("shard", F.lag("shard").over(order).alias("previous"), F.lead("shard").over(order).alias("next"))
    return near.join(edges.select(F.col("shard").alias("previous"), F.col("last").alias("before")), "previous", "left").join(
        edges.select(F.col("shard").alias("next"), F.col("first").alias("after")), "next", "left").select("shard", "before", "after")


def _keys_and_sizes(paths: pa.ChunkedArray) -> tuple[list[list[bytes]], list[list[int]]]:
    """The lists' keys and sizes as Python lists."""
    lists = pa.concat_arrays(paths.chunks) if paths.num_chunks != 1 else paths.chunk(0)
    turns, cuts = lists.flatten(), np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
    keys, sizes = turns.field("key").to_pylist(), turns.field("n_bytes").to_pylist()
    return [keys[a:b] for a, b in pairwise(cuts)], [sizes[a:b] for a, b in pairwise(cuts)]


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per node of the trie over (conv_id, path), as made by :func:`turn_lists`; conversation ids are distinct.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves (in its subtree), saved_tokens (bytes saved in its
    subtree by keeping shared turns once) and ends_sha256 (of the ids of the
    members that end here).
    """
    named = write_table(paths.select("conv_id", "path", F.xxhash64("path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b")), "turn-lists")
    lists = named.groupBy("a", "b").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("path").alias("path"))
    lists = write_table(lists.join(_members_digest(named.select("a", "b", "conv_id")), ["a", "b"]).drop("a", "b"), "distinct-lists")
    turns = lists.agg(F.coalesce(F.sum(F.size("path") + 1), F.lit(0))).first()[0]
    shards = write_table(lists.repartitionByRange(1 + turns // SHARD_TURNS, F.col("path.key")).withColumn(
        "shard", F.spark_partition_id()), "list-shards")

    def build(held, near):
        keys, sizes = _keys_and_sizes(held.column("path"))
        rows = shard_nodes(keys, sizes, *(held.column(c).to_pylist() for c in ("n_convs", "conv_id", "ends_sha256")),
                           near.column("before")[0].as_py(), near.column("after")[0].as_py())
        shard = held.column("shard")[0].as_py()
        return pa.Table.from_batches([_table([(shard, *row) for row in rows], _NODE)])

    nodes = write_table(shards.groupBy("shard").cogroup(_neighbours(shards).groupBy("shard")).applyInArrow(build, _NODE), "shard-nodes")
    parts = nodes.where("key is not null")
    merged = write_table(parts.groupBy("key").agg(
        F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.any_value("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    known = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    # Each shard gets its own copy of its shared nodes' names, so that the children of the root don't meet in one task.
    by_shard = parts.select("shard", F.col("key").alias("parent_key")).join(known, "parent_key")
    own = nodes.where("key is null")
    inner = own.where("parent_key is null").withColumn("shared_parent", F.lit(None).cast("long")).unionByName(
        own.where("parent_key is not null").join(by_shard, ["shard", "parent_key"]))
    outer = merged.join(known, "parent_key", "left").withColumn("parent_conv_id", F.lit(None).cast("long"))

    def columns(df: DataFrame) -> DataFrame:
        parent: Column = F.coalesce("shared_parent", "parent_conv_id")
        return df.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))

    return columns(inner).unionByName(columns(outer))
