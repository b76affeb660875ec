"""The conversation trie against one built from plain dictionaries."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from dockwise.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, shard string, path string"


def brute(conversations):
    """Node rows from {conv_id: [(role, text)]}."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
        if node:
            children[node[:-1]].append(node)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def made_up_conversations(rng, n):
    """Chat turns invented for the test: copies, shared beginnings, one long conversation."""
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "a", "ä", "bb", "b" * 120, "b" * 119 + "a")]
    out = {i * 7: rng.choices(turns, weights=range(1, len(turns) + 1), k=rng.randrange(6)) for i in range(n)}
    out |= {i * 7 + 1: [turns[0]] * 3 for i in range(n // 3)}  # a third are copies
    return out | {3: [turns[2]] * 400, 4: [turns[2]] * 399 + [turns[3]]}


def as_rows(spark, conversations):
    rows = [(c, i, role or None, text or None, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


@pytest.mark.parametrize("shard_turns", [50_000, 90])
def test_matches_dictionaries(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 64)
    conversations = made_up_conversations(random.Random(1), 300)
    paths = prefix_trie.turn_lists(as_rows(spark, conversations))
    without_turns = spark.createDataFrame([(c, []) for c, t in conversations.items() if not t], f"conv_id long, path {prefix_trie.PATH}")
    assert sorted(map(tuple, prefix_trie.prefix_nodes(paths.unionByName(without_turns)).collect())) == brute(conversations)


def test_order_of_turns(spark):
    # Invented turns: one without a number, ties in number, a repeated row, a row without conversation.
    rows = [(1, 2, "user", "z"), (1, None, "user", "y"), (1, 2, "assistant", "z"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 0, "user", "q")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    nodes = prefix_trie.prefix_nodes(prefix_trie.turn_lists(turns)).collect()
    assert len(nodes) == 6 and {n.n_convs for n in nodes} == {1}
    ordered = {1: [("user", "y"), ("assistant", "z"), ("user", "a"), ("user", "a"), ("user", "z")]}
    same = prefix_trie.turn_lists(as_rows(spark, ordered)).first().path
    assert prefix_trie.turn_lists(turns).first().path == same


def test_empty_table(spark):
    paths = prefix_trie.turn_lists(as_rows(spark, {1: [("user", "a")]}).limit(0))
    assert prefix_trie.prefix_nodes(paths).collect() == []


def test_tree_is_balanced():
    tree = prefix_trie.TernaryTree()
    for i in prefix_trie.medians_first(1023):
        tree.insert([i])
    depth = [0] * len(tree.code)
    for node in range(1, len(depth)):
        for side in (tree.left[node], tree.right[node]):
            if side:
                depth[side] = depth[node] + 1
    assert max(depth) == 9
