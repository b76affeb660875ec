"""Connected components against union-find on small graphs made up for the tests."""

import random

from dockwise.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def components(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_is_one_component(spark):
    ids = list(range(1500))
    random.Random(3).shuffle(ids)
    pairs = list(zip(ids, ids[1:]))
    assert components(spark, pairs) == dict.fromkeys(range(1500), 0)


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    pairs = [(a, b) for a, b in pairs if a != b]
    pairs += pairs[:20] + [(b, a) for a, b in pairs[:20]]
    assert components(spark, pairs) == union_find(pairs)


def test_star_loops_nulls_and_no_links(spark):
    star = [(900, i) for i in range(50, 80)]
    assert components(spark, star + [(7, 7), (None, 3), (4, None)]) == dict.fromkeys([*range(50, 80), 900], 50)
    assert components(spark, []) == {}
