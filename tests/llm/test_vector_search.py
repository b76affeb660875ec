"""Vector search against all inner products in plain Python."""

import math
import random

import pytest

from dockwise.llm import vector_search


def brute(rows, asked, k=10):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            v = [math.floor(1024 * x) for x in v]
            vectors[i] = min(vectors.get(i, v), v)
    out = []
    for q in filter(asked, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, asked):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard string, block string")
    vectors = vector_search.integer_vectors(table)
    return sorted(map(tuple, vector_search.nearest(vectors, vectors.where(asked)).collect()))


@pytest.mark.parametrize("shard, leaf, regions, sample", [(8192, 128, 1024, 8192), (60, 8, 1024, 64), (20, 8, 3, 8192)])
def test_matches_all_products(spark, monkeypatch, shard, leaf, regions, sample):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_search, "LEAF", leaf)
    monkeypatch.setattr(vector_search, "REGIONS", regions)
    monkeypatch.setattr(vector_search, "SAMPLE_VECTORS", sample)
    rng = random.Random(1)
    rows = [(i, [round(rng.gauss(0, 1) * 8) / 8 for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, [0.5] * 6) for i in range(100)]
    rows += [(5, [0.1] * 6), (None, [0.5] * 6), (2001, None), (2002, [0.5, None]), (2003, [float("nan")] * 6),
             (2004, [float("inf")] * 6), (2010, []), (2020, [0.25])]
    got = search(spark, [(*r, "x", "y") for r in rows], "vec_id % 10 = 0")
    assert got == brute(rows, lambda i: i % 10 == 0)


def test_few_and_no_vectors(spark):
    assert search(spark, [(0, [1.0], "", ""), (1, [2.0], "", "")], "vec_id = 0") == [(0, 1, 1, 1024 * 2048)]
    assert search(spark, [(0, [1.0], "", "")], "vec_id = 0") == []
    assert search(spark, [], "vec_id = 0") == []
