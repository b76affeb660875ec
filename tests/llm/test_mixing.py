"""Source mixing: targets against iterated sharing, totals near the targets, unbiased choices."""

import re
from collections import defaultdict

import pytest

from dockwise.llm import mixing, queries
from tests.llm.rows import ODD, documents, with_odd_rows


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Targets found by handing the excess on until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, limited = share * sum(sizes.values()), set()
    while True:
        open_weight = sum(weight[s] for s in order if s not in limited)
        left = total - sum(most * sizes[s] for s in limited)
        target = {s: most * sizes[s] if s in limited else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in limited and target[s] > most * sizes[s]}
        if not above:
            return target
        limited |= above


def check(rows, got):
    sizes, largest = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += n
        largest[source] = max(n, largest[source])
    target = shared_out(sizes) if rows else {}
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - target[source]) <= largest[source] / 2 + 1e-6 * sizes[source]
    assert len(got) == len(rows)


def mix(docs):
    return mixing.source_mix(docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size")), ["doc_id"])


def test_totals_come_near_targets(spark, sf001, odd):
    for root in (sf001, odd):
        docs = spark.read.parquet(f"{root}/documents.parquet")
        check([(r.doc_id, r.text, r.source) for r in docs.collect()], queries.source_mix(spark, root).collect())


def test_odd_rows_and_hot_source(spark):
    texts = ODD + [f"{'w ' * (i % 17)}" for i in range(900)]
    docs = with_odd_rows(documents(spark, texts, ["hot" if i % 3 else f"s{i % 7}" for i in range(len(texts))]))
    check([(r.doc_id, r.text, r.source) for r in docs.collect()], mix(docs).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() > 0
    assert mix(docs.limit(0)).count() == 0


def test_reruns_agree_and_choices_are_unbiased(spark):
    docs = documents(spark, ["a b c"] * 60 + ["a b c d e f"] * 60, ["one"] * 60 + ["two"] * 60)
    rows = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    first = sorted(mixing.source_mix(rows, ["doc_id"], share=0.3).collect())
    assert first == sorted(mixing.source_mix(rows.repartition(5), ["doc_id"], share=0.3).collect())
    copies = defaultdict(list)
    for seed in range(6):
        for r in mixing.source_mix(rows, ["doc_id"], share=0.3, seed=seed).collect():
            copies[r.doc_id].append(r.copies)
    assert sum(len(set(c)) > 1 for c in copies.values()) > 40
