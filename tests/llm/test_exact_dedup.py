"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
import re

from dockwise.llm import exact_dedup, queries
from tests.llm.rows import ODD, documents, with_odd_rows


def expected(rows):
    groups = {}
    for i, text in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text), []).append((-len(text), i is None, i))
    return {(key, i): (min(g)[2], len(g)) for key, g in groups.items() for _, _, i in g}


def check(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    want = expected(rows)
    got = exact_dedup.deduplicate(docs).collect()
    assert len(got) == len(rows)
    by_digest = {hashlib.sha256(key.encode()).digest(): key for key, _ in want}
    for r in got:
        assert want[by_digest[bytes(r.digest)], r.doc_id] == (r.keep_id, r.group_size)
    assert sum(r.kept for r in got) == len({bytes(r.digest) for r in got})


def test_groups_match_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        check(spark, spark.read.parquet(f"{root}/documents.parquet"))


def test_odd_rows_and_hot_group(spark):
    docs = with_odd_rows(documents(spark, ODD + ["same text"] * 400 + ["same  text"] * 3))
    check(spark, docs)
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(len(r.text or "") for r in kept.collect()) == sorted(
        {re.sub(r"[\x20\x09-\x0D]+", "", t or ""): len(t or "") for t in sorted(ODD + ["same  text"], key=lambda t: len(t or ""))}.values())


def test_empty_table(spark):
    assert exact_dedup.deduplicate(documents(spark, ["a"]).limit(0)).count() == 0


def test_hash_is_minimal_and_perfect_and_strangers_differ():
    known = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    sizes, bits, slots = exact_dedup.build_hash(known)
    assert sorted(slots.tolist()) == list(range(3000))
    assert exact_dedup.find_slots(known, sizes, bits).tolist() == slots.tolist()
    strangers = [hashlib.sha256(b"new" + bytes([i])).digest() for i in range(200)]
    assert all(s < 3000 for s in exact_dedup.find_slots(strangers, sizes, bits))


def test_query_columns(spark, sf001):
    rows = queries.exact_duplicate_groups(spark, sf001)
    assert rows.columns[:5] == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert rows.where("length(text_sha256) = 64").count() == rows.count()
