"""Repeated passages against a count of every string."""

import hashlib
import random
from collections import Counter

import pytest

from dockwise.llm import passages, queries
from tests.llm.rows import ODD, documents, with_odd_rows


def brute(texts, length):
    """(bytes, removed, runs, kept) of each text."""
    texts = [(t or "").encode() for t in texts]
    starts = Counter(hashlib.blake2b(t[i:i + length], digest_size=12).digest()
                     for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone, end, runs = bytearray(len(t)), 0, 0
        for i in range(len(t) - length + 1):
            if starts[hashlib.blake2b(t[i:i + length], digest_size=12).digest()] > 1:
                runs += i > end or end == 0
                gone[max(i, end):i + length] = b"\x01" * (i + length - max(i, end))
                end = i + length
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def check(docs, length, piece):
    rows = docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, *x) for r, x in zip(rows, brute([r.text for r in rows], length)))
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))
                  for r in passages.without_repeated_passages(docs, length, piece).collect())
    assert got == want


def made_up_texts(rng):
    """Random letters with shared passages, periodic stretches and edited copies."""
    shared = ["".join(rng.choices("abcdé ", k=n)) for n in (19, 20, 21, 35, 90)]
    texts = []
    for _ in range(150):
        parts = ["".join(rng.choices("abcdefgh ", k=rng.randrange(60)))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(shared), "".join(rng.choices("xyz", k=rng.randrange(9)))]
        texts.append("".join(parts))
    for t in texts[:30]:
        at = rng.randrange(len(t) + 1)
        texts.append(t[:at] + "#" + t[at:])
    return texts + ["ab" * 40, "a" * 70, "a" * 19]


@pytest.mark.parametrize("most, step", [(4000, 2 << 20), (1, 64)])
def test_matches_counting_every_string(spark, monkeypatch, most, step):
    monkeypatch.setattr(passages, "SHARD_STRETCHES", most)
    monkeypatch.setattr(passages, "SHARD_BYTES", 3000)
    monkeypatch.setattr(passages, "STEP_BYTES", step)
    odd = [t for t in ODD if len(t or "") < 1000]
    check(with_odd_rows(documents(spark, odd + made_up_texts(random.Random(3)))), 20, 9)


def test_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(docs, passages.LENGTH, passages.PIECE)
    assert queries.repeated_passages(spark, sf001).columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]


def test_empty_table_and_long_text(spark):
    assert passages.without_repeated_passages(documents(spark, ["a"]).limit(0)).count() == 0
    check(documents(spark, ["x" * 30_000, "word " * 5_000]), passages.LENGTH, passages.PIECE)


def test_two_stage_sort_orders_suffixes():
    rng = random.Random(1)
    for size in (0, 1, 2, 50, 700):
        for letters in (b"a", b"ab", bytes(range(256))):
            text = bytes(rng.choices(letters, k=size))
            assert passages.sorted_suffixes(text, size + 1) == sorted(range(size), key=lambda i: text[i:])
