"""The Merkle manifest against whole trees built in memory."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockwise.llm import manifest
from tests.llm.rows import ODD, documents, with_odd_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def families(tree, at):
    """(digests of all siblings and the node itself, its place) on the way up."""
    for level in tree[:-1]:
        begin = at // 16 * 16
        yield level[begin:begin + 16], at - begin
        at //= 16


def brute(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append((r.doc_id is not None, r.doc_id or 0, leaf(r, r.text), leaf(r, r.received), r.doc_id))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([x[2] for x in sorted(v, key=lambda x: x[:4])]) for s, v in by_source.items()}
    top = levels([trees[s][-1][0] for s in names])
    out = []
    for number, s in enumerate(names):
        for at, (_, _, own, received, doc_id) in enumerate(sorted(by_source[s], key=lambda x: x[:4])):
            way = [*families(trees[s], at), *families(top, number)]
            for family, place in way:
                received = digest(*family[:place], received, *family[place + 1:])
            proof = digest(*[d for family, place in way for d in family[:place] + family[place + 1:]])
            out.append((doc_id, own, trees[s][-1][0], top[-1][0], proof, received, received == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_leaves", [40_000, 23])
def test_matches_whole_trees(spark, monkeypatch, part_leaves):
    monkeypatch.setattr(manifest, "PART_LEAVES", part_leaves)
    texts = ODD + [f"Text {i}" for i in range(700)]
    # One large source, a few small ones, many of a single document, and none.
    sources = [None if i % 97 == 0 else "big" if i % 3 else f"s{i % 40}" if i % 2 else f"only {i}é" for i in range(len(texts))]
    docs = with_odd_rows(documents(spark, texts, sources)).withColumn(
        "received", F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest.verified_documents(docs, {"text": "received"})
    assert sorted(map(tuple, found.collect()), key=str) == brute(docs.collect())


def test_few_documents(spark):
    docs = documents(spark, ["a"])
    assert manifest.verified_documents(docs.limit(0)).collect() == []
    only = manifest.verified_documents(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified
    assert only.proof_sha256 == digest()


def test_missing_nodes_are_few():
    assert manifest.missing_nodes(0, 255, 256) == []
    assert len(manifest.missing_nodes(5, 5, 256)) == 30
    assert manifest.missing_nodes(1, 17, 18) == [(0, 0)]
