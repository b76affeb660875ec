"""Licence scan: exact phrases against a plain scan, notices with small changes, odd rows."""

import random
import re

from dockwise.llm import license_texts, licenses
from tests.llm.rows import ODD, documents, with_odd_rows


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def check(docs):
    want = {(r.doc_id, base(r.text)) for r in docs.select("doc_id", "text").collect()}
    got = licenses.license_scan(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got} == want
    for r in got:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_exact_phrases(spark, sf001, odd):
    for root in (sf001, odd):
        check(spark.read.parquet(f"{root}/documents.parquet"))
    texts = ["CC BY cc-by 4.0, cc by", "All rights\nreserved. all rights all rights reserved", "general public", "by cc by"]
    check(with_odd_rows(documents(spark, ODD + texts)))
    assert licenses.license_scan(documents(spark, ["a"]).limit(0)).count() == 0


def test_changed_notices(spark):
    texts = ["x Released under the MIT License. y", "Licensed under the new Apache License, Version 2.0",
             "Permission is hereby granted, free of any charge, to any person obtaining a copy", "under the license"]
    rows = {r.doc_id: r for r in licenses.license_scan(documents(spark, texts)).collect()}
    assert [rows[i].labels for i in range(4)] == ["mit", "apache-2.0", "mit", ""]
    assert rows[0].score == 1 > rows[1].score >= licenses.COVERED


def test_words_in_another_order_are_no_notice(spark):
    texts = ["subject to some rule. license of the mozilla; mozilla public license. to the terms of",
             "Subject to all the terms of the Mozilla Public License"]
    rows = {r.doc_id: r.labels for r in licenses.license_scan(documents(spark, texts)).collect()}
    assert rows == {0: "", 1: "mpl"}


def test_whole_licences(spark):
    rng = random.Random(3)
    texts = []
    for _, text in license_texts.TEXTS:
        words = text.split()
        changed = [w if rng.random() > 0.04 else "other" for w in words]
        shuffled = rng.sample(words, len(words))
        texts += ["Preface. " + " ".join(changed) + " Code follows.", " ".join(shuffled)]
    rows = {r.doc_id: r for r in licenses.license_scan(documents(spark, texts)).collect()}
    for i, (label, _) in enumerate(license_texts.TEXTS):
        assert label in rows[2 * i].labels.split(",") and rows[2 * i].score >= licenses.COVERED
        assert rows[2 * i + 1].score == 0 or rows[2 * i + 1].n_base


def edits(notice, text):
    """Fewest edits between a sequence and any part of another, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(notice):
        last, row = row, [i + 1]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_alignment_matches_the_full_table():
    rng = random.Random(5)
    for _ in range(500):
        notice, text = rng.choices("abcdef", k=rng.randrange(1, 12)), rng.choices("abcdefg", k=rng.randrange(30))
        matches = [(j, i) for i, a in enumerate(notice) for j, b in enumerate(text) if a == b]
        assert licenses.aligned_share(matches, len(notice)) == 1 - edits(notice, text) / len(notice)
