"""Line deduplication against a plain walk over the documents in order."""

import random

from dockwise.llm import line_dedup
from tests.llm.rows import ODD, documents, with_odd_rows


def brute(rows):
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = (text or "").split("\n")
        gone = set()
        for p in range(len(lines) - 2):
            if seen.setdefault(tuple(lines[p:p + 3]), (i, p)) != (i, p):
                gone |= {p, p + 1, p + 2}
        out[i] = (0 if text is None else len(lines), len(gone),
                  text if not gone else "\n".join(x for p, x in enumerate(lines) if p not in gone))
    return out


def check(docs):
    want = brute({(r.doc_id, r.text) for r in docs.collect()})
    got = line_dedup.without_repeated_lines(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.n_lines, r.n_removed, r.text) == want[r.doc_id]


def test_random_lines_and_odd_rows(spark):
    rng = random.Random(7)
    texts = ["\n".join(rng.choice("abcd") for _ in range(rng.randrange(9))) for _ in range(300)]
    check(with_odd_rows(documents(spark, ODD + texts + ["x\nx\nx\nx\nx", "common\nlines\nhere\nown"] * 50)))
    assert line_dedup.without_repeated_lines(documents(spark, ["a"]).limit(0)).count() == 0


def test_table(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_time_follows_the_number_of_lines(spark):
    n = 300_000
    text = "\n".join(map(str, range(n)))
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents(spark, [text, "a\nb\n" + text + "\nc", text])).collect()}
    assert (rows[0].n_removed, rows[1].n_removed, rows[2].n_removed) == (0, n, n)
    assert rows[0].text == text and rows[1].text == "a\nb\nc" and rows[2].text == ""
