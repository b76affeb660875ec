"""The pipeline on a small corpus made up for the test, with planted cases, and on none."""

import random

import corpus_pipeline
from tests.llm.rows import documents


def corpus(rng):
    """(text, toxic) of clean, toxic, copied and edited documents; the words are invented."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(800)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    clean = [text(rng.randrange(20, 60)) for _ in range(60)]
    toxic = [f"{text(15)} you zorgrukh {text(10)} zorgrukh" for _ in range(40)]
    long = text(3000)
    edited = long.split()
    edited[1500] = "other"
    return [(t, 0) for t in clean] + [(t, 1) for t in toxic] + [(clean[3] + " \n", 0), (long, 0), (" ".join(edited), 0), ("", 0), (None, 0)]


def write(spark, folder, rows):
    docs = documents(spark, [t for t, _ in rows] or [None], ["one"] * max(1, len(rows))).drop("size", "copy", "n")
    docs.limit(len(rows)).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, toxic) for i, (_, toxic) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_planted_cases(spark, tmp_path):
    rows = corpus(random.Random(6))
    write(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    assert not kept & set(range(60, 100))  # toxic
    assert set(range(60)) - {3} <= kept
    assert len(kept & {3, 100}) == 1  # equal but for white space
    assert len(kept & {101, 102}) == 1  # one word changed
    assert len(kept & {103, 104}) == 1  # both empty
    for sequence in {p.sequence_id for p in pieces}:
        held = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [at for at, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 2048


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
