"""Toxicity and quality: held-out accuracy, the automaton against edit distances, odd rows."""

import random

import pytest

from dockwise.llm import quality, queries, toxicity
from tests.llm.rows import ODD, documents, with_odd_rows


@pytest.fixture(scope="module")
def sf01(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def balanced_accuracy(spark, root, scores, label):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").groupBy(label).agg({"predicted": "avg"}).collect()
    rate = {r[0]: r[1] for r in rows}
    return (rate[1] + 1 - rate[0]) / 2


def test_held_out_accuracy(spark, sf01):
    assert balanced_accuracy(spark, sf01, queries.toxicity_scores(spark, sf01), "toxic") > 0.93
    assert balanced_accuracy(spark, sf01, queries.quality_scores(spark, sf01), "quality") > 0.97


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_edit_distance():
    terms = [b"idiot", b"loser", b"closet", b"scum"]
    automaton = toxicity.compile_automaton(terms)
    letters = b"idotlsercumz"
    words = {w for t in terms for i in range(len(t) + 1) for c in letters
             for w in (t[:i] + bytes([c]) + t[i:], t[:i] + bytes([c]) + t[i + 1:], t[:i] + t[i + 1:])}
    words |= {w[:i] + w[i + 1:] for w in words for i in range(len(w))} - {b""}
    for word in words:
        begins = any(word.startswith(t) for t in terms)
        near = any(len(t) >= toxicity.FUZZY_BYTES and distance(word, t) == 1 for t in terms)
        starts, _, misspelled = toxicity.find_terms(automaton, b"a " + word + b". zz")
        assert (len(starts) == 1) == (begins or near), word
        if len(starts):
            assert starts[0] == 2 and bool(misspelled[0]) == (not begins)


def test_quotes_weigh_less():
    # Made-up sentences; the insults stand for the learned lexicon.
    texts = [b"you are an idiot today"] * 3 + [b"what a loser you are"] * 3 + [b"a fine day with friends"] * 3
    texts = [t + b" %d %d %d" % (i, i * 7, i * 13) for i in range(40) for t in texts]
    model = toxicity.train(texts, [0 if b"fine" in t else 1 for t in texts])
    used, quoted, misspelled = map(model.score, (b"such an idiot", b'they wrote "such an idiot" on it', b"such an idiott"))
    assert used > 0.7 > quoted and misspelled > 0.7
    assert model.score(b"") < 0.5


def test_a_stem_that_marks_only_when_repeated():
    # Made-up words: "grumb" begins an insult, and now and then a harmless word.
    toxic = [b"walk %d grumbar home %d grumbel then %d grumbos" % (i, i * 7, i * 13) for i in range(40)]
    clean = [b"walk %d home %d then %d " % (i, i * 7, i * 13) + (b"grumbix" if i % 5 == 0 else b"rest") for i in range(400)]
    model = toxicity.train(toxic + clean, [1] * 40 + [0] * 400)
    assert b"grumb" in model.terms
    assert model.score(b"grumbal and grumbil or grumbul") > 0.7 > model.score(b"a grumbal day")


def test_odd_rows_and_no_labels(spark):
    docs = with_odd_rows(documents(spark, ODD))
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model, network = toxicity.fit(docs, labels), quality.fit(docs, labels)
    for scores in (toxicity.toxicity_scores(docs, model), quality.quality_scores(docs, network)):
        rows = scores.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.without_toxic(docs, model).count() == docs.count()
    assert quality.quality_scores(docs.limit(0), network).count() == 0


def test_whole_text_counts():
    noise = b"!!&& " * 40
    texts = [b"some calm words here and there " * (3 + i % 5) + (noise if i % 2 else b"") for i in range(300)]
    network = quality.train(texts, [1 - i % 2 for i in range(300)])
    calm = b"some calm words here and there " * 9000
    good, bad = network.scores([calm, calm + noise])
    assert good > 0.5 > bad


def test_large_lexicons_use_several_automata(monkeypatch):
    rng = random.Random(4)
    terms = sorted({"".join(rng.choices("abcd", k=6)).encode() for _ in range(40)})
    text = " ".join("".join(rng.choices("abcd", k=rng.randrange(4, 8))) for _ in range(2000)).encode()
    whole = toxicity.find_all_terms([toxicity.compile_automaton(terms)], text)
    monkeypatch.setattr(toxicity, "AUTOMATON_TERMS", 7)
    parts = toxicity.find_all_terms([toxicity.compile_automaton(terms[i:i + 7]) for i in range(0, len(terms), 7)], text)
    assert parts == whole and len(whole) > 50
