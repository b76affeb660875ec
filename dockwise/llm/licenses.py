"""Licence notices in documents, found by votes of matching word sequences.

The words of every document are hashed in runs, and the runs joined to those of
a small table of phrases, notices and whole licences.  A match votes for a
diagonal: the place where the notice would start.  A notice quoted word for
word collects all its votes on one diagonal; one with a word added or missing
spreads them over neighbouring diagonals, which are merged.

Whatever got enough votes is verified: its matches are aligned with the notice
in order, and the edits that remain between the two decide.  The same words in
another order don't pass.

Odd input: a null or empty text has no words; rows equal in id and text get
the same result; an empty table gives an empty result.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.llm.license_texts import SENTENCES, TEXTS
from dockwise.storage import write_table

#: Phrases that count wherever they stand word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Words per vote in phrases and sentences, and in long texts, where pairs such as "of the" would match everywhere.
PAIR, RUN = 2, 4
#: Share of a notice that has to stand in the document, edits taken off.
COVERED = 0.6
#: Diagonals this near belong to one place.
NEAR = 2

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN = "doc struct<doc_id: bigint, text_hash: bigint>, label string, exact boolean, start bigint, share double"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, lower-cased."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAPS), lambda w: w != "")


def notice_runs(spark: SparkSession) -> DataFrame:
    """(pair, notice, label, exact, runs, place, one, two, three, four): one row per run of words of each notice.

    ``runs`` is their number in the notice.  Short notices have runs of two
    words; the others are null.
    """
    notices = [(phrase, label, True, PAIR) for phrase, label in PHRASES.items()]
    notices += [(text, label, False, size) for texts, size in ((SENTENCES, PAIR), (TEXTS, RUN)) for label, text in texts]
    rows = []
    for number, (text, label, exact, size) in enumerate(notices):
        w = [x for x in re.split(_GAPS, text.lower()) if x]
        runs = len(w) - size + 1
        rows += [(number, label, exact, runs, i, *w[i:i + size], *[None] * (RUN - size)) for i in range(runs)]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, runs int, place int, "
                                        "one string, two string, three string, four string")
    return table.withColumn("pair", F.xxhash64("one", "two"))


def license_votes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents (doc, n_words, n) and their matches (doc, notice, label, exact, runs, place, at, start)."""
    spark = docs.sparkSession
    split = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc"),
                        words(F.col("text")).alias("w"))
    # One more row per document, which matches a row of its own, brings the number of words along.
    nothing = F.lit(None).cast("string")
    runs = F.concat(
        F.array(F.struct(F.lit(-1).alias("at"), *[nothing.alias(c) for c in "abcd"])),
        F.transform(F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), lambda b, i: F.struct(
            i.alias("at"), F.get("w", i).alias("a"), b.alias("b"), F.get("w", i + 2).alias("c"), F.get("w", i + 3).alias("d"))))
    rows = split.select("doc", F.size("w").alias("n_words"), F.inline(runs)).withColumn("pair", F.xxhash64("a", "b"))
    notices = notice_runs(spark)
    own = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in notices.dtypes if c != "pair"],
                                F.xxhash64(nothing, nothing).alias("pair"))
    hits = rows.join(F.broadcast(notices.unionByName(own)), "pair").where(
        F.col("a").eqNullSafe(F.col("one")) & F.col("b").eqNullSafe(F.col("two"))
        & (F.col("three").isNull() | (F.col("c") == F.col("three")) & (F.col("d") == F.col("four"))))
    found = write_table(hits.groupBy("doc", "n_words", "notice", "label", "exact", "runs", "place", "at").agg(
        F.count("*").alias("n")), "license-hits")
    return (found.where("at < 0").select("doc", "n_words", "n"),
            found.where("at >= 0").withColumn("start", F.col("at") - F.col("place")))


def aligned_share(matches: list[tuple[int, int]], runs: int) -> float:
    """How much of a notice of so many runs stands in a document, edits taken off.

    ``matches`` are (place in the document, place in the notice) of equal runs.
    The best alignment leaves the fewest edits: runs added, missing or changed
    between its matches.  What stands before and after it is free.
    """
    matches = sorted(matches)
    edits: list[int] = []
    for j, (at, place) in enumerate(matches):
        fewest = place
        for i in range(j - 1, -1, -1):
            earlier, before = matches[i]
            if at - earlier > 2 * runs:  # more edits than the notice has runs
                break
            if earlier < at and before < place:
                fewest = min(fewest, edits[i] + max(at - earlier, place - before) - 1)
        edits.append(fewest)
    return max(0.0, 1 - min((e + runs - 1 - place for e, (_, place) in zip(edits, matches)), default=runs) / runs)


def license_spans(votes: DataFrame) -> DataFrame:
    """(doc, label, exact, start, share): places where enough of a phrase or notice stands."""
    diagonals = votes.groupBy("doc", "notice", "label", "exact", "runs", "start").agg(
        F.collect_list(F.struct("at", "place")).alias("matches"))
    phrases = diagonals.where(F.col("exact") & (F.size("matches") == F.col("runs"))).select(
        "doc", "label", "exact", F.col("start").cast("long").alias("start"), F.lit(1.0).alias("share"))
    in_order = Window.partitionBy("doc", "notice").orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("start").over(in_order) > NEAR, F.lit(True)).cast("int")
    merged = diagonals.where(~F.col("exact")).withColumn("begins", begins).withColumn(
        "span", F.sum("begins").over(in_order)).groupBy("doc", "notice", "label", "runs", "span").agg(
        F.min("start").alias("start"), F.flatten(F.collect_list("matches")).alias("matches"))
    # No alignment covers more than the places that have a match at all.
    likely = merged.where(F.size(F.array_distinct("matches.place")) / F.col("runs") >= COVERED)

    def verify(batches):
        for batch in batches:
            share = [aligned_share([(m["at"], m["place"]) for m in matches], runs) for matches, runs in zip(
                batch.column("matches").to_pylist(), batch.column("runs").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("label"), pa.array([False] * len(share), pa.bool_()), batch.column("start"),
                 pa.array(share, pa.float64())], names=["doc", "label", "exact", "start", "share"])

    verified = likely.select("doc", "label", "runs", F.col("start").cast("long").alias("start"), "matches").mapInArrow(verify, _SPAN)
    return phrases.unionByName(verified.where(F.col("share") >= COVERED))


def license_scan(docs: DataFrame) -> DataFrame:
    """Per row: number of words, places of the exact phrases, labels found and the best match as a score.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.
    """
    rows, votes = license_votes(docs)
    exact = F.col("exact")
    found = license_spans(votes).groupBy("doc").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    found = found.select(F.col("doc.doc_id").alias("_id"), F.col("doc.text_hash").alias("_hash"), found["*"]).drop("doc")
    joined = rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("doc.text_hash") == F.col("_hash")), "left")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "doc.doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
