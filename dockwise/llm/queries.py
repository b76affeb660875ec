"""Corpus jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm import exact_dedup, licenses, mixing, packing, passages, quality, simhash, toxicity, vector_search, warc
from dockwise.llm import line_dedup as lines
from dockwise.llm.labelled import held_out
from dockwise.storage import fresh_path, write_table
from dockwise.tables import read_table


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens, with a checksum of the ids.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, root, "documents"), tokenizer_file)
    narrow = write_table(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(narrow)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it, texts compared without white space."""
    found = exact_dedup.deduplicate(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn and holds 150% of all words."""
    docs = read_table(spark, root, "documents")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.source_mix(sizes, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat, three in a row, in an earlier place."""
    return lines.without_repeated_lines(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a third of the ids is held out of training."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit(docs, read_table(spark, root, "labels"))
    return _predictions(toxicity.toxicity_scores(docs, model), 0.7)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; a third of the ids is held out of training."""
    docs = read_table(spark, root, "documents")
    network = quality.fit(docs, read_table(spark, root, "labels"))
    return _predictions(quality.quality_scores(docs, network), 0.5)


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every vector whose id is divisible by 100 with all other vectors."""
    vectors = write_table(vector_search.integer_vectors(read_table(spark, root, "embeddings")), "vectors")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_scan(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur anywhere else."""
    found = passages.without_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as compressed WARC archives hold it, stored or as a revisit of an equal one."""
    path = fresh_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select(warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_id("refers_to").alias("refers_to"), "target_uri")
