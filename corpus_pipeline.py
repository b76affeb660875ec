"""A training corpus from raw documents: filter, deduplicate, mix and pack.

``run(spark, root)`` applies the stages in order to ``<root>/documents.parquet``.
Each stage gets what the one before it kept, written as Parquet and read back,
so a lost executor repeats one stage's work at most.  A run leaves its result
and no other table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dockwise.llm import exact_dedup, mixing, packing, simhash, toxicity
from dockwise.storage import keep_last_table, write_table
from dockwise.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't find toxic."""
    model = toxicity.fit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.distinct_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their targets."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents, each piece with its training sequence and place there."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer_file))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed corpus: one row per piece with its ids, sequence_id and offset."""
    docs = read_table(spark, root, "documents")
    with keep_last_table(spark):
        for name, stage in STAGES:
            with keep_last_table(spark):
                docs = write_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
