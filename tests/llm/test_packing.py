"""Packing: ids come back exactly from the pieces, and sequences are gapless and nearly full."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockwise.llm.packing import pack, token_pieces
from tests.llm.rows import ODD, documents, with_odd_rows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts_of(spark, root):
    return [r.text for r in spark.read.parquet(f"{root}/documents.parquet").select("text").collect()]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def test_pieces_hold_the_tokenizer_ids(spark, sf001, tokenizer):
    marks = ["it's don't 'tis", "a<|endoftext|>b <|startoftext|>", "x . , ... end.", "İstanbul ΟΔΟΣ. ﬁne éa", "3.14 v2, (ok)",
             "no break line\u0085next"]
    texts = texts_of(spark, sf001)[:300] + ODD + marks
    pieces = defaultdict(list)
    for r in token_pieces(documents(spark, texts), TOKENIZER, max_tokens=100, end_id=7).collect():
        assert r.length == len(r.ids) // 4 <= 100 and r.start == 100 * r.piece
        pieces[r.doc_id].append((r.piece, r.ids))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [7], text


def test_sequences_are_gapless_and_few(spark):
    rng = np.random.default_rng(4)
    rows = [(i, 0, int(n), "kept") for i, n in enumerate(rng.integers(1, 101, 3000))]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string"), 100).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == [(r[0], r[2]) for r in rows]
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1.02 * sum(r[2] for r in rows) / 100 + 8


def test_odd_and_empty_tables(spark):
    docs = with_odd_rows(documents(spark, ODD))
    assert pack(token_pieces(docs, TOKENIZER)).where("piece = 0").count() == docs.count()
    assert pack(token_pieces(docs.limit(0), TOKENIZER)).count() == 0
