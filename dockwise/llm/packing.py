"""Packing documents into training sequences of a fixed number of tokens.

A document becomes its token ids and an end id; only documents longer than a
sequence are cut.  Pieces are then placed whole: of all open sequences that
have room for a piece, it goes where the sum of the squared counts of open
sequences per remaining gap becomes smallest, which keeps gaps of many sizes
in store and fills sequences to the last token.  Long pieces go first.

Odd input: a null text is an empty document (its end id only); repeated rows
are packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dockwise.llm.batches import text_steps
from dockwise.llm.tokens import ID, encoder

SEQUENCE_TOKENS = 2048
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids, cut into pieces of at most ``max_tokens``.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``tokenizer_file``
    is read on the executors.
    """

    def cut(batches):
        encode = encoder(tokenizer_file).encode
        for batch in text_steps(batches, "text"):
            ids, sizes = encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(ID)
            sizes = sizes + 1
            pieces = -(-sizes // max_tokens)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * max_tokens
            length = np.minimum(np.repeat(sizes, pieces) - start, max_tokens)
            ends = np.concatenate([[0], np.cumsum(length)]) * ID.itemsize
            raw = pa.Array.from_buffers(pa.binary(), len(length), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            rows = pa.array(np.repeat(np.arange(batch.num_rows), pieces))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), raw], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Open sequences by remaining gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.numbers: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the best sequence, or a new one if none has room: (sequence, offset)."""
        room = self.count[size:]
        fits = np.flatnonzero(room)
        if len(fits):
            # Moving a sequence from gap g to g - size changes the sum of squares by 2 (count[g-size] - count[g]) + 2;
            # a full sequence is no longer open, which saves one more.
            change = 2 * (self.count[fits] - room[fits]) + 2 - (fits == 0)
            left = int(fits[change.argmin()])
            gap = left + size
            self.count[gap] -= 1
            number = self.numbers[gap].pop()
        else:
            gap, left, number = self.capacity, self.capacity - size, self.opened
            self.opened += 1
        if left:
            self.count[left] += 1
            self.numbers[left].append(number)
        return number, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there; all columns of ``pieces`` stay.

    ``pieces`` has doc_id, piece and ``length`` (1 to ``capacity``); columns
    named sequence_id or offset are replaced.  Pieces are dealt out by hash,
    so every task packs a like mix of lengths, and a task leaves only its last
    few sequences part full.  Memory holds the open sequences, not the pieces.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def place(batches):
        first = TaskContext.get().partitionId() << 40
        open_sequences = OpenSequences(capacity)
        for batch in batches:
            placed = [open_sequences.place(size) for size in batch.column("length").to_pylist()]
            number, offset = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first + number), pa.array(np.ascontiguousarray(offset))],
                names=[*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition(F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return dealt.mapInArrow(place, StructType(
        [*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]))
