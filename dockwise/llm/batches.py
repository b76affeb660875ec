"""Small helpers for Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Text held in one step of a task, in bytes; a longer single text is a step of its own.
STEP_BYTES = 4 << 20


def text_steps(batches: Iterable[pa.RecordBatch], column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``step_bytes`` of text, whole rows always."""
    for batch in batches:
        texts = batch.column(column)
        sizes = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
        start, held = 0, 0
        for i, size in enumerate(pa.compute.binary_length(sizes).to_pylist()):
            if held and held + size > step_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch as UTF-8, null as empty."""
    return batch.column(column).cast(pa.large_binary()).fill_null(b"").to_pylist()
