"""Quality scores from a small convolutional network over bytes, in numpy.

A document is read in overlapping chunks, so memory is bounded and every byte
takes part.  Learned filters slide over the byte embeddings; a second set of
filters slides over how well the text matches itself a few bytes back, which
shows words repeated over and over.  Each filter's largest response in the
whole document goes into one logistic unit.

Odd input: an empty or null text is scored from zero responses; repeated rows
are scored alike; a text of any length is read to its end; without labelled
documents every score is one half; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.batches import text_bytes, text_steps
from dockwise.llm.labelled import training_texts

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 4000
EMBEDDING, WIDTH, STRIDE, FILTERS = 8, 8, 4, 24
#: Self-matches are averaged over blocks of this many bytes, at distances of 1 to ``LAGS`` bytes.
BLOCK, LAGS, MATCH_FILTERS = 64, 28, 8
#: Bytes per chunk; chunks overlap by ``OVERLAP``, so that no filter misses a place.
CHUNK, OVERLAP = 1 << 16, 128


def chunks(text: bytes) -> list[bytes]:
    """The text in overlapping chunks; the last one may be shorter."""
    return [text[i:i + CHUNK] for i in range(0, max(1, len(text) - OVERLAP), CHUNK - OVERLAP)]


@dataclass
class ByteNetwork:
    """Weights of the network, each an array that training changes in place."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    match_filters: np.ndarray
    match_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)

        def normal(*shape):
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        return cls(normal(256, EMBEDDING) * 8, normal(WIDTH * EMBEDDING, FILTERS), np.zeros(FILTERS, np.float32),
                   normal(LAGS, MATCH_FILTERS), np.zeros(MATCH_FILTERS, np.float32),
                   np.zeros(FILTERS + MATCH_FILTERS, np.float32), np.zeros(1, np.float32))

    def responses(self, pieces: list[bytes]):
        """Largest response of each filter in each piece, and what caused it (for training)."""
        sizes = [-(-(len(p) + 1) // BLOCK) * BLOCK for p in pieces]
        data = np.frombuffer(b"".join(p.ljust(n, b"\0") for p, n in zip(pieces, sizes)) + bytes(WIDTH), np.uint8)
        starts = np.cumsum(sizes) - sizes
        vectors = np.ascontiguousarray(self.embedding[data]).reshape(-1)
        places = (len(data) - WIDTH) // STRIDE
        windows = np.lib.stride_tricks.as_strided(
            vectors, (places, WIDTH * EMBEDDING), (STRIDE * EMBEDDING * 4, 4))
        seen = windows @ self.filters + self.filter_bias
        text = data[:len(data) - WIDTH]
        match = np.zeros((len(text) // BLOCK, LAGS), np.float32)
        blank = text == 0
        for lag in range(1, LAGS + 1):
            same = np.zeros(len(text), np.uint8)
            np.equal(text[lag:], text[:-lag], out=same[lag:].view(bool))
            same[blank] = 0
            match[:, lag - 1] = same.reshape(-1, BLOCK).sum(axis=1, dtype=np.uint8)
        match /= BLOCK
        repeated = match @ self.match_filters + self.match_bias
        top = np.concatenate([np.maximum.reduceat(seen, starts // STRIDE), np.maximum.reduceat(repeated, starts // BLOCK)],
                             axis=1)
        return np.maximum(top, 0), (data, windows, seen, match, repeated, starts, sizes)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        cut = [chunks(t) for t in texts]
        if not cut:
            return np.zeros(0)
        top, _ = self.responses([p for pieces in cut for p in pieces])
        sizes = np.array([len(pieces) for pieces in cut])
        top = np.maximum.reduceat(top, np.cumsum(sizes) - sizes)
        return 1 / (1 + np.exp(-np.clip((top @ self.out + self.out_bias).astype(np.float64), -30, 30)))

    def gradients(self, pieces: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the log loss for each array of weights; only the places with the largest responses pass it on."""
        top, (data, windows, seen, match, repeated, starts, sizes) = self.responses(pieces)
        error = 1 / (1 + np.exp(-np.clip(top @ self.out + self.out_bias, -30, 30))) - labels
        error = (error / len(labels)).astype(np.float32)
        back = np.outer(error, self.out) * (top > 0)
        grads = [np.zeros_like(w) for w in self.arrays()]
        embedding, filters, filter_bias, match_filters, match_bias, out, out_bias = grads
        out += top.T @ error
        out_bias += error.sum()
        filter_bias += back[:, :FILTERS].sum(axis=0)
        match_bias += back[:, FILTERS:].sum(axis=0)
        for i, (start, size) in enumerate(zip(starts.tolist(), sizes)):
            at = start // STRIDE + seen[start // STRIDE:(start + size) // STRIDE].argmax(axis=0)
            filters += windows[at].T * back[i, :FILTERS]
            spread = (self.filters * back[i, :FILTERS]).T.reshape(-1, EMBEDDING)
            np.add.at(embedding, data[at[:, None] * STRIDE + np.arange(WIDTH)].reshape(-1), spread)
            at = start // BLOCK + repeated[start // BLOCK:(start + size) // BLOCK].argmax(axis=0)
            match_filters += match[at].T * back[i, FILTERS:]
        return grads

    def arrays(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.match_filters, self.match_bias, self.out,
                self.out_bias]


def train(texts: list[bytes], good: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.01,
          seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam; both labels weigh the same in total, and long texts train by one random chunk a time."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.fresh(seed)
    if len(set(good)) < 2:
        return network
    labels = np.array(good, np.float32)
    by_label = [np.flatnonzero(labels == y) for y in (0, 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.arrays()]
    steps = max(150, epochs * len(texts) // batch)
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(rows, batch // 2) for rows in by_label])
        pieces = [parts[rng.integers(len(parts))] for parts in (chunks(texts[i]) for i in rows)]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weights, grad, (mean, square) in zip(network.arrays(), network.gradients(pieces, labels[rows]), moments):
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            weights -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    return network


def quality_scores(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, score) for every row."""

    def compute(batches):
        for batch in text_steps(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(network.scores(text_bytes(batch, "text")), pa.float64())],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """A network from at most ``rows`` labelled documents (``labels.quality``)."""
    return train(*training_texts(docs, labels, "quality", rows))
