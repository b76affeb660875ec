"""Token ids of many texts at once, with each distinct word tokenized only once per worker.

The tokenizer splits a text at white space before anything else, so the ids
of a text are those of its words in order.  Natural text repeats its words;
looking them up costs a fraction of tokenizing them again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Ids of a word as bytes of little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
#: Marks that follow a word and are tokenized apart from it.
MARKS = ".,;:!?"


class WordEncoder:
    """Encodes texts with a tokenizer whose words end in ``</w>`` and that splits at white space first."""

    def __init__(self, tokenizer_file: str, cache_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}

    def _encode_each(self, words: list[str]) -> None:
        for word, encoded in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, ID).tobytes()

    def _encode_letters(self, words: list[str]) -> None:
        """Words of letters only, many in one call: each is one piece, which ends at a word-ending id."""
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, ID)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(part):
                self._encode_each(part)
                continue
            raw, at = ids.tobytes(), 0
            for word, end in zip(part, (ends * ID.itemsize).tolist()):
                self.known[word] = raw[at:end]
                at = end

    def _learn(self, words: list[str]) -> None:
        known = self.known
        if len(known) + len(words) > self.cache_words:
            known.clear()
        missing = [w for w in words if w not in known]
        marked = [w for w in missing if w[-1:] in MARKS and w[:-1].isalpha()]
        letters = {w for w in missing if w.isalpha()}
        letters.update(w[:-1] for w in marked if w[:-1] not in known)
        self._encode_letters(list(letters))
        self._encode_each(list({w[-1] for w in marked} - known.keys()))
        for word in marked:
            known[word] = known[word[:-1]] + known[word[-1]]
        self._encode_each([w for w in missing if w not in known])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and the number of ids of each text; null is empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        raw = [self.known[w] for w in distinct]
        flat = np.frombuffer(b"".join(raw), ID)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw)) // ID.itemsize
        starts = np.cumsum(sizes) - sizes
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        counts = sizes[codes] if len(codes) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = np.repeat((starts[codes] if len(codes) else counts) - ends[:-1], counts)
        ids = flat[shift + np.arange(ends[-1])] if ends[-1] else np.zeros(0, ID)
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, np.diff(ends[offsets])


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
