"""Toxicity scores from a lexicon, matched through misspellings and weighed by context.

The lexicon is learned from labelled documents: word beginnings that occur in
toxic documents far more often than chance allows.  They form a trie, and the
trie is run together with Levenshtein automata that allow one edit; both are
compiled into one deterministic automaton, which reads each word of a text
once.  Every hit is weighed by the words around it: a term that is quoted or
reported counts for little.  A term's weight is its log odds in the labelled
documents, so a misspelling that is an ordinary word elsewhere weighs nothing.

Odd input: an empty or null text gets the score of a text without any hit;
repeated rows are scored alike; without labelled toxic documents every score
is low; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.batches import text_bytes, text_steps
from dockwise.llm.labelled import training_texts

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 8000
#: Terms per automaton; a larger lexicon gets several, as an automaton's size grows with its terms.
AUTOMATON_TERMS = 64
SHORTEST, LONGEST = 3, 12
#: So many uses of a term in one document count as repeated use, which has a weight of its own.
REPEATED = 3
#: Terms from this many bytes on also match with one edit.
FUZZY_BYTES = 5
#: Bytes of context looked at on either side of a hit.
WINDOW = 60
#: What a quoted or reported hit counts.
QUOTED = 0.15
#: Words that introduce what somebody else said, in the languages of the corpus.
REPORTING = re.compile(r"\b(said|says|called|wrote|quoted?|dijo|llamó|sagte|nannte|schrieb|dit|écrit|appelé)\b".encode())
QUOTES = re.compile("|".join('"“”„«»').encode())

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True
_WORD = re.compile(r"[a-z0-9\x80-\U0010ffff]+")


def _excess(pos: int, neg: int, all_pos: int, all_neg: int) -> float:
    """Log-likelihood ratio (G squared) of a term being more frequent in toxic documents; 0 if it isn't."""
    if pos * all_neg <= neg * all_pos:
        return 0.0
    rate = (pos + neg) / (all_pos + all_neg)
    cells = ((pos, all_pos * rate), (neg, all_neg * rate), (all_pos - pos, all_pos * (1 - rate)),
             (all_neg - neg, all_neg * (1 - rate)))
    return 2 * sum(n * math.log(n / e) for n, e in cells if n)


def without_near_copies(texts: list[bytes], toxic: list[int]) -> tuple[list[bytes], list[int]]:
    """One text of each group that shares its smallest hash of three words in a row.

    The rare words of a text that was copied often would otherwise pass for
    marks of its label.
    """
    found = {}
    for text, label in zip(texts, toxic):
        words = text.split()
        first = min((crc32(b" ".join(w)) for w in zip(words, words[1:], words[2:])), default=crc32(text))
        found.setdefault((first, label), text)
    return list(found.values()), [label for _, label in found]


def _standing_out(counts: tuple[Counter, Counter], all_pos: int, all_neg: int) -> dict[str, float]:
    """Terms more frequent in toxic documents than chance among all of them allows, with their excess over that."""
    bar = 2 * math.log(len(counts[0] | counts[1]) + 1)
    excess = {t: _excess(n, counts[0][t], all_pos, all_neg) - bar for t, n in counts[1].items()}
    return {t: g for t, g in excess.items() if g > 0}


def learn_terms(texts: list[bytes], toxic: list[int]) -> list[bytes]:
    """Word beginnings that mark toxic documents, strongest first.

    A term marks a document by being in it or by being used in it again and
    again, whichever tells more: the beginning of an insult may also begin a
    harmless word now and then.  It has to stand out among all candidates
    together, not just by itself, and is left out if it continues or begins a
    stronger one.
    """
    used, repeated = (Counter(), Counter()), (Counter(), Counter())
    for text, label in zip(texts, toxic):
        uses: Counter = Counter()
        for word, n in Counter(_WORD.findall(text.lower().decode(errors="replace"))).items():
            for size in range(SHORTEST, min(len(word), LONGEST) + 1):
                uses[word[:size]] += n
        used[label].update(uses.keys())
        repeated[label].update(t for t, n in uses.items() if n >= REPEATED)
    all_pos = sum(toxic)
    all_neg = len(toxic) - all_pos
    strength = _standing_out(used, all_pos, all_neg)
    for term, g in _standing_out(repeated, all_pos, all_neg).items():
        strength[term] = max(g, strength.get(term, 0.0))
    terms: list[str] = []
    for _, _, term in sorted(((g, len(t), t) for t, g in strength.items()), reverse=True):
        if not any(term.startswith(t) or t.startswith(term) for t in terms):
            terms.append(term)
    return [t.encode() for t in terms]


@dataclass
class Automaton:
    """The lexicon's trie and one-edit Levenshtein automata as one table of states.

    ``step[state, byte_class]`` is the next state; 0 is the dead one, 1 the
    start.  ``exact[state]`` is the term that a word begins with, and
    ``fuzzy[state]`` the term that a word ending here is one edit away from;
    -1 is none.
    """

    classes: np.ndarray
    step: np.ndarray
    exact: np.ndarray
    fuzzy: np.ndarray


def compile_automaton(terms: list[bytes]) -> Automaton:
    """Subset construction over (trie node, edits used)."""
    children: list[dict[int, int]] = [{}]
    term_at: dict[int, int] = {}
    for number, term in enumerate(terms):
        node = 0
        for byte in term:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        term_at[node] = number
    long_enough = [False] * len(children)
    for term in terms:
        if len(term) >= FUZZY_BYTES:
            node = 0
            long_enough[0] = True
            for byte in term:
                node = children[node][byte]
                long_enough[node] = True

    def closed(nodes):
        """Adds what a byte missing from the word leads to."""
        skipped = {(c, 1) for n, e in nodes if not e for c in children[n].values() if long_enough[c]}
        return frozenset(nodes | skipped)

    letters = sorted({b for t in terms for b in t})
    classes = np.zeros(256, np.int64)
    for i, byte in enumerate(letters, 1):
        classes[byte] = i
    start = closed({(0, 0)})
    number = {frozenset(): 0, start: 1}
    order, step = [frozenset(), start], []
    for state in order:
        row = []
        hit = [n for n, e in state if not e and n in term_at]
        for byte in (None, *letters):
            if hit:  # the word begins with a term, whatever follows
                row.append(number[state])
                continue
            after = set()
            for n, e in state:
                if byte in children[n] and (not e or long_enough[children[n][byte]]):
                    after.add((children[n][byte], e))
                if not e and long_enough[n]:
                    after.add((n, 1))
                    after.update((c, 1) for c in children[n].values() if long_enough[c])
            # What one edit reaches without it needs no second entry.
            after = closed({(n, e) for n, e in after if not e or (n, 0) not in after})
            if after not in number:
                number[after] = len(order)
                order.append(after)
            row.append(number[after])
        step.append(row)
    exact = [next((term_at[n] for n, e in s if not e and n in term_at), -1) for s in order]
    fuzzy = [min((term_at[n] for n, e in s if e and n in term_at), default=-1) for s in order]
    return Automaton(classes, np.array(step, np.int32), np.array(exact), np.array(fuzzy))


def find_terms(automaton: Automaton, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of the word, term, misspelled) for each hit in lower-cased text."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    state = np.ones(len(starts), np.int32)
    reading, at = np.arange(len(starts)), starts.copy()
    while len(reading):
        now = automaton.step[state[reading], automaton.classes[data[at]]]
        state[reading] = now
        at = at + 1
        going = (now > 0) & (automaton.exact[now] < 0) & (at < ends[reading])
        reading, at = reading[going], at[going]
    term = automaton.exact[state]
    misspelled = (term < 0) & (automaton.fuzzy[state] >= 0)
    term = np.where(misspelled, automaton.fuzzy[state], term)
    hit = term >= 0
    return starts[hit], term[hit], misspelled[hit]


def find_all_terms(automata: list[Automaton], text: bytes) -> list[tuple[int, int, bool]]:
    """The hits of a lexicon that is spread over several automata; a word counts once, for a term spelled right if possible."""
    best: dict[int, tuple[bool, int]] = {}
    for number, automaton in enumerate(automata):
        for start, term, misspelled in zip(*(x.tolist() for x in find_terms(automaton, text))):
            hit = (misspelled, number * AUTOMATON_TERMS + term)
            best[start] = min(best.get(start, hit), hit)
    return [(start, term, misspelled) for start, (misspelled, term) in sorted(best.items())]


def context_weight(text: bytes, start: int) -> float:
    """1 for a term used, ``QUOTED`` for one that is quoted or reported in its line."""
    line = text.rfind(b"\n", 0, start) + 1
    before = text[max(line, start - WINDOW):start]
    after = text[start:start + WINDOW].split(b"\n", 1)[0]
    quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
    return QUOTED if quoted or REPORTING.search(before) else 1.0


@dataclass
class ToxicityModel:
    """A lexicon with the weights of a term used, misspelled, and used again and again."""

    terms: list[bytes]
    automata: list[Automaton]
    base: float
    weights: np.ndarray

    def evidence(self, text: bytes) -> dict[tuple[int, int], float]:
        """The strongest context of each term found in a text, by kind: 0 used, 1 misspelled, 2 used repeatedly."""
        text = text.lower()
        found: dict[tuple[int, int], list[float]] = {}
        for start, term, misspelled in find_all_terms(self.automata, text):
            contexts = found.setdefault((int(misspelled), term), [])
            if len(contexts) < REPEATED or min(contexts) < 1:
                contexts.append(context_weight(text, start))
        return {(2 if not kind and sum(contexts) >= REPEATED else kind, term): max(contexts)
                for (kind, term), contexts in found.items()}

    def score(self, text: bytes) -> float:
        total = self.base + sum(self.weights[key] * c for key, c in self.evidence(text).items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def train(texts: list[bytes], toxic: list[int]) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled texts."""
    texts, toxic = without_near_copies(texts, toxic)
    terms = learn_terms(texts, toxic)
    all_pos = sum(toxic)
    all_neg = len(toxic) - all_pos
    automata = [compile_automaton(terms[i:i + AUTOMATON_TERMS]) for i in range(0, len(terms), AUTOMATON_TERMS)]
    model = ToxicityModel(terms, automata, min(-1.0, math.log((all_pos + 0.5) / (all_neg + 0.5))),
                          np.zeros((3, len(terms))))
    counts = np.zeros((2, 3, len(terms)))
    for text, label in zip(texts, toxic):
        for (kind, term), context in model.evidence(text).items():
            counts[label, kind, term] += context == 1.0

    def odds(n):
        return np.log((n[1] + 0.5) / (all_pos + 1)) - np.log((n[0] + 0.5) / (all_neg + 1))

    seen = counts.sum(axis=0)
    used = odds(counts[:, 0] + counts[:, 2])
    # What was never seen misspelled or repeated is taken for the term itself, misspellings at a discount.
    for kind, prior in ((0, used), (1, 0.7 * used), (2, used)):
        model.weights[kind] = (seen[kind] * odds(counts[:, kind]) + 5 * prior) / (seen[kind] + 5)
    model.weights = np.maximum(model.weights, 0)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row."""

    def compute(batches):
        for batch in text_steps(batches, "text"):
            scores = [model.score(t) for t in text_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from at most ``rows`` labelled documents (``labels.toxic``)."""
    return train(*training_texts(docs, labels, "toxic", rows))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` whose score is below the threshold."""

    def keep(batches):
        for batch in text_steps(batches, "text"):
            yield batch.filter(pa.array([model.score(t) < threshold for t in text_bytes(batch, "text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
