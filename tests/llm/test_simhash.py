"""SimHash groups against all pairs of fingerprints."""

import random

import xxhash

from dockwise.llm import simhash
from tests.llm.rows import ODD, documents, with_odd_rows
from tests.test_components import union_find


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    distinct = sorted(set(prints))
    root = union_find([(x, x) for x in distinct] + [
        (x, y) for i, x in enumerate(distinct) for y in distinct[:i] if (x ^ y).bit_count() <= 3])
    return [root[p] for p in prints]


def check(docs):
    texts = {}
    for r in docs.select("doc_id", "text").collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    rows = [(i, slow_fingerprint(t)) for i, many in texts.items() for t in many]
    groups = brute_groups([p for _, p in rows])
    smallest = {}
    for (i, _), g in zip(rows, groups):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    want = sorted((-1 if i is None else i, p, smallest[g]) for (i, p), g in zip(rows, groups))
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint % (1 << 64), r.component_id)
                 for r in simhash.near_duplicates(docs).collect())
    assert got == want


def test_groups_match_all_pairs(spark, sf001, odd):
    for root in (sf001, odd):
        check(spark.read.parquet(f"{root}/documents.parquet"))


def test_odd_rows(spark):
    docs = with_odd_rows(documents(spark, ODD))
    check(docs)
    one_each = simhash.representatives(docs)
    assert one_each.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in one_each.collect()) == sorted(groups)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids_keep_every_group(spark):
    def text(i, last=""):
        return " ".join(f"w{i}x{j}" for j in range(400)) + last

    rows = [(None, text(i)) for i in range(20)] + [(7, text(i)) for i in range(20, 23)]
    # Copies: of a document without an id, of one with an id, and of one whose id others have, too.
    copies = [(None, text(0)), (None, text(20)), (3, text(21)), (3, text(30)), (None, text(1, " ")), (9, text(2))]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.text.split()[0]) for r in simhash.representatives(docs).collect()))
    ids = {2: 9, 20: 7, 21: 3, 22: 7, 30: 3}
    assert got == sorted((ids.get(i, -1), f"w{i}x0") for i in [*range(23), 30])


def test_every_pair_within_the_distance_is_linked(spark):
    rng = random.Random(2)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(8):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    for bits in (1, 3, 5):
        want = {tuple(sorted((x, y))) for x in values for y in values if x != y and (x ^ y).bit_count() <= bits}
        table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
        got = {tuple(sorted((r.a % (1 << 64), r.b % (1 << 64)))) for r in simhash.near_links(table, bits).collect()}
        assert got == want
