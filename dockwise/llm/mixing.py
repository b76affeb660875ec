"""Mixing sources to target weights by whole copies of documents.

Each source gets a target in words; a document of it should then appear
target / source size times, which is rarely a whole number.  The fractional
parts are settled by pivotal rounding: two documents exchange probability
mass, weighted by their words, in a random direction until one of them is
settled at zero or one.  The expected number of copies of a document stays
what it was, and the words a source gives stay at its target, but for the one
document left at the end.

Documents meet in small blocks; what is left of each block goes on to the
next level, so the work forms a tree whose depth grows with the logarithm of
a source's size, and a source that holds most rows is as parallel as the rest.

Odd input: a null text has no words and a document without words takes none;
documents without a source form a source of their own; repeated rows are
settled one by one; an empty table gives an empty result.  The random choices
hash the documents' ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.storage import write_table

#: Documents, or leftovers of blocks, that meet in one block on average.
BLOCK = 16
#: Up to this many sources, their table of targets is broadcast.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, rows, target) from rows (source, size, n).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` of all words.  A target stops at ``most`` times its source's size;
    what is above goes to the others by weight.  In order of the level at which
    sources reach their limit, the right level is the first one that does not
    lift the next source over its own.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                          F.sum("n").alias("rows"))
    everyone = Window.partitionBy()
    in_turn = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("limit_level", F.asc_nulls_last("source"))
    listed = sources.select(
        "*", F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(in_turn) - 1) % len(weights) + 1).alias("weight"),
        (F.sum("source_size").over(everyone) * F.lit(share)).alias("total"))
    levels = listed.withColumn("limit_level", F.lit(most) * F.col("source_size") / F.col("weight")).withColumns({
        "limited": F.coalesce(F.sum(F.lit(most) * F.col("source_size")).over(
            by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open_weight": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))})
    level = (F.col("total") - F.col("limited")) / F.col("open_weight")
    found = F.min(F.when(level <= F.col("limit_level"), F.struct("limit_level", level.alias("level")))).over(everyone)
    return levels.select("source", "source_size", "rows", F.least(
        F.lit(most) * F.col("source_size"),
        F.coalesce(found["level"], F.col("limit_level")) * F.col("weight")).cast("double").alias("target"))


def _meet(state: Column, new: Column, seed: int) -> Column:
    """One exchange between the block's open document and the next one."""
    old = state["open"]
    to_old, to_new = old["size"] * (1 - old["p"]), new["size"] * (1 - new["p"])
    of_old, of_new = old["size"] * old["p"], new["size"] * new["p"]
    up, down = F.least(to_old, of_new), F.least(of_old, to_new)
    draw = F.pmod(F.xxhash64(old["order"], new["order"], F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def outcome(old_p, new_p, old_settles):
        a, b = old.withField("p", old_p), new.withField("p", new_p)
        return F.struct(F.when(old_settles, b).otherwise(a).alias("open"),
                        F.array_append(state["settled"], F.when(old_settles, a).otherwise(b)).alias("settled"))

    one, zero = F.lit(1.0), F.lit(0.0)
    rise = to_old <= of_new
    fall = of_old <= to_new
    return F.when(draw * (up + down) < down, outcome(
        F.when(rise, one).otherwise(old["p"] + up / old["size"]),
        F.when(rise, new["p"] - up / new["size"]).otherwise(zero), rise)).otherwise(outcome(
            F.when(fall, zero).otherwise(old["p"] - down / old["size"]),
            F.when(fall, new["p"] + down / new["size"]).otherwise(one), fall))


def _settle_blocks(open_docs: DataFrame, seed: int) -> DataFrame:
    """(source, block, open, settled) from rows (source, block, doc): all but one document of each block settled."""
    docs = F.array_sort(F.collect_list("doc"))
    blocks = open_docs.groupBy("source", "block").agg(docs.alias("docs"))
    first = F.col("docs")[0]
    state = F.aggregate(F.slice("docs", 2, F.size("docs")),
                        F.struct(first.alias("open"), F.slice("docs", 1, 0).alias("settled")),
                        lambda s, d: _meet(s, d, seed))
    return blocks.select("source", "block", state.alias("state")).select("source", "block", "state.*")


def source_mix(rows: DataFrame, keys: list[str], weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
               most: int = 2, seed: int = 0) -> DataFrame:
    """How many copies of each row a mix takes: ``keys``, source, size, source_size, target, copies, taken.

    ``rows`` has the key columns, ``source`` and ``size`` in words.  The mix
    holds ``share`` times all words.  ``taken`` is copies times size.
    """
    rows = rows.select(*keys, "source", "size")
    sizes = write_table(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")), "mix-sizes")
    targets = write_table(source_targets(sizes, list(weights), share, float(most)), "mix-targets")
    n_sources, most_rows = targets.agg(F.count("*"), F.coalesce(F.max("rows"), F.lit(0))).first()
    known = F.broadcast(targets) if n_sources <= BROADCAST_SOURCES else targets
    key = F.struct(*keys)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    docs = sizes.withColumnRenamed("source", "_source").join(
        known, F.col("_source").eqNullSafe(F.col("source"))).drop("_source").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).withColumn("p", expected - F.floor(expected)).select(
        "source", F.pmod(F.xxhash64("copy", *keys, F.lit(seed)), F.ceil(F.col("rows") / BLOCK)).alias("block"),
        F.struct(F.xxhash64("copy", *keys, F.lit(seed + 1)).alias("order"), key.alias("key"),
                 F.col("size").alias("size"), F.col("p").alias("p")).alias("doc"))
    even = (F.col("doc.size") == 0) | (F.col("doc.p") == 0)
    settled = [docs.where(even).select("source", "doc")]
    docs, blocks, level = docs.where(~even), -(-most_rows // BLOCK), 0
    while True:
        state = write_table(_settle_blocks(docs, seed + level), f"mix-level-{level}")
        settled.append(state.select("source", F.explode("settled").alias("doc")))
        if blocks <= 1:
            break
        docs = state.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("open").alias("doc"))
        blocks, level = -(-blocks // BLOCK), level + 1
    # The last document of a source is rounded, so the source misses its target by half that document at most.
    settled.append(state.select("source", F.col("open").withField("p", F.round("open.p")).alias("doc")))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    out = out.withColumnRenamed("source", "_source").join(known, F.col("_source").eqNullSafe(F.col("source")))
    copies = (F.floor(expected) + F.when(F.col("doc.size") > 0, F.col("doc.p")).otherwise(0)).cast("long")
    return out.select("doc.key.*", "source", "doc.size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("doc.size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it; rows equal in id, source and text are one document."""
    keys = docs.select("*", F.struct(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("source"),
        word_count(F.col("text")).alias("size")).alias("_mix_key"))
    wanted = source_mix(keys.select("_mix_key.*"), ["doc_id", "text_hash"], **options).where("copies > 0").groupBy(
        F.struct("doc_id", "text_hash", "source", "size").alias("_wanted_key")).agg(F.sum("copies").alias("_copies"))
    return keys.dropDuplicates(["_mix_key"]).join(wanted, F.col("_mix_key") == F.col("_wanted_key")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)
