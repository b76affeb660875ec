"""Rider-day journeys: itineraries, chained trips and out-and-back pairs.

A rider-day is all trips sharing one ``user_day_code``.  Most rider-days
hold a handful of trips, but a service code can carry a large share of all
records, so nothing here puts a whole rider-day into one task unless its
size is known to be small:

* The deduplicated trips are checkpointed once, since the size count, the
  hot-key split and the ordered work all read them.
* Trips per code are counted first (partially aggregated, so a hot code
  costs one row per task).  Codes above both ``hot_rows`` trips and a
  small share of all trips are *hot*; there are few of them by
  construction, so their key table is broadcast and trips are split into
  ordinary and hot without a shuffle (:func:`split_hot`).
* Questions about rider-days of exactly ``n`` trips drop hot codes before
  any shuffle and run their ordered work on groups of ``n`` rows.
* Leg numbers for every rider-day use a window for ordinary groups.  Hot
  groups are cut into blocks that follow the trip order (see
  :func:`_block_key`); a block holds at most ``hot_rows`` trips of the
  group, per-block counts are prefix-summed over a small table of blocks,
  and each block numbers its own rows from that offset.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.codes import ANNUAL_PASS
from dockwise.functions.times import unplug_instant
from dockwise.operators.records import distinct_records, of_user_type
from dockwise.storage import materialize

HOT_ROWS = 100_000
LEG_COLUMNS = ("record_id", "idunplug_station", "idplug_station", "travel_time", "unplug_hourTime")


STATIONS = ("idunplug_station", "idplug_station")


def cohort_legs(movements: DataFrame, user_type: int | None = ANNUAL_PASS, order: str = "source",
                columns: Sequence[str] = STATIONS) -> DataFrame:
    """Distinct trips of a user type with ``columns`` and those needed to order them.

    ``order`` is 'source' (file_month, then line_no) or 'time' (unplug
    instant with unparseable times last, then source order).
    """
    by_time = order == "time"
    cols = list(dict.fromkeys(["file_month", "line_no", "user_day_code", *columns, *["unplug_hourTime"] * by_time]))
    trips = distinct_records(of_user_type(movements, user_type), cols)
    if by_time:
        trips = trips.withColumn("_t", unplug_instant("unplug_hourTime"))
        if "unplug_hourTime" not in columns:
            trips = trips.drop("unplug_hourTime")
    elif order != "source":
        raise ValueError(f"order must be 'source' or 'time', not {order!r}")
    return trips


def order_columns(order: str) -> list[Column]:
    source = [F.col("file_month"), F.col("line_no"), F.col("record_id")]
    return ([F.col("_t").asc_nulls_last()] if order == "time" else []) + source


def _block_key(order: str, block_rows: int) -> dict[str, Column]:
    """Block columns that sort in trip order; a block spans at most ``block_rows`` line numbers of a month."""
    # Unparseable times sort last; the stand-in keeps the join key non-null.
    stand_in = F.coalesce(F.col("_t"), F.timestamp_seconds(F.lit(0)))
    lead = {"_tnull": F.col("_t").isNull(), "_tb": stand_in} if order == "time" else {}
    return {**lead, "_fm": F.col("file_month"), "_lb": F.floor(F.col("line_no") / F.lit(block_rows))}


def sizes(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    return trips.groupBy(*by).agg(F.count("*").cast("int").alias("n_legs"))


# A group is hot when it holds more than this share of all trips (and more than
# ``hot_rows``); fewer than 1 / HOT_SHARE groups can qualify.
HOT_SHARE = 1e-5


def split_hot(trips: DataFrame, by: Sequence[str], hot_rows: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(group sizes, trips of ordinary groups, trips of hot groups with ``n_legs``).

    Hot groups exceed both ``hot_rows`` and ``HOT_SHARE`` of all trips, so
    there are fewer than ``1 / HOT_SHARE`` of them: their key table is
    broadcast with a proven bound, and splitting the trips needs no
    shuffle.  Ordinary groups are then at most that share of the data each.
    """
    n = sizes(trips, list(by))
    total = n.agg(F.sum("n_legs")).scalar()
    cap = F.greatest(F.lit(hot_rows).cast("double"), total.cast("double") * F.lit(HOT_SHARE))
    hot = F.broadcast(n.where(F.col("n_legs") > cap))
    return n, trips.join(hot, list(by), "left_anti"), trips.join(hot, list(by))


def of_size(trips: DataFrame, by: Sequence[str], n: int | Sequence[int], order: str,
            hot_rows: int = HOT_ROWS) -> DataFrame:
    """Trips of groups with exactly ``n`` trips (or any size in ``n``), numbered in order (``leg``)."""
    return of_size_with_sizes(trips, by, n, order, hot_rows)[0]


def of_size_with_sizes(trips: DataFrame, by: Sequence[str], n: int | Sequence[int], order: str,
                       hot_rows: int = HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """(numbered trips of groups of the wanted sizes, size of every group).

    Hot groups are larger than any size asked for, so they are dropped
    before the shuffle; the join and window then see only ordinary groups.
    """
    wanted = [n] if isinstance(n, int) else list(n)
    hot_rows = max(hot_rows, *wanted)
    n_all, cold, _ = split_hot(materialize(trips), by, hot_rows)
    members = cold.join(n_all.where(F.col("n_legs").isin(wanted)), list(by))
    w = Window.partitionBy(*by).orderBy(*order_columns(order))
    return members.withColumn("leg", F.row_number().over(w).cast("int")), n_all


def numbered(trips: DataFrame, by: Sequence[str] = ("user_day_code",), order: str = "source",
             hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every trip with ``leg`` (1-based position in its group) and ``n_legs``, skew-safe.

    Ordinary groups form one window partition each.  Hot groups are
    numbered per block (see :func:`_block_key`), starting from the count of
    their earlier blocks, a prefix sum over a table with one row per block.
    """
    by = list(by)
    n_all, cold, hot = split_hot(materialize(trips), by, hot_rows)
    w = Window.partitionBy(*by).orderBy(*order_columns(order))
    small = cold.join(n_all, by).withColumn("leg", F.row_number().over(w).cast("int"))

    key = _block_key(order, hot_rows)
    names = list(key)
    blocked = hot.select("*", *[c.alias(k) for k, c in key.items()])
    blocks = blocked.groupBy(*by, *names).agg(F.count("*").alias("_cnt"))
    prior = Window.partitionBy(*by).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*by, *names, F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_off"))
    in_block = Window.partitionBy(*by, *names).orderBy(*order_columns(order))
    big = (blocked.join(offsets, [*by, *names])
           .withColumn("leg", (F.col("_off") + F.row_number().over(in_block)).cast("int"))
           .drop(*names, "_off"))
    return small.unionByName(big)


def rider_day_itineraries(movements: DataFrame, user_type: int = ANNUAL_PASS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per leg of every rider-day of a user type, in source order."""
    legs = numbered(cohort_legs(movements, user_type, columns=LEG_COLUMNS), order="source", hot_rows=hot_rows)
    return legs.select("user_day_code", "leg", "n_legs", *LEG_COLUMNS)


def rider_days_with_n_trips(movements: DataFrame, n: int = 2, user_type: int = ANNUAL_PASS) -> DataFrame:
    """The itinerary rows of rider-days with exactly ``n`` trips."""
    legs = of_size(cohort_legs(movements, user_type, columns=LEG_COLUMNS), ["user_day_code"], n, "source")
    return legs.select("user_day_code", "leg", "n_legs", *LEG_COLUMNS)


def _eq(a: Column, b: Column) -> Column:
    """Station equality where a null never matches."""
    return a.isNotNull() & b.isNotNull() & (a == b)


def chained_rider_days(movements: DataFrame, user_type: int = ANNUAL_PASS, order: str = "source") -> DataFrame:
    """Rider-days of exactly two trips where the second starts where the first ended."""
    legs = of_size(cohort_legs(movements, user_type, order), ["user_day_code"], 2, order)
    pair = legs.groupBy("user_day_code").agg(
        F.max(F.when(F.col("leg") == 1, F.struct("idunplug_station", "idplug_station"))).alias("a"),
        F.max(F.when(F.col("leg") == 2, F.struct("idunplug_station", "idplug_station"))).alias("b"),
    )
    return pair.where(_eq(F.col("b.idunplug_station"), F.col("a.idplug_station"))).select(
        "user_day_code", F.col("a.idunplug_station").alias("origin_id"), F.col("a.idplug_station").alias("via_id"),
        F.col("b.idplug_station").alias("dest_id"))


def _reversal_flags(legs: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order_columns(order))
    nxt_o, nxt_d = F.lead("idunplug_station").over(w), F.lead("idplug_station").over(w)
    return legs.withColumn("_rev", _eq(nxt_o, F.col("idplug_station")) & _eq(nxt_d, F.col("idunplug_station")))


def round_trip_rider_days(movements: DataFrame, user_type: int = ANNUAL_PASS, n: int = 4,
                          order: str = "source") -> DataFrame:
    """Rider-days of exactly ``n`` trips with an adjacent out-and-back pair (A to B, then B to A)."""
    legs = of_size(cohort_legs(movements, user_type, order), ["user_day_code"], n, order)
    flagged = _reversal_flags(legs, ["user_day_code"], order)
    return flagged.groupBy("user_day_code").agg(F.bool_or("_rev").alias("_any")).where("_any").select("user_day_code")


def journey_patterns_report(movements: DataFrame, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Per export month: rider-days of the cohort, those of two chained trips and of four with a reversal.

    Here a rider-day is a code within one export month, ordered by line_no.
    """
    trips = cohort_legs(movements, user_type)
    by = ["file_month", "user_day_code"]
    members, n_all = of_size_with_sizes(trips, by, (2, 4), "source")
    per_month = n_all.groupBy("file_month").agg(F.count("*").alias("n_rider_days"))
    w = Window.partitionBy(*by).orderBy(*order_columns("source"))
    flagged = members.withColumn("_prev_d", F.lag("idplug_station").over(w))
    flagged = _reversal_flags(flagged, by, "source")
    per_day = flagged.groupBy(*by).agg(
        F.max("n_legs").alias("n_legs"),
        F.bool_or(_eq(F.col("_prev_d"), F.col("idunplug_station"))).alias("_chained"),
        F.bool_or("_rev").alias("_rev"),
    )
    patterns = per_day.groupBy("file_month").agg(
        F.count_if((F.col("n_legs") == 2) & F.col("_chained")).alias("n_chained"),
        F.count_if((F.col("n_legs") == 4) & F.col("_rev")).alias("n_round_trip"),
    )
    out = per_month.join(patterns, "file_month", "left")
    return out.select("file_month", "n_rider_days", F.coalesce("n_chained", F.lit(0)).alias("n_chained"),
                      F.coalesce("n_round_trip", F.lit(0)).alias("n_round_trip"))


def _longest_chains(legs: DataFrame) -> DataFrame:
    """The result of :func:`rider_day_chain_lengths` from legs that know the run (``_run``) they belong to."""
    runs = legs.groupBy("user_day_code", "_run").agg(
        F.count("*").cast("int").alias("_len"),
        F.min_by("idunplug_station", "leg").alias("_first_o"), F.max_by("idplug_station", "leg").alias("_last_d"))
    # The longest run, and of equally long ones one that closes a loop, as one number.
    loop = F.coalesce(_eq(F.col("_last_d"), F.col("_first_o")), F.lit(False)).cast("bigint")
    best = runs.groupBy("user_day_code").agg(F.sum("_len").alias("n_trips"), F.max(F.col("_len") * F.lit(2).cast("bigint") + loop).alias("_b"))
    return best.select("user_day_code", "n_trips", F.shiftright("_b", 1).cast("int").alias("longest_chain"),
                       (F.col("_b") % 2 == 1).alias("closes_loop"))


def _hot_chain_legs(movements: DataFrame, user_type: int | None, hot_rows: int) -> DataFrame:
    """Legs with their runs, for rider-days too large for one task.

    Legs are numbered first (skew-safe); the previous leg of each trip is
    then found by an equi-join on (code, leg - 1), and a run starts at every
    leg that does not continue the previous one.  The start of each leg's
    run is a prefix maximum, computed within blocks of ``hot_rows`` legs plus
    a carry from the preceding blocks.
    """
    legs = materialize(numbered(cohort_legs(movements, user_type), hot_rows=hot_rows).select(
        "user_day_code", "leg", "idunplug_station", "idplug_station"))
    prev = legs.select("user_day_code", (F.col("leg") + 1).alias("leg"), F.col("idplug_station").alias("_pd"))
    linked = legs.join(prev, ["user_day_code", "leg"], "left")
    starts = linked.withColumn("_start", F.when(~_eq(F.col("_pd"), F.col("idunplug_station")), F.col("leg")))
    starts = starts.withColumn("_blk", F.floor((F.col("leg") - 1) / F.lit(hot_rows)))
    in_block = (Window.partitionBy("user_day_code", "_blk").orderBy("leg")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = starts.withColumn("_run_local", F.max("_start").over(in_block))
    block_max = local.groupBy("user_day_code", "_blk").agg(F.max("_start").alias("_bm"))
    carry_w = Window.partitionBy("user_day_code").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("user_day_code", "_blk", F.max("_bm").over(carry_w).alias("_carry"))
    return local.join(carry, ["user_day_code", "_blk"]).withColumn("_run", F.coalesce("_run_local", "_carry"))


def rider_day_chain_lengths(movements: DataFrame, user_type: int = ANNUAL_PASS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per rider-day: trips, the longest run of chained consecutive trips and whether such a run closes a loop.

    The trips of an ordinary rider-day move once, to the task that removes
    copies, orders them and finds the runs.  Rider-days are told apart by a
    count of stored rows per hashed code, which is small to shuffle; those
    with more than ``hot_rows`` and ``HOT_SHARE`` of all rows are cut into
    blocks instead, so no task holds a whole one of them.
    """
    cohort = of_user_type(movements, user_type).withColumn("_code", F.xxhash64("user_day_code"))
    rows = cohort.groupBy("_code").agg(F.count("*").alias("_n"))
    cap = F.greatest(F.lit(hot_rows).cast("double"), rows.agg(F.sum("_n")).scalar().cast("double") * F.lit(HOT_SHARE))
    hot = materialize(rows.where(F.col("_n") > cap).select("_code"))

    columns = ["record_id", "file_month", "line_no", "user_day_code", *STATIONS]
    ordinary = cohort.join(F.broadcast(hot), "_code", "left_anti").select(*columns).repartition("user_day_code").distinct()
    w = Window.partitionBy("user_day_code").orderBy(*order_columns("source"))
    legs = ordinary.select("user_day_code", *STATIONS, F.row_number().over(w).alias("leg"),
                           (~_eq(F.lag("idplug_station").over(w), F.col("idunplug_station"))).cast("int").alias("_new"))
    so_far = Window.partitionBy("user_day_code").orderBy("leg").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chains = _longest_chains(legs.withColumn("_run", F.sum("_new").over(so_far)))
    if hot.isEmpty():
        return chains
    large = cohort.join(F.broadcast(hot), "_code", "left_semi").drop("_code")
    return chains.unionByName(_longest_chains(_hot_chain_legs(large, user_type, hot_rows)))


def rider_day_durations(movements: DataFrame, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Per rider-day of a user type: trips, seconds ridden (trips of 1 s to a day) and first and last unplug instants.

    Plain partial aggregates per code, so a hot code costs one row per task.
    """
    trips = distinct_records(of_user_type(movements, user_type).select(
        "record_id", "user_day_code", "travel_time", "unplug_hourTime"), ["user_day_code", "travel_time",
                                                                           "unplug_hourTime"])
    t = unplug_instant("unplug_hourTime")
    return trips.groupBy("user_day_code").agg(
        F.count("*").alias("n_trips"),
        F.coalesce(F.sum(F.when(F.col("travel_time").between(1, 86400), F.col("travel_time"))), F.lit(0))
        .cast("bigint").alias("riding_seconds"),
        F.min(t).alias("first_unplug"), F.max(t).alias("last_unplug"),
    )
