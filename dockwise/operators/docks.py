"""What happens at single docks: bikes followed from dock to dock, and docks that nobody uses.

A dock is a base of a known station.  A trip departs from one dock and arrives
at another ``travel_time`` seconds later; trips without a readable time do
neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.times import unplug_instant
from dockwise.operators.records import distinct_records
from dockwise.operators.sequences import running_sum, with_previous
from dockwise.storage import write_table

UNKNOWN_STATION = 0


def dock_uses(movements: DataFrame) -> DataFrame:
    """(station_id, base, ts, day, departs, file_month, line_no, record_id): every departure and arrival at a dock."""
    trips = distinct_records(movements, ["file_month", "line_no", "idunplug_station", "idunplug_base", "idplug_station",
                                         "idplug_base", "travel_time", "unplug_hourTime"])
    # The time comes out of a generator, so that filters on it don't parse it again.
    timed = trips.select("*", F.inline(F.array(F.struct(unplug_instant("unplug_hourTime").alias("_start")))))
    end = F.when(F.col("travel_time") > 0, F.timestamp_add("SECOND", F.col("travel_time"), F.col("_start")))
    uses = F.array(*[F.struct(F.col(f"{side}_station").alias("station_id"), F.col(f"{side}_base").alias("base"), ts.alias("ts"),
                              F.lit(departs).alias("departs")) for side, ts, departs in (
        ("idunplug", F.col("_start"), 1), ("idplug", end, 0))])
    return timed.select("file_month", "line_no", "record_id", F.inline(uses)).withColumn("day", F.date_trunc("day", "ts")).where(
        F.col("day").isNotNull() & F.col("base").isNotNull() & (F.col("station_id") != UNKNOWN_STATION))


def bike_traces(movements: DataFrame) -> DataFrame:
    """Every trip with the trace of its bike: the first trip's record_id, the place in the trace and the rest before it.

    A departure directly after an arrival at the same dock is the same bike.
    Each such trip first knows the trip before it only; then all look up what
    their predecessor knows, again and again.  That doubles the known part each
    time, so a trace of n trips takes about log2(n) rounds of one join.  Trips
    that know their whole trace are only looked up from then on, and first
    trips take no part at all.
    """
    order = ["ts", "departs", "file_month", "line_no"]
    # Dealt out here, the uses are worked out once for all that with_previous does with them.
    uses = dock_uses(movements).repartition("station_id", "base", "day")
    linked = with_previous(uses, ["station_id", "base"], "day", order, ["departs", "record_id", "ts"])
    links = write_table(linked.where((F.col("departs") == 1) & (F.col("prev_departs") == 0)).select(
        "record_id", F.col("prev_record_id").alias("up"),
        F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1_000_000).alias("dwell_s")), "dock-links")
    followers = links.select(F.col("record_id").alias("up"), F.lit(False).alias("done")).distinct()
    known = write_table(links.join(followers, "up", "left").select(
        "record_id", F.coalesce("up", "record_id").alias("up"), F.when(F.col("up").isNull(), 0).otherwise(1).alias("hops"),
        F.coalesce("done", F.lit(True)).alias("done"), "dwell_s"), "traces", ["done"])
    done, rest = known.where("done"), known.where("not done")
    while rest.limit(1).count():
        above = done.unionByName(rest).select(
            F.col("record_id").alias("up"), F.col("up").alias("_up"), F.col("hops").alias("_hops"), F.col("done").alias("_done"))
        known = write_table(rest.join(above, "up").select(
            "record_id", F.col("_up").alias("up"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_done").alias("done"), "dwell_s"),
            "traces", ["done"])
        done, rest = done.unionByName(known.where("done")), known.where("not done")
    return distinct_records(movements, []).join(done, "record_id", "left").select(
        "record_id", F.coalesce("up", "record_id").alias("trace_id"), (F.coalesce("hops", F.lit(0)) + 1).cast("int").alias("leg"),
        F.col("dwell_s").cast("bigint").alias("dwell_s"))


def idle_docks(movements: DataFrame) -> DataFrame:
    """Per dock, the stretch without use during which its station's other docks were used most.

    ``chance`` says how likely a working dock is passed over so often in a row,
    when riders pick docks as they did before.

    The uses themselves are gone through once, by station and day, and leave one
    row per dock and day.  Stretches over midnight are found from those rows.
    """
    days = write_table(_dock_days(dock_uses(movements)), "dock-days").withColumn("year", F.date_trunc("year", "day"))
    station_days = running_sum(days.groupBy("station_id", "year", "day").agg(F.sum("n").alias("_n")), ["station_id"], "year", ["day"],
                               F.col("_n"), "_upto").select("station_id", "day", (F.col("_upto") - F.col("_n")).alias("_before"))
    counted = days.join(station_days, ["station_id", "day"]).select(
        "station_id", "base", "year", "day", "n", "longest", "first", "last",
        (F.col("_before") + F.col("others_at_first")).alias("before_first"), (F.col("_before") + F.col("so_far_at_last")).alias("upto_last"))
    linked = with_previous(counted, ["station_id", "base"], "year", ["day"], ["last", "upto_last"])
    overnight = F.when(F.col("prev_last").isNotNull(), _stretch(
        F.col("before_first") - F.col("prev_upto_last"), F.col("prev_last"), F.col("first")))
    docks = linked.groupBy("station_id", "base").agg(
        F.sum("n").alias("n_uses"), F.max(F.greatest("longest", overnight)).alias("longest"),
        F.max("last").alias("last"), F.max("upto_last").alias("upto_last"))
    station = Window.partitionBy("station_id")
    totals = docks.withColumn("station_uses", F.sum("n_uses").over(station)).withColumn("station_last", F.max("last").over(station))
    since_last = _stretch(F.col("station_uses") - F.col("upto_last"), F.col("last"), F.col("station_last"))
    missed = F.col("stretch.missed")
    return totals.withColumn("stretch", F.greatest("longest", since_last)).select(
        "station_id", "base", "n_uses", F.col("stretch.since").alias("idle_from"), F.col("stretch.upto").alias("idle_to"),
        missed.alias("missed_uses"),
        F.when(missed == 0, 1.0).otherwise(F.pow(1 - F.col("n_uses") / F.col("station_uses"), missed)).alias("chance"))


def _stretch(missed: Column, since: Column, upto: Column) -> Column:
    """A time without use; the greatest has the most missed uses and, of those, the earliest start."""
    return F.struct(missed.alias("missed"), (-F.unix_micros(since)).alias("earliness"), since.alias("since"), upto.alias("upto"))


def _dock_days(uses: DataFrame) -> DataFrame:
    """One row per dock and day: its uses, the first and last of them, and the longest stretch between two.

    ``so_far`` counts the day's uses of the whole station up to and including a
    time, ``others`` those of its other docks.  Uses at the same time count
    together.  Both only grow, so the first use has the least and the last the most.
    """
    station_day = Window.partitionBy("station_id", "day").orderBy("ts")
    dock_day = Window.partitionBy("station_id", "base", "day").orderBy("ts")
    seen = uses.select("station_id", "base", "day", "ts", F.count("*").over(station_day).alias("so_far")).withColumn(
        "others", F.col("so_far") - F.count("*").over(dock_day))
    between = F.when(F.col("prev_ts") < F.col("ts"), _stretch(F.col("others") - F.col("prev_others"), F.col("prev_ts"), F.col("ts")))
    return seen.select("*", *[F.lag(c).over(dock_day).alias(f"prev_{c}") for c in ("ts", "others")]).groupBy("station_id", "base", "day").agg(
        F.count("*").alias("n"), F.min("ts").alias("first"), F.min("others").alias("others_at_first"),
        F.max("ts").alias("last"), F.max("so_far").alias("so_far_at_last"), F.max(between).alias("longest"))
