import pytest
from pyspark.sql import functions as F

from dockwise import tables
from dockwise.operators import journeys
from tests import golden


def codes(df, col="user_day_code"):
    return sorted(r[col] for r in df.select(col).collect())


def test_rider_days_of_n_trips(spark):
    m = golden.movements(spark, months=("201901",))
    assert codes(journeys.rider_days_with_n_trips(m, 2).select("user_day_code").distinct()) == ["A", "B"]
    assert codes(journeys.rider_days_with_n_trips(m, 4).select("user_day_code").distinct()) == ["C", "D"]


def test_chained_in_source_and_time_order(spark):
    m = golden.movements(spark, months=("201901",))
    assert codes(journeys.chained_rider_days(m)) == ["A"]
    assert codes(journeys.chained_rider_days(m, order="time")) == ["A", "B"]
    row = journeys.chained_rider_days(m).collect()[0]
    assert (row.origin_id, row.via_id, row.dest_id) == (5, 2, 34)


def test_round_trips(spark):
    assert codes(journeys.round_trip_rider_days(golden.movements(spark, months=("201901",)))) == ["C"]
    assert codes(journeys.round_trip_rider_days(golden.movements(spark))) == ["C", "J"]


def test_chain_lengths(spark):
    got = {r.user_day_code: (r.n_trips, r.longest_chain, r.closes_loop)
           for r in journeys.rider_day_chain_lengths(golden.movements(spark)).collect()}
    assert got["A"] == (2, 2, False)
    assert got["C"] == (4, 2, True)
    assert got["E"] == (3, 3, True)
    assert got["J"] == (4, 3, False)


def test_itinerary_legs_follow_source_order(spark):
    legs = journeys.rider_day_itineraries(golden.movements(spark))
    b = [(r.leg, r.idunplug_station) for r in legs.where("user_day_code = 'B'").orderBy("leg").collect()]
    assert b == [(1, 57), (2, 34)]
    assert legs.count() == 19  # 15 January and 4 June annual-pass trips; the copy counts once
    assert legs.select("record_id").distinct().count() == legs.count()


@pytest.mark.parametrize("hot_rows", [1, 3, 50])
def test_hot_groups_number_like_a_plain_window(spark, sf001, hot_rows):
    """Cutting large rider-days into blocks gives the same legs as one window per rider-day."""
    from pyspark.sql import Window

    m = tables.movements(spark, sf001)
    got = journeys.rider_day_itineraries(m, user_type=3, hot_rows=hot_rows)
    trips = journeys.cohort_legs(m, 3)
    w = Window.partitionBy("user_day_code").orderBy("file_month", "line_no", "record_id")
    want = trips.select("record_id", F.row_number().over(w).alias("leg"),
                        F.count("*").over(Window.partitionBy("user_day_code")).alias("n_legs"))
    a = sorted(map(tuple, got.select("record_id", "leg", "n_legs").collect()))
    b = sorted(map(tuple, want.collect()))
    assert a == b
    assert max(r[2] for r in a) > 1000  # the service code is one large rider-day


@pytest.mark.parametrize("hot_rows", [2, 7])
def test_hot_chain_lengths_match(spark, sf001, hot_rows):
    m = tables.movements(spark, sf001)
    a = journeys.rider_day_chain_lengths(m, user_type=3, hot_rows=hot_rows).collect()
    b = journeys.rider_day_chain_lengths(m, user_type=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_time_order_blocks(spark, sf001):
    m = tables.movements(spark, sf001)
    trips = journeys.cohort_legs(m, 3, order="time")
    a = journeys.numbered(trips, order="time", hot_rows=5).select("record_id", "leg").collect()
    b = journeys.numbered(trips, order="time").select("record_id", "leg").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_journey_patterns_report_on_golden_trips(spark):
    got = {r.file_month: (r.n_rider_days, r.n_chained, r.n_round_trip)
           for r in journeys.journey_patterns_report(golden.movements(spark)).collect()}
    assert got == {"201901": (5, 1, 1), "201906": (1, 0, 1)}


def test_ordinary_chains_move_each_trip_once(spark):
    """Copies, order and runs of a rider-day are settled in the task that its trips move to."""
    chains = journeys.rider_day_chain_lengths(golden.movements(spark))
    assert chains._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
