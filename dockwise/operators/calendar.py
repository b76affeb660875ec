"""Questions about when trips happened on the network's local calendar.

Local time is the strictly parsed unplug instant shown in the network's
zone; records whose time text carries no valid instant are left out of
these counts (they are reported by the quality report instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.times import NETWORK_ZONE, local_wall_clock, time_text, unplug_instant, written_date, \
    written_hour
from dockwise.operators.records import distinct_records


def with_local_time(trips: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Add ``local_ts`` (TIMESTAMP_NTZ) from ``unplug_hourTime``; null when unparseable.

    The value comes out of a generator so that a later filter on it is not
    pushed below with the whole parse substituted into it (which would
    parse every record twice).
    """
    local = local_wall_clock(unplug_instant("unplug_hourTime"), zone)
    return trips.select("*", F.inline(F.array(F.struct(local.alias("local_ts")))))


def trip_date_hour(movements: DataFrame) -> DataFrame:
    """Per distinct record, the date and time of day as written (offset ignored)."""
    trips = distinct_records(movements, ["unplug_hourTime"])
    text = time_text("unplug_hourTime")
    return trips.select("record_id", written_date(text).alias("trip_date"), written_hour(text).alias("trip_hour"))


def trip_timestamp(movements: DataFrame) -> DataFrame:
    """Per distinct record, the unplug instant (null when the text does not qualify)."""
    trips = distinct_records(movements, ["unplug_hourTime"])
    return trips.select("record_id", unplug_instant("unplug_hourTime").alias("unplug_ts"))


def daily_trips_by_user_type(movements: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Trips per local day and user type."""
    trips = with_local_time(distinct_records(movements, ["user_type", "unplug_hourTime"]), zone)
    return (trips.where(F.col("local_ts").isNotNull())
            .groupBy(F.to_date("local_ts").alias("day"), "user_type").agg(F.count("*").alias("n_trips")))


def hourly_departure_profile(movements: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Trips per user type, local weekday (1 = Monday) and local hour."""
    trips = with_local_time(distinct_records(movements, ["user_type", "unplug_hourTime"]), zone)
    weekday = ((F.dayofweek("local_ts") + 5) % 7 + 1).cast("int")
    return (trips.where(F.col("local_ts").isNotNull())
            .groupBy("user_type", weekday.alias("weekday"), F.hour("local_ts").cast("int").alias("hour"))
            .agg(F.count("*").alias("n_trips")))


def station_flow_balance(movements: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Per station and local day: departures, arrivals and net gain.

    Each trip contributes a departure row and, when it has a destination, an
    arrival row; one aggregation over that stacked stream counts both, so
    there is a single shuffle instead of a join of two aggregates.
    """
    trips = with_local_time(distinct_records(movements, ["idunplug_station", "idplug_station", "unplug_hourTime"]),
                            zone).where(F.col("local_ts").isNotNull())
    legs = trips.select(
        F.to_date("local_ts").alias("day"),
        F.inline(F.array(
            F.struct(F.col("idunplug_station").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("idplug_station").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )),
    ).where(F.col("station_id").isNotNull())
    out = legs.groupBy("station_id", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))


def late_records_report(movements: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Per export month, records whose local trip month is earlier, later or equal."""
    trips = with_local_time(distinct_records(movements, ["file_month", "unplug_hourTime"]), zone)
    trip_month = F.date_format("local_ts", "yyyyMM")
    return trips.groupBy("file_month").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("local_ts").isNull()).alias("n_unparsed"),
        F.count_if(trip_month < F.col("file_month")).alias("n_earlier"),
        F.count_if(trip_month > F.col("file_month")).alias("n_later"),
        F.count_if(trip_month == F.col("file_month")).alias("n_on_time"),
    )


def station_net_flow_by_hour(movements: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Per station and local hour of day: departures, arrivals and net gain over all days.

    Shows at which hours a station tends to fill up or drain, the input to
    planning where rebalancing trucks go.  Arrivals are placed at the
    trip's unplug hour, as in :func:`station_flow_balance`.
    """
    trips = with_local_time(distinct_records(movements, ["idunplug_station", "idplug_station", "unplug_hourTime"]),
                            zone).where(F.col("local_ts").isNotNull())
    legs = trips.select(
        F.hour("local_ts").cast("int").alias("hour"),
        F.inline(F.array(
            F.struct(F.col("idunplug_station").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("idplug_station").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )),
    ).where(F.col("station_id").isNotNull())
    out = legs.groupBy("station_id", "hour").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))
