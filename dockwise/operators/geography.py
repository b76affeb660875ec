"""Where stations are, how far trips go, and which station with a bike is nearest.

Published coordinates are text of varying precision.  A station's latitude and
longitude are each the most precise number it was ever listed with, of those
the latest.  Distances are great circles on a sphere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.operators.asof import asof_latest
from dockwise.operators.records import distinct_records
from dockwise.operators.stations import latest_entries
from dockwise.storage import materialize

EARTH_RADIUS_KM = 6371.0
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def station_coordinates(snapshots: DataFrame, key: str = "id") -> DataFrame:
    """(key, lat, lon) in degrees per station ``id`` or ``number``; null where no plain number was published."""
    entries = snapshots.select("_id", F.posexplode("stations").alias("pos", "e"))

    def most_precise(field: str) -> Column:
        text = F.trim(F.col(f"e.{field}"))
        digits = F.length(F.regexp_extract(text, r"\.([0-9]+)$", 1))
        # Snapshot ids are ISO times, so they sort by time.
        rank = F.when(text.rlike(PLAIN_NUMBER), F.struct(digits, F.col("_id"), F.col("pos")))
        return F.max_by(text, rank).cast("double")

    return entries.where(F.col(f"e.{key}").isNotNull()).groupBy(F.col(f"e.{key}").alias(key)).agg(
        most_precise("latitude").alias("lat"), most_precise("longitude").alias("lon"))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two points given in degrees (haversine formula)."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = (F.pow(F.sin((b - a) / 2), F.lit(2))
         + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), F.lit(2)))
    # Rounding can lift h above 1 for opposite points.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(h > 1, 1.0).otherwise(F.sqrt(h)))


def _located(df: DataFrame, places: DataFrame, key: str, column: str, end: str) -> DataFrame:
    """Adds ``lat_<end>`` and ``lon_<end>`` of the station in ``column``."""
    found = places.select(F.col(key).alias(column), F.col("lat").alias(f"lat_{end}"), F.col("lon").alias(f"lon_{end}"))
    return df.join(found, column, "left")


def trip_distances(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per export month and user type: trips, those with a distance, their kilometres and the implied speed.

    Trips are counted per route first, so distances are worked out once per
    route and only that small table is joined.  The speed is that of trips
    between different stations that took 1 second to a day.
    """
    ends = ["idunplug_station", "idplug_station"]
    trips = distinct_records(movements, ["file_month", "user_type", *ends, "travel_time"])
    timed = F.col("travel_time").between(1, 86400)
    routes = trips.groupBy("file_month", "user_type", *ends).agg(
        F.count("*").alias("n"), F.count_if(timed).alias("timed"), F.sum(F.when(timed, F.col("travel_time"))).alias("seconds"))
    places = station_coordinates(snapshots)
    routes = _located(_located(routes, places, "id", ends[0], "a"), places, "id", ends[1], "b")
    km = F.col("km")
    moved = km.isNotNull() & (F.col(ends[0]) != F.col(ends[1]))
    return routes.withColumn("km", distance_km("lat_a", "lon_a", "lat_b", "lon_b")).groupBy("file_month", "user_type").agg(
        F.sum("n").alias("n_trips"),
        F.coalesce(F.sum(F.when(km.isNotNull(), F.col("n"))), F.lit(0)).alias("n_measured"),
        F.coalesce(F.sum(km * F.col("n")), F.lit(0.0)).alias("total_km"),
        F.try_divide(F.sum(F.when(moved, km * F.col("timed"))) * 3600, F.sum(F.when(moved, F.col("seconds")))).alias(
            "speed_kmh"))


def nearest_with_bike(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each request, the nearest station that had a bike in the snapshot that answers it.

    The station asked for is its own answer if it had one.  Only distinct
    pairs of an empty station and a snapshot are compared with the stations of
    that snapshot, however many requests there are.
    """
    entries = materialize(latest_entries(snapshots, ["dock_bikes"], extra=()))
    asked = materialize(asof_latest(requests.select("request_id", "number", "at_ts"), entries, ["number"], "at_ts",
                                    "snapshot_ts", ["_id", "dock_bikes"]))
    has_bike = F.coalesce(F.col("dock_bikes") > 0, F.lit(False))
    places = station_coordinates(snapshots, "number")
    empty = asked.where(F.col("_id").isNotNull() & ~has_bike).select("_id", "number").distinct()
    stocked = entries.where(has_bike).select("_id", F.col("number").alias("other"), F.col("dock_bikes").alias("bikes"))
    pairs = _located(empty, places, "number", "number", "a").join(
        _located(stocked, places, "number", "other", "b"), "_id").withColumn(
        "km", distance_km("lat_a", "lon_a", "lat_b", "lon_b")).where(F.col("km").isNotNull())
    nearest = pairs.groupBy("_id", "number").agg(F.min(F.struct("km", "other", "bikes")).alias("best"))
    return asked.join(nearest, ["_id", "number"], "left").select(
        "request_id", "number", "snapshot_ts",
        F.when(has_bike, F.col("number")).otherwise(F.col("best.other")).alias("nearest_number"),
        F.when(has_bike, F.lit(0.0)).otherwise(F.col("best.km")).alias("distance_km"),
        F.when(has_bike, F.col("dock_bikes")).otherwise(F.col("best.bikes")).alias("dock_bikes"))
