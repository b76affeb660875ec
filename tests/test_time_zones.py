"""Local-time and snapshot-time jobs give the same answers whatever the session time zone."""

import pytest

from dockwise.plans import stations, trips
from tests.compare import assert_same, duck

JOBS = [(trips, "daily_trips_by_user_type"), (trips, "hourly_departure_profile"), (trips, "late_records_report"),
        (trips, "station_flow_balance"), (stations, "snapshot_day_hour"), (stations, "bike_availability"),
        (stations, "empty_station_episodes"), (stations, "trip_origin_availability")]


@pytest.mark.parametrize("zone", ["Europe/Madrid", "Asia/Kolkata", "America/New_York"])
def test_session_zone_does_not_matter(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for mod, name in JOBS:
            assert_same(getattr(mod, name)(spark, sf001), duck(sf001, getattr(mod, name.upper() + "_SQL")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
