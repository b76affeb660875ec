"""Jobs that tell planners how far riders go, where bikes are missing and when stations fill or empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise import tables
from dockwise.ml import availability, clusters
from dockwise.operators import demand, geography, shifts, stations, trucks
from dockwise.plans._sql import DISTINCT_MOVEMENTS, LOCAL_TS
from dockwise.storage import materialize


def _places(key: str) -> str:
    """Coordinates per station key: the most precise plain number, of those the latest."""
    def best(field: str) -> str:
        text = f"trim(s.{field})"
        return (f"(SELECT arg_max({text}::DOUBLE, (length(regexp_extract({text}, '\\.([0-9]+)$', 1)), _id, pos)) "
                f"FROM listed l WHERE l.s.{key} = k.{key} AND regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?'))")
    return f"""listed AS (SELECT _id, unnest(stations) AS s, generate_subscripts(stations, 1) AS pos FROM station_snapshots),
places AS (SELECT k.{key}, {best("latitude")} AS lat, {best("longitude")} AS lon
           FROM (SELECT DISTINCT s.{key} AS {key} FROM listed WHERE s.{key} IS NOT NULL) k)"""


_KM = """2 * 6371.0 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
  + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))"""


def trip_distance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export month and user type, straight-line kilometres between the trips' stations and the implied speed."""
    return geography.trip_distances(tables.movements(spark, root), tables.snapshots(spark, root))


TRIP_DISTANCE_REPORT_SQL = f"""WITH {DISTINCT_MOVEMENTS}, {_places("id")},
t AS (SELECT m.*, {_KM} AS km, travel_time BETWEEN 1 AND 86400 AND idunplug_station <> idplug_station AS moved
      FROM m LEFT JOIN places a ON a.id = idunplug_station LEFT JOIN places b ON b.id = idplug_station)
SELECT file_month, user_type, count(*)::BIGINT AS n_trips, count(km)::BIGINT AS n_measured,
  coalesce(sum(km), 0)::DOUBLE AS total_km,
  (sum(km) FILTER (moved) * 3600 / sum(travel_time) FILTER (moved AND km IS NOT NULL))::DOUBLE AS speed_kmh
FROM t GROUP BY ALL"""


def nearest_station_with_bike(spark: SparkSession, root: str) -> DataFrame:
    """For each request, the nearest station with a bike at that time; the one asked for comes first."""
    return geography.nearest_with_bike(tables.availability_requests(spark, root), tables.snapshots(spark, root))


NEAREST_STATION_WITH_BIKE_SQL = f"""WITH {_places("number")},
latest AS (SELECT _id, _id::TIMESTAMP AS ts, s.number AS number, s.dock_bikes AS bikes FROM listed
           WHERE s.number IS NOT NULL QUALIFY row_number() OVER (PARTITION BY _id, s.number ORDER BY pos DESC) = 1),
asked AS (SELECT request_id, r.number, max(ts) AS ts FROM availability_requests r
          LEFT JOIN latest l ON l.number = r.number AND l.ts <= r.at_ts GROUP BY ALL),
options AS (SELECT request_id, l.number, l.bikes, CASE WHEN l.number = q.number THEN 0 ELSE {_KM} END AS km,
                   l.number = q.number AS own
            FROM asked q JOIN latest l ON l.ts = q.ts AND l.bikes > 0
            LEFT JOIN places a ON a.number = q.number LEFT JOIN places b ON b.number = l.number),
best AS (SELECT * FROM options WHERE km IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY own DESC, km, number) = 1)
SELECT request_id, q.number, q.ts AS snapshot_ts, best.number AS nearest_number, best.km::DOUBLE AS distance_km,
       best.bikes AS dock_bikes FROM asked q LEFT JOIN best USING (request_id)"""


def unmet_demand_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the hours it had no bike and the departures it lost in them."""
    return demand.unmet_demand(tables.movements(spark, root), tables.snapshots(spark, root))


UNMET_DEMAND_ESTIMATE_SQL = f"""WITH {DISTINCT_MOVEMENTS},
listed AS (SELECT DISTINCT ON (_id, s.id) _id::TIMESTAMP AS ts, s.id AS id, s.dock_bikes AS bikes FROM (
    SELECT _id, unnest(stations) AS s, generate_subscripts(stations, 1) AS pos FROM station_snapshots)
  WHERE s.id IS NOT NULL ORDER BY _id, s.id, pos DESC),
span AS (SELECT min(_id::TIMESTAMP) AS first, max(_id::TIMESTAMP) AS last FROM station_snapshots),
clock AS (SELECT unnest(generate_series(date_trunc('hour', first), date_trunc('hour', last), INTERVAL 1 HOUR)) AS h FROM span),
gaps AS (SELECT id, ts AS a, coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts), (SELECT last FROM span)) AS b, bikes
         FROM listed WHERE bikes IS NOT NULL),
shares AS (SELECT id, h, sum(epoch(least(b, h + INTERVAL 1 HOUR)) - epoch(greatest(a, h))) / 3600 AS share
           FROM gaps JOIN clock ON h < b AND h + INTERVAL 1 HOUR > a WHERE bikes = 0 AND a < b GROUP BY ALL),
trips AS (SELECT idunplug_station AS id, date_trunc('hour', {LOCAL_TS}) AS h, count(*) AS n FROM m WHERE user_type <> 3 GROUP BY ALL),
hours AS (SELECT s.id, c.h, coalesce(n, 0) AS n, coalesce(share, 0) AS share FROM (SELECT DISTINCT id FROM listed) s, clock c
          LEFT JOIN trips t ON t.id = s.id AND t.h = c.h LEFT JOIN shares e ON e.id = s.id AND e.h = c.h),
demand AS (SELECT id, hour(h) AS hh, coalesce(avg(n) FILTER (share = 0), 0) AS d, sum(share) AS share FROM hours GROUP BY ALL)
SELECT id AS station_id, sum(share)::DOUBLE AS empty_hours, sum(share * d)::DOUBLE AS lost_departures FROM demand GROUP BY ALL"""


def bike_availability_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2019, 6, 1)) -> DataFrame:
    """How likely each station has a bike at each snapshot from ``start``, from the snapshots before."""
    entries = materialize(stations.latest_entries(tables.snapshots(spark, root), ["dock_bikes"], extra=())
                          .where(F.col("dock_bikes").isNotNull()))
    earlier = F.to_date("snapshot_ts") < F.lit(start)
    return availability.forecast_availability(entries.where(earlier), entries.where(~earlier).drop("dock_bikes"))


def station_fill_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Stations in ``k`` groups by how full they are through the day."""
    return clusters.fill_clusters(stations.station_hourly_occupancy(tables.snapshots(spark, root)), k)


def demand_shift_dates(spark: SparkSession, root: str, alpha: float = 0.01) -> DataFrame:
    """Dates on which stations' daily departures moved to another level, with ``alpha`` as the false-alarm rate."""
    return shifts.demand_shifts(tables.movements(spark, root), alpha)


def rebalancing_truck_plan(spark: SparkSession, root: str, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Each day's truck moves from stations over ``high`` of their docks to those under ``low``, with least driving."""
    return trucks.truck_plan(tables.snapshots(spark, root), low, high)
