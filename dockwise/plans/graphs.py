"""Jobs over the station graph and approximate dashboard aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise import tables
from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators import chains, communities, graphs, sketches


def station_pagerank(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS, damping: float = 0.85) -> DataFrame:
    """PageRank of stations in the trip flow graph of a user type, edges weighted by trips."""
    return graphs.station_pagerank(tables.movements(spark, root), user_type, damping)


def route_graph_components(spark: SparkSession, root: str, min_trips: int = 200) -> DataFrame:
    """Connected areas of stations linked by routes with at least ``min_trips`` trips counting both directions."""
    return graphs.route_graph_components(tables.movements(spark, root), min_trips)


def approx_rider_days_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct rider-day codes per origin station (HyperLogLog++, relative error ``rsd``)."""
    return sketches.approx_rider_days_by_origin(tables.movements(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per user type, approximate duration quantiles over trips of 1 s to one day, with the exact trip count."""
    return sketches.approx_duration_quantiles(tables.movements(spark, root))


def approx_top_routes(spark: SparkSession, root: str, phi: float = 0.002) -> DataFrame:
    """Directed routes carrying at least ``phi`` of all trips with a destination."""
    return sketches.approx_top_routes(tables.movements(spark, root), phi)


def fastest_ride_chains(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """For stations that no trip links directly, the fastest way to ride between them with changes of bike."""
    return chains.fastest_ride_chains(tables.movements(spark, root), user_type)


def station_communities(spark: SparkSession, root: str, user_type: int = ANNUAL_PASS) -> DataFrame:
    """Stations in communities that exchange more trips among themselves than chance would give."""
    return communities.station_communities(tables.movements(spark, root), user_type)
