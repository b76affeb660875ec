"""Station graphs: weighted PageRank of the trip flow and connected areas of busy routes.

Both are iterative DataFrame jobs over edge lists whose size is bounded by
the station pairs of the network.  Every few iterations the working table
is checkpointed to the session's checkpoint folder, which cuts the lineage
(so a lost executor recomputes one step, not the whole history) and keeps
the plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators.components import connected_components
from dockwise.operators.records import distinct_records, of_user_type
from dockwise.storage import materialize


def route_weights(movements: DataFrame, user_type: int | None = ANNUAL_PASS) -> DataFrame:
    """Distinct trips of a user type per (src, dst), trips without a destination included.

    Only these counts are checkpointed for reuse: at most one row per pair of stations.
    """
    trips = distinct_records(of_user_type(movements, user_type), ["idunplug_station", "idplug_station"])
    return materialize(trips.groupBy(
        F.col("idunplug_station").alias("src"), F.col("idplug_station").alias("dst")).agg(
        F.count("*").cast("double").alias("weight")))


def station_nodes(routes: DataFrame) -> DataFrame:
    """Every station id seen as an origin or a destination."""
    ids = routes.select(F.explode(F.array("src", "dst")).alias("station_id"))
    return ids.where(F.col("station_id").isNotNull()).distinct()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             steps_per_cut: int = 10) -> DataFrame:
    """Weighted PageRank by power iteration.

    Each node passes ``damping`` of its rank to its successors in proportion
    to edge weight; nodes without outgoing edges spread theirs evenly; the
    rest teleports uniformly.  A step reads the previous ranks once: every
    node emits its weighted shares plus a zero-valued message to itself
    (carrying its rank as dangling mass when it has no successor), and one
    aggregation per node sums them; the total dangling mass is a window sum
    over the node table, which is bounded by the network size.  Iteration
    stops once no rank moves by more than ``tol`` relative over a block of
    ``steps_per_cut`` steps, each block ending in a checkpoint.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = materialize(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")))
    ranks = materialize(nodes.select("station_id", F.lit(1.0 / n).alias("rank")))
    everyone = Window.partitionBy()
    while True:
        start = ranks
        for _ in range(steps_per_cut):
            joined = ranks.join(links, ranks["station_id"] == links["src"], "left")
            msgs = joined.select(F.inline(F.array(
                F.struct(F.col("dst").alias("id"), (F.col("rank") * F.col("p")).alias("c"),
                         F.lit(0.0).alias("dg")),
                F.struct(F.col("station_id").alias("id"), F.lit(0.0).alias("c"),
                         F.when(F.col("dst").isNull(), F.col("rank")).otherwise(0.0).alias("dg")),
            ))).where(F.col("id").isNotNull())
            summed = msgs.groupBy("id").agg(F.sum("c").alias("c"), F.sum("dg").alias("dg"))
            ranks = summed.select(
                F.col("id").alias("station_id"),
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("c") + F.sum("dg").over(everyone) / F.lit(n)))
                .alias("rank"))
        ranks = materialize(ranks)
        moved = (ranks.join(start.withColumnRenamed("rank", "_old"), "station_id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old"))).first()[0])
        if moved is None or moved < tol:
            return ranks


def station_pagerank(movements: DataFrame, user_type: int = ANNUAL_PASS, damping: float = 0.85) -> DataFrame:
    """PageRank of stations in the trip flow graph of a user type, edges weighted by trips."""
    routes = route_weights(movements, user_type)
    return pagerank(station_nodes(routes), routes.where(F.col("dst").isNotNull()), damping)


def route_graph_components(movements: DataFrame, min_trips: int = 200) -> DataFrame:
    """Connected areas of stations linked by routes with at least ``min_trips`` trips counting both directions."""
    routes = route_weights(movements, None)
    pair = routes.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
    links = pair.groupBy("a", "b").agg(F.sum("weight").alias("w")).where(F.col("w") >= F.lit(min_trips))
    found = connected_components(links).withColumnRenamed("node", "station_id")
    return station_nodes(routes).join(found, "station_id", "left").select(
        "station_id", F.coalesce("component", "station_id").alias("component"))
