"""Connected components of an undirected graph given as a table of links.

Every round rewires the links towards the smallest id each node can see:
first a node's larger neighbours are linked to its smallest neighbour, then
its smaller neighbours are.  A component turns into a star around its
smallest id after a number of rounds that grows with the logarithm of its
size, so long chains need no more than a few rounds.  Minimums are partially
aggregated and joined back, so no node's neighbourhood is gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.storage import materialize


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest id among the node and its neighbours."""
    nearest = _nearest(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    larger = links.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return larger.join(nearest, "u").select(F.col("w").alias("u"), F.least("u", "m").alias("v"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = _nearest(links)
    moved = links.join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where(F.col("u") != F.col("v")).unionByName(nearest.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another one; ``component`` is its smallest id.

    Links may repeat, run in either direction or join a node to itself; links
    with a null end are ignored.  Rounds go on until no link moves.
    """
    now = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        now = materialize(_link_smaller(_link_larger(now).distinct()).distinct())
