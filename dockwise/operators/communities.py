"""Groups of stations that exchange more trips among themselves than chance would give.

Trips are reduced to one link per pair of stations.  That table is bounded by
the network, not by the trips, and each task searches it from a start of its
own; the grouping with the highest modularity counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.codes import ANNUAL_PASS
from dockwise.operators.graphs import route_weights, station_nodes
from dockwise.operators.grouping import spread_groups
from dockwise.storage import materialize

STARTS = 32
# Smaller gains are rounding errors.
LEAST_GAIN = 1e-10


def modularity(links: np.ndarray, group: np.ndarray) -> float:
    """Share of ``links`` (both directions, adding up to 2) inside groups, less what chance would put there."""
    inside = links[group[:, None] == group[None, :]].sum() / 2
    return float(inside - (np.bincount(group, links.sum(axis=1)) ** 2).sum() / 4)


def _settle(links: np.ndarray, group: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move one node at a time to the group where it adds most, until no move helps."""
    n, group = len(links), group.copy()
    weight = links.sum(axis=1)
    total = np.bincount(group, weight, minlength=n)
    shared = links @ np.eye(n)[group]
    moved = True
    while moved:
        moved = False
        for v in rng.permutation(n):
            own = group[v]
            value = shared[v] - weight[v] * total / 2
            value[own] += weight[v] ** 2 / 2 - links[v, v]
            best = int(np.argmax(value))
            if value[best] > value[own] + LEAST_GAIN:
                group[v], moved = best, True
                total[own] -= weight[v]
                total[best] += weight[v]
                shared[:, own] -= links[:, v]
                shared[:, best] += links[:, v]
    return group


def group_nodes(links: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A grouping that neither moving a node nor joining two groups improves.

    Nodes are moved first, then whole groups as if they were nodes, in turn
    until modularity stays.
    """
    group, before = _settle(links, np.arange(len(links)), rng), -np.inf
    while modularity(links, group) > before + LEAST_GAIN:
        before = modularity(links, group)
        _, group = np.unique(group, return_inverse=True)
        member = np.eye(group.max() + 1)[group]
        joined = _settle(member.T @ links @ member, np.arange(group.max() + 1), rng)
        group = _settle(links, joined[group], rng)
    return group


def _search(links: pd.DataFrame) -> pd.DataFrame:
    """One row for a start: the modularity reached and each station's community and share of links inside it."""
    stations, ends = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    table = np.zeros((len(stations), len(stations)))
    table[a, b] = table[b, a] = links.weight / links.weight.sum()
    group = group_nodes(table, np.random.default_rng(int(links.start.iloc[0])))
    inside = (table * (group[:, None] == group[None, :])).sum(axis=1) / table.sum(axis=1)
    first = pd.Series(stations).groupby(group).transform("min")
    members = [{"station_id": int(s), "community": int(c), "share_inside": float(i)} for s, c, i in zip(stations, first, inside)]
    return pd.DataFrame({"modularity": [modularity(table, group)], "start": links.start.iloc[:1].to_numpy(), "members": [members]})


def station_communities(movements: DataFrame, user_type: int | None = ANNUAL_PASS, starts: int = STARTS) -> DataFrame:
    """Each station's community, named by its smallest station, and the part of its trips that stays inside.

    Trips that end where they began don't count.  A station without other
    trips is alone, with a null share.
    """
    routes = route_weights(movements, user_type)
    links = routes.where(F.col("src") != F.col("dst")).groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.sum("weight").alias("weight"))
    copies = links.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(starts))))
    tries = spread_groups(copies, "start").groupBy("start").applyInPandas(
        _search, "modularity double, start int, "
                 "members array<struct<station_id: int, community: int, share_inside: double>>")
    best = materialize(tries).agg(F.max_by("members", F.struct("modularity", "start")).alias("members"))
    return station_nodes(routes).join(best.select(F.inline("members")), "station_id", "left").select(
        "station_id", F.coalesce("community", "station_id").alias("community"), "share_inside")
