"""Which bikes trucks should take from overfull stations to nearly empty ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.times import snapshot_time
from dockwise.operators.geography import EARTH_RADIUS_KM, station_coordinates
from dockwise.operators.grouping import spread_groups
from dockwise.operators.stations import latest_entries

MOVES = "day date, from_id int, to_id int, n_bikes int, distance_km double"


def cheapest_moves(supply: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much each row sends to each column so that all ``supply`` leaves at the least total cost.

    ``room`` limits what a column takes and adds up to at least the supply.
    Each row's supply leaves along the cheapest chain of changes to what was
    sent before; prices keep the costs of changes from falling below zero, so
    the chain is found by always extending the cheapest one.
    """
    sent = np.zeros(cost.shape, dtype=np.int64)
    left, room = supply.astype(np.int64), room.astype(np.int64)
    row_price, column_price = cost.min(axis=1), np.zeros(cost.shape[1])
    for source in range(len(supply)):
        while left[source]:
            row_cost = np.full(len(supply), np.inf)
            row_cost[source] = 0
            entered = np.full(len(supply), -1)
            cheapest, came_from = np.full(len(room), np.inf), np.full(len(room), -1)
            settled = np.zeros(len(room), dtype=bool)
            rows = [source]
            while True:
                for r in rows:
                    through = row_cost[r] + np.maximum(cost[r] - row_price[r] - column_price, 0)
                    better = ~settled & (through < cheapest)
                    cheapest[better], came_from[better] = through[better], r
                end = int(np.argmin(np.where(settled, np.inf, cheapest)))
                if room[end]:
                    break
                settled[end] = True
                rows = np.flatnonzero((sent[:, end] > 0) & np.isinf(row_cost))
                row_cost[rows], entered[rows] = cheapest[end], end
            total = cheapest[end]
            reached = np.isfinite(row_cost)
            row_price[reached] += total - row_cost[reached]
            column_price[settled] -= total - cheapest[settled]

            chain, column = [], end
            while True:
                row = came_from[column]
                chain.append((row, column))
                if row == source:
                    break
                column = entered[row]
            given_back = [(row, entered[row]) for row, _ in chain[:-1]]
            amount = min([left[source], room[end], *(sent[cell] for cell in given_back)])
            for cell in chain:
                sent[cell] += amount
            for cell in given_back:
                sent[cell] -= amount
            left[source] -= amount
            room[end] -= amount
    return sent


def _distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle kilometres from every station of ``a`` to every one of ``b``."""
    lat1, lon1 = (np.radians(a[c].to_numpy())[:, None] for c in ("lat", "lon"))
    lat2, lon2 = (np.radians(b[c].to_numpy())[None, :] for c in ("lat", "lon"))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _day_moves(stations: pd.DataFrame) -> pd.DataFrame:
    stations = stations.sort_values("id")
    givers, takers = stations[stations.spare > 0], stations[stations.spare < 0]
    km = _distances(givers, takers)
    surplus, lack = givers.spare.to_numpy(), -takers.spare.to_numpy()
    if not km.size:
        sent = np.zeros(km.shape, dtype=np.int64)
    elif surplus.sum() <= lack.sum():
        sent = cheapest_moves(surplus, lack, km)
    else:
        sent = cheapest_moves(lack, surplus, km.T).T
    i, j = np.nonzero(sent)
    return pd.DataFrame({"day": stations.day.iloc[0], "from_id": givers.id.to_numpy()[i], "to_id": takers.id.to_numpy()[j],
                         "n_bikes": sent[i, j], "distance_km": km[i, j]})


def truck_plan(snapshots: DataFrame, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Per day, the moves that relieve as many stations as possible with the fewest bike-kilometres.

    A station gives the bikes above ``high`` of its docks and gets those that
    it lacks to ``low`` of them, as counted in the day's last snapshot.
    Stations out of service or without a known place stay out.  Days are
    planned apart from each other; a day's task holds one row per station.
    """
    def docks(share: float) -> Column:
        # As a decimal, a share such as 0.1 of 30 docks is 3 and not slightly more.
        return F.lit(str(share)).cast("decimal(9,6)") * F.col("total_bases")

    day = F.to_date(snapshot_time("_id"))
    last = snapshots.select("_id").groupBy(day.alias("day")).agg(F.max("_id").alias("_id"))
    entries = latest_entries(snapshots.join(last.select("_id"), "_id", "left_semi"),
                             ["dock_bikes", "total_bases", "activate"], key="id", extra=())
    bikes = F.col("dock_bikes")
    spare = F.greatest(bikes - F.floor(docks(high)), F.lit(0)) - F.greatest(F.ceil(docks(low)) - bikes, F.lit(0))
    stations = entries.where((F.col("activate") == 1) & (F.col("total_bases") > 0) & bikes.isNotNull()).select(
        F.to_date("snapshot_ts").alias("day"), "id", spare.cast("int").alias("spare")).where(F.col("spare") != 0)
    places = station_coordinates(snapshots).dropna()
    return spread_groups(stations.join(places, "id"), "day").groupBy("day").applyInPandas(_day_moves, MOVES)
