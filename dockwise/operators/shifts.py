"""Dates on which a station's daily departures moved to another level.

A series is split where the means before and after differ most for their
lengths.  Whether chance explains the split is told by shuffling the days: the
share of orderings that reach as great a contrast somewhere is the split's
p-value, whatever the counts' distribution.  Both parts of a real shift are
searched again.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from itertools import count
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.codes import STAFF
from dockwise.functions.times import NETWORK_ZONE
from dockwise.operators.calendar import with_local_time
from dockwise.operators.grouping import spread_groups
from dockwise.operators.records import distinct_records
from dockwise.storage import materialize

SHIFTS = ("station_id int, first_day date, last_day date, shift_date date, mean_before double, mean_after double, "
          "p_value double, shifted boolean")
TOLERANCE = 1e-9
PRECISION = 0.005
# Standard errors between an estimate and the bound that it has to keep.
MARGIN = 4
# Orderings after which a p-value that lies next to alpha is taken as it is.
MOST_ORDERINGS = 1_000_000
ORDERINGS_AT_ONCE = 16_384


def greatest_contrast(counts: np.ndarray) -> tuple[int, float]:
    """How many values come before the best split of ``counts``, and the contrast there."""
    n, before = len(counts), np.arange(1, len(counts))
    sums = np.cumsum(counts)
    contrast = np.abs(n * sums[:-1] - before * sums[-1]) / np.sqrt(before * (n - before) * float(n))
    return int(before[contrast >= contrast.max() - TOLERANCE][0]), float(contrast.max())


@lru_cache(maxsize=12)
def orderings(n: int, block: int) -> np.ndarray:
    """``ORDERINGS_AT_ONCE`` random orderings of ``n`` days, one per column; the same ones for every series."""
    rng = np.random.default_rng((n, block))
    # Sorting random numbers that end in the day's own number is the fastest way to shuffle many rows.
    keys = rng.integers(0, 1 << 42, (ORDERINGS_AT_ONCE, n)) << 20 | np.arange(n)
    keys.sort(axis=1)
    return np.ascontiguousarray((keys & (1 << 20) - 1).astype(np.int32).T)


def share_as_great(counts: np.ndarray, contrast: float, alpha: float) -> float:
    """The share of orderings of ``counts`` whose greatest contrast is at least ``contrast``.

    Orderings are drawn until the share is known to ``PRECISION`` and lies
    clearly on one side of ``alpha``.
    """
    n, before = len(counts), np.arange(1, len(counts))
    # The contrast at a split is reached if the sum before it leaves these bounds.
    reach = (contrast - TOLERANCE) * np.sqrt(before * (n - before) / n)
    middle = before * (counts.sum() / n)
    low, high = np.floor(middle - reach + TOLERANCE), np.ceil(middle + reach - TOLERANCE)
    drawn = hits = 0
    for block in count():
        sums = np.zeros(ORDERINGS_AT_ONCE, dtype=np.int64)
        hit = np.zeros(ORDERINGS_AT_ONCE, dtype=bool)
        for days, least, most in zip(orderings(n, block), low.astype(np.int64), high.astype(np.int64)):
            sums += counts[days]
            hit |= (sums <= least) | (sums >= most)
        hits += int(hit.sum())
        drawn += len(hit)
        share = hits / drawn
        likely = (hits + 1) / (drawn + 2)
        error = MARGIN * np.sqrt(likely * (1 - likely) / drawn)
        if error <= PRECISION and (abs(share - alpha) > error or drawn >= MOST_ORDERINGS):
            return share


def _splits(station: int, counts: np.ndarray, first: dt.date, alpha: float) -> Iterator[tuple]:
    """One row per series of a station: the whole one, then the parts of every shift."""
    todo = [(0, len(counts))]
    while todo:
        start, end = todo.pop()
        if end - start < 2:
            continue
        part = counts[start:end]
        k, contrast = greatest_contrast(part)
        p = share_as_great(part, contrast, alpha)
        day = [first + dt.timedelta(days=i) for i in (start, end - 1, start + k)]
        yield station, *day, float(part[:k].mean()), float(part[k:].mean()), p, p <= alpha
        if p <= alpha:
            todo += [(start, start + k), (start + k, end)]


def demand_shifts(movements: DataFrame, alpha: float = 0.01, zone: str = NETWORK_ZONE) -> DataFrame:
    """Per station and series of days, the date of the greatest change in daily departures and whether it is real.

    Staff trips don't count.  Days without a departure count as zero, from the
    network's first day to its last.  Trips are counted per station and day
    first, so a station's task holds one number per day.
    """
    trips = with_local_time(distinct_records(
        movements.where(F.col("user_type") != STAFF), ["idunplug_station", "unplug_hourTime"]), zone)
    daily = materialize(trips.where(F.col("local_ts").isNotNull()).groupBy(
        F.col("idunplug_station").alias("station_id"), F.to_date("local_ts").alias("day")).agg(F.count("*").alias("n")))
    series = daily.select("*", daily.agg(F.min("day")).scalar().alias("first"), daily.agg(F.max("day")).scalar().alias("last"))

    def station_shifts(days: pd.DataFrame) -> pd.DataFrame:
        first, last = days["first"].iloc[0], days["last"].iloc[0]
        counts = np.zeros((last - first).days + 1, dtype=np.int64)
        counts[[(d - first).days for d in days["day"]]] = days["n"]
        rows = _splits(int(days["station_id"].iloc[0]), counts, first, alpha)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SHIFTS.split(", ")])

    return spread_groups(series, "station_id").groupBy("station_id").applyInPandas(station_shifts, SHIFTS)
