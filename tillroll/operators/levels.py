"""Lasting shifts in a store's share of the chain's sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import key_date, week_start

SHIFTS = "store_id string, week_start date, level_before double, level_after double"
#: Fewest weeks of a level, and the weeks on both sides of a border that is beyond doubt.
MIN_WEEKS, SURE_WEEKS = 4, 13
#: Two levels differ by at least this part of the larger one.
MIN_CHANGE = 0.1


def weekly_shares(store_revenue: DataFrame) -> DataFrame:
    """Each store's part of all revenue in every Sunday-to-Saturday week in which it has any."""
    weekly = (
        store_revenue.where(F.col("store_id").isNotNull())
        .groupBy("store_id", week_start(key_date("date_id")).alias("week_start"))
        .agg(F.sum("daily_store_revenue").alias("revenue"))
    )
    return weekly.join(weekly.groupBy("week_start").agg(F.sum("revenue").alias("total")), "week_start").select(
        "store_id", "week_start", (F.col("revenue") / F.col("total")).alias("share")
    )


def sure_borders(share: np.ndarray) -> list[int]:
    """Places where all of the next weeks are over double, or under half, all of the weeks before."""
    borders = []
    for at in range(SURE_WEEKS, len(share) - SURE_WEEKS + 1):
        before, after = share[at - SURE_WEEKS : at], share[at : at + SURE_WEEKS]
        if after.min() > 2 * before.max() or 2 * after.max() < before.min():
            if not borders or at > borders[-1] + 2:
                borders.append(max(at, borders[-1] + MIN_WEEKS) if borders else at)
    return borders


def _best_split(series: np.ndarray) -> tuple[float, int]:
    """The split that brings the values closest to the medians of both sides, and by how much."""

    def spread(part: np.ndarray) -> float:
        return float(np.abs(part - np.median(part)).sum())

    whole = spread(series)
    places = range(MIN_WEEKS, len(series) - MIN_WEEKS + 1)
    return max(((whole - spread(series[:at]) - spread(series[at:]), at) for at in places), default=(0.0, 0))


def find_shifts(share: np.ndarray) -> list[int]:
    """Where new levels begin in one store's weekly shares.

    Works on logarithms, so a small store's doubling counts like a large one's,
    and with medians, so single odd weeks don't. A split must gain far more than
    the usual change from one week to the next.
    """
    typical = np.median(share[share > 0]) if (share > 0).any() else 1.0
    series = np.log(share + 0.02 * typical)
    noise = float(np.median(np.abs(np.diff(series)))) if len(series) > 1 else 0.0
    enough = max(8 * noise, MIN_WEEKS * MIN_CHANGE)
    shifts = sure_borders(share)
    pieces = list(zip([0, *shifts], [*shifts, len(series)]))
    while pieces:
        first, last = pieces.pop()
        gain, at = _best_split(series[first:last])
        if gain > enough:
            shifts.append(first + at)
            pieces += [(first, first + at), (first + at, last)]
    shifts.sort()
    while shifts:
        levels = [float(np.median(part)) for part in np.split(share, shifts)]
        change = [abs(a - b) / max(a, b) if max(a, b) else 0.0 for a, b in zip(levels, levels[1:])]
        if min(change) >= MIN_CHANGE:
            break
        del shifts[int(np.argmin(change))]
    return shifts


def store_level_shifts(store_revenue: DataFrame) -> DataFrame:
    """One row per lasting shift of a store's share, with the median shares before and after it.

    A store's weeks run from its first sale to the last week of the data; weeks
    without sales count as 0. ``store_revenue`` has revenue per ``date_id``
    and ``store_id``. One task holds one store's weeks at a time.
    """
    shares = weekly_shares(store_revenue)
    all_weeks = sorted(r.week_start for r in shares.select("week_start").distinct().collect())

    def shifts_of(store: pd.DataFrame) -> pd.DataFrame:
        held = dict(zip(store.week_start, store.share))
        weeks = all_weeks[all_weeks.index(min(held)) :]
        share = np.array([held.get(week, 0.0) for week in weeks])
        shifts = find_shifts(share)
        levels = [float(np.median(part)) for part in np.split(share, shifts)]
        rows = [(store.store_id.iloc[0], weeks[at], a, b) for at, a, b in zip(shifts, levels, levels[1:])]
        return pd.DataFrame(rows, columns=["store_id", "week_start", "level_before", "level_after"])

    return shares.groupBy("store_id").applyInPandas(shifts_of, SHIFTS)
