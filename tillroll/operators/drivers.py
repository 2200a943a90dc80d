"""Which cities, stores and categories caused a day's change in revenue.

A day is compared with the same weekday a week earlier. Of all segments
(a city, store or category, or a category within a city or store) the one
whose change is most surprising comes first: many parts that all moved by the
same factor outweigh a few of them, and a larger segment that mostly stayed as
it was counts for little. Its sales are set aside and the search goes on, so
segments don't overlap and their changes add up to that of the day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, key_date

LEVELS = {
    "city": ["city"],
    "store": ["store_id"],
    "category": ["category_id"],
    "category in city": ["city", "category_id"],
    "category in store": ["store_id", "category_id"],
}
PARTS = (
    "date_id int, part int, level string, city string, store_id string, category_id string, "
    "revenue_before long, revenue long, change long"
)


def surprise(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """How far sums are from no change at all: the Poisson deviance of ``now`` from ``before``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(now > 0, now * np.log(now / np.maximum(before, 1)), 0.0)
    return 2 * (ratio - now + np.maximum(before, 1))


def change_drivers(category_sales: DataFrame, most: int = 5, least_share: float = 0.05) -> DataFrame:
    """Per day: up to ``most`` segments in order of importance, then the ``rest`` of the day's change.

    ``category_sales`` has revenue per ``date_id``, ``store_id``, ``city`` and
    ``category_id``. Days that lack sales, or lacked them a week earlier, are
    left out. A segment must account for ``least_share`` of what all single
    stores' categories deviate. Columns that a segment's ``level`` doesn't
    name are null. One task holds a day's sums at a time: at most one row for
    each store and category.
    """
    cells = ["date_id", "city", "store_id", "category_id"]
    revenue = F.col("daily_category_sales")
    today = category_sales.select(*cells, revenue.alias("revenue"), F.lit(0).cast("long").alias("revenue_before"))
    week_later = date_key(F.date_add(key_date("date_id"), 7)).alias("date_id")
    before = category_sales.select(week_later, *cells[1:], F.lit(0).cast("long").alias("revenue"), revenue.alias("revenue_before"))
    both = today.unionByName(before).groupBy(*cells).agg(F.sum("revenue").alias("revenue"), F.sum("revenue_before").alias("revenue_before"))

    def explain(day: pd.DataFrame) -> pd.DataFrame:
        now, then = day.revenue.to_numpy(np.float64), day.revenue_before.to_numpy(np.float64)
        rows = []
        if now.sum() == 0 or then.sum() == 0:
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PARTS.split(", ")])
        codes = {level: day.groupby(by, dropna=False).ngroup().to_numpy() for level, by in LEVELS.items()}
        left, enough = np.ones(len(day), bool), least_share * surprise(then, now).sum()

        def add(level: str, members: np.ndarray) -> None:
            some, names = day[members], LEVELS.get(level, [])
            a, b = int(some.revenue_before.sum()), int(some.revenue.sum())
            labels = [some[c].iloc[0] if c in names else None for c in cells[1:]]
            rows.append((int(day.date_id.iloc[0]), len(rows) + 1, level, *labels, a, b, b - a))

        while len(rows) < most and left.any():
            found = []
            for level, code in codes.items():
                gain = surprise(np.bincount(code, then * left), np.bincount(code, now * left))
                gain[np.bincount(code, left) == 0] = 0
                found.append((gain.max(), level, int(gain.argmax())))
            gain, level, segment = max(found, key=lambda f: f[0])
            if gain < enough:
                break
            members = left & (codes[level] == segment)
            add(level, members)
            left &= ~members
        add("rest", left)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PARTS.split(", ")])

    return both.groupBy("date_id").applyInPandas(explain, PARTS)
