"""Analytics on small made-up sales, with results worked out by hand."""

from __future__ import annotations

import pytest

from tillroll.operators import analytics, quality
from tests.fixtures import products, stores

FACT = "order_id string, store_id string, product_id string, date_id int, batch_id int, quantity bigint, order_amount bigint"


def test_growth_counts_only_stores_of_both_years(spark):
    monthly = spark.createDataFrame(
        [(2025, 3, "A", 100), (2026, 3, "A", 150), (2026, 3, "B", 70), (2025, 4, "A", 10), (2026, 3, None, 5), (2025, 3, None, 5),
         (2024, 5, "A", 1), (2026, 5, "A", 2)],
        "year int, month int, store_id string, revenue bigint",
    )
    assert [tuple(r) for r in analytics.like_for_like_sales(monthly).collect()] == [(2026, 3, 1, 150, 100, 0.5, 70)]


def test_stockouts_are_gaps_in_trading_days_longer_than_chance(spark):
    # The store is closed on the 15th. P1 sells on its first ten days and then no more;
    # P2 sells every day but the 20th; P3 sells only on the 20th.
    days = [20260100 + day for day in range(1, 32) if day != 15]
    sales = [("P1", day, 3) for day in days[:10]] + [("P2", day, 1) for day in days if day != 20260120] + [("P3", 20260120, 1)]
    rows = [(f"{p}{day}", "S1", p, day, day, units, units) for p, day, units in sales]
    rows += [("X", None, "P1", 20260131, 20260131, 1, 1), ("Y", "S1", None, 20260131, 20260131, 1, 1), ("Z", "S1", "P1", None, 20260131, 1, 1)]
    (gap,) = analytics.suspected_stockouts(spark.createDataFrame(rows, FACT)).collect()
    assert tuple(gap) == ("S1", "P1", 20260111, 20260131, 20, pytest.approx(20 * 30 / 30), True)


def test_verified_orphan_and_repeated_sales_add_up(spark):
    rows = [
        ("A", "S1", "P1", 20260105, 20260105, 1, 10),
        ("A", "S1", "P1", 20260105, 20260106, 1, 10),
        ("B", "S1", "P9", 20260105, 20260105, 1, 7),
        ("C", None, "P1", 20260106, 20260106, 1, 5),
        ("D", "S1", "P1", None, 20260106, 1, 100),
    ]
    checked = quality.verify(spark.createDataFrame(rows, FACT), products(spark), stores(spark))
    got = {r.date_id: tuple(r)[1:] for r in quality.verification_by_day(checked).collect()}
    assert got == {20260105: (10, 7, 10), 20260106: (0, 5, 0)}
