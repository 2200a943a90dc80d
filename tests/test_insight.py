"""Recommendations, drivers of change, level shifts, distinct counts and restatements on planted data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.fixtures import products as catalogue_of
from tillroll import schemas
from tillroll.operators import assortment, drivers, levels
from tillroll.plans import restatements
from tillroll.plans.core import feed_fact
from tillroll.sources import storage


def test_hidden_products_are_found_more_often_than_by_popularity(spark):
    # Made-up chain: four kinds of stores, each with its own 30 products beside 8 that sell everywhere.
    draw, sold = random.Random(2), {}
    for store in range(80):
        for product in range(128):
            liked = product >= 120 or product // 30 == store % 4
            if draw.random() < (0.6 if liked else 0.05):
                sold[f"S{store}", f"P{product}"] = draw.randrange(20, 60) if liked else draw.randrange(1, 5)
    hidden = {pair for pair, units in sold.items() if units >= 20 and draw.random() < 0.2}
    shown = spark.createDataFrame([(*p, u) for p, u in sold.items() if p not in hidden], "store_id string, product_id string, units long")
    catalogue = catalogue_of(spark, [(f"P{p}", f"Product {p}", "C1", 10) for p in range(128)])
    got = assortment.recommend_products(shown, catalogue, count=10).collect()
    known = {(r.store_id, r.product_id) for r in shown.collect()}
    assert not known & {(r.store_id, r.product_id) for r in got}
    assert all(sum(r.store_id == f"S{s}" for r in got) == 10 for s in range(80))
    sellers = {f"P{p}": sum((f"S{s}", f"P{p}") in known for s in range(80)) for p in range(128)}
    popular = {
        (f"S{s}", p)
        for s in range(80)
        for p in sorted((p for p in sellers if (f"S{s}", p) not in known), key=lambda p: (-sellers[p], p))[:10]
    }
    hits = len(hidden & {(r.store_id, r.product_id) for r in got})
    assert hits > 1.5 * len(hidden & popular)
    assert assortment.recommend_products(shown.where("false"), catalogue).count() == 0


def test_planted_causes_come_first_and_parts_add_up(spark):
    # Made-up sales of two Mondays: one category breaks down in one city, and one store doubles.
    draw, rows = random.Random(5), []
    for day in (20260105, 20260112):
        for store in range(30):
            for category in range(8):
                amount = draw.randrange(950, 1050)
                if day == 20260112:
                    amount = amount // 10 if store % 5 == 2 and category == 3 else amount * 2 if store == 9 else amount
                rows.append((day, f"S{store}", f"town {store % 5}", f"C{category}", amount))
    rows.append((20260106, "S1", "town 1", "C1", 5))
    sales = spark.createDataFrame(rows, schemas.DAILY_CATEGORY_SALES)
    got = sorted(drivers.change_drivers(sales).collect(), key=lambda r: r.part)
    assert [(r.level, r.city, r.store_id, r.category_id) for r in got] == [
        ("category in city", "town 2", None, "C3"),
        ("store", None, "S9", None),
        ("rest", None, None, None),
    ]
    totals = {day: sum(r[4] for r in rows if r[0] == day) for day in (20260105, 20260112)}
    assert {r.date_id for r in got} == {20260112}
    assert sum(r.change for r in got) == totals[20260112] - totals[20260105]


def test_lasting_shifts_are_found_and_single_weeks_ignored():
    draw = np.random.default_rng(4)
    noisy = 0.01 * np.exp(0.1 * draw.standard_normal(100))
    assert levels.find_shifts(noisy) == []
    outlier = noisy.copy()
    outlier[[20, 60]] = 0.1, 0.0
    assert levels.find_shifts(outlier) == []
    moved = noisy * np.where(np.arange(100) < 37, 1.0, 1.6)
    assert [abs(at - 37) <= 1 for at in levels.find_shifts(moved)] == [True]
    closed = np.where(np.arange(60) < 30, 0.02, 0.0)
    assert levels.find_shifts(closed) == [30]
    assert levels.find_shifts(np.array([0.01])) == levels.find_shifts(np.zeros(3)) == []


def test_borders_beyond_doubt_are_always_found():
    draw = np.random.default_rng(7)
    for _ in range(200):
        before, after = draw.uniform(0.5, 1, 30), draw.uniform(1, 8, 20) * 2.01
        share = np.concatenate([before, after][:: draw.choice([1, -1])]) / 100
        border = 30 if share[0] < 0.011 else 20
        assert any(abs(at - border) <= 2 for at in levels.find_shifts(share))


@pytest.fixture
def sale(spark):
    def fact(*rows):
        return spark.createDataFrame([("O", store, "P1", day, batch, 1, amount) for batch, day, store, amount in rows], schemas.FACT)

    return fact


def test_only_changed_figures_are_restated(spark, sale):
    root = storage.new_run_folder(spark, "restated-test")

    def report(load):
        return {tuple(r)[:2] + (r.old_revenue, r.new_revenue, r.batch_id) for r in restatements.restatements(spark, root).where(F.col("load") == load).collect()}

    first = sale((1, 1, "S1", 10), (1, 1, "S2", 5), (2, 1, "S1", 7), (2, 2, "S1", 1), (3, 1, None, 4), (3, None, "S1", 9))
    restatements.publish(spark, root, first, [1, 2, 3], "first")
    assert report("first") == {(1, "S1", 10, 17, 2), (1, None, None, 4, 3)}
    restatements.publish(spark, root, first, [1, 2, 3], "again")
    assert report("again") == set()
    # The correction of batch 2 drops its late order, and batch 1 loses a store.
    restatements.publish(spark, root, sale((2, 2, "S1", 1), (1, 1, "S1", 10)), [1, 2], "corrected")
    assert report("corrected") == {(1, "S1", 17, 10, 2), (1, "S2", 5, None, 1)}
    restatements.publish(spark, root, sale((2, 2, "S1", 1), (1, 1, "S1", 10)), [1, 2], "corrected again")
    assert report("corrected again") == set()
    assert report("first") == {(1, "S1", 10, 17, 2), (1, None, None, 4, 3)}
