"""Sketches, basket mining, bundles, forecasts and segments against brute-force answers."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from tests.conftest import data_dir
from tillroll.operators import baskets
from tillroll.plans.expected_sql import _with

BASKETS_SQL = _with(
    """SELECT order_id, list_sort(list(DISTINCT product_id)) AS items FROM timed
    WHERE quantity > 0 AND unit_price > 0 AND product_id IS NOT NULL GROUP BY order_id"""
)


def _baskets(oracle, folder):
    return [set(items) for _, items in oracle(data_dir(folder)).execute(BASKETS_SQL).fetchall()]


def _eclat(bs, threshold):
    """Every itemset held by at least ``threshold`` baskets, by depth-first tidset intersection."""
    tids = {}
    for i, b in enumerate(bs):
        for p in b:
            tids.setdefault(p, set()).add(i)
    items = sorted(p for p, t in tids.items() if len(t) >= threshold)
    found = {}

    def grow(prefix, prefix_tids, candidates):
        for j, p in enumerate(candidates):
            t = tids[p] if prefix_tids is None else prefix_tids & tids[p]
            if len(t) >= threshold:
                found[prefix + (p,)] = len(t)
                grow(prefix + (p,), t, candidates[j + 1 :])

    grow((), None, items)
    return found


def test_itemsets_of_many_long_baskets(spark):
    """Made-up bulk orders of 300 products share only five; the longest itemset has all of those."""
    shared = [f"S{i}" for i in range(5)]
    rows = [(f"O{n}", sorted(shared + [f"P{(n * 295 + i) % 90000:05d}" for i in range(295)])) for n in range(300)]
    got = baskets.mine_itemsets(spark.createDataFrame(rows, "order_id string, items array<string>"), 150).collect()
    want = {s: 300 for size in range(1, 6) for s in combinations(shared, size)}
    assert {tuple(r["items"]): r.freq for r in got} == want and len(got) == len(want)


def test_bundles_are_connected_components(spark):
    # A made-up affinity table: two chains and one weak link that must not join them.
    rows = [
        ("A", "B", 3.0), ("B", "C", 2.0), ("C", "D", 1.6), ("X", "Y", 9.0),
        ("D", "X", 1.2), ("P", "Q", 1.5), ("Q", "R", 1.49),
    ]
    aff = spark.createDataFrame(rows, "product_a string, product_b string, lift double")
    got = {r.product_id: (r.bundle, r.bundle_size) for r in baskets.bundles(spark, aff).collect()}
    assert got == {
        "A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4),
        "X": ("X", 2), "Y": ("X", 2), "P": ("P", 2), "Q": ("P", 2),
    }
