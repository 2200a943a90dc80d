"""Hand-built cases for the fact rules, marts, dimensions and calendar functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import feed, item, products, stores
from tillroll.functions.dates import order_time, sunday_week, weekend_label
from tillroll.operators import dimensions, facts, marts, quality


def test_order_time_accepts_exactly_the_documented_spellings(spark):
    cases = {
        "2026-01-05T10:11:12": dt.datetime(2026, 1, 5, 10, 11, 12),
        "2026-01-05 10:11:12": dt.datetime(2026, 1, 5, 10, 11, 12),
        "2024-02-29 23:59:59.250": dt.datetime(2024, 2, 29, 23, 59, 59, 250000),
        "2026-01-05 10:11:12.123456": dt.datetime(2026, 1, 5, 10, 11, 12, 123456),
        "2026-02-30 00:00:00": None,
        "2025-02-29 00:00:00": None,
        "2026-13-01 00:00:00": None,
        "2026-01-01 25:00:00": None,
        "2026-01-01 10:61:00": None,
        "05/01/2026 10:11": None,
        "2026-01-05 10:11:12.1234567": None,
        "2026-01-05  10:11:12": None,
        " 2026-01-05 10:11:12": None,
        "2026-1-5 10:11:12": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {r.t: r.ts for r in df.select("t", order_time("t").alias("ts")).collect()}
        assert got == cases, zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sunday_week_equals_strftime_u(spark):
    start, end = dt.date(2023, 1, 1), dt.date(2028, 12, 31)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    got = {r.d: (r.w, r.we) for r in days.select("d", sunday_week("d").alias("w"), weekend_label("d").alias("we")).collect()}
    for d, (w, we) in got.items():
        assert w == int(d.strftime("%U")), d
        assert we == ("Yes" if d.weekday() >= 5 else "No")
    assert got[dt.date(2026, 1, 3)][0] == 0 and got[dt.date(2026, 1, 4)][0] == 1 and got[dt.date(2026, 12, 31)][0] == 52


def test_fact_rules(spark):
    rows = [
        ("O1", "S1", "2026-01-05 10:00:00", [item("P1", 2, 7), item("P1", 1, 7), item("P2", -1, -5)], 20260105, "f1"),
        ("O2", "S1", "2026-01-05T11:00:00", None, 20260105, "f1"),
        ("O3", "S2", "2026-01-05 12:00:00", [], 20260105, "f1"),
        ("O4", "S2", "2026-02-30 00:00:00", [item("P3", 1, 30)], 20260105, "f1"),
        ("O5", None, "2026-01-06 09:00:00", [item("P4", 0, 40), item("P4", 3, 0), item(None, 1, 5), None], 20260106, "f2"),
    ]
    f = feed(spark, rows)
    lines = facts.order_lines(f)
    assert lines.count() == 3 + 0 + 0 + 1 + 4
    fact = facts.build_fact(f)
    got = sorted((r.order_id, r.product_id, r.date_id, r.quantity, r.order_amount) for r in fact.collect())
    # The line price is used (7, not the catalogue's 10); both-negative lines are dropped;
    # an impossible date keeps the row with a null day; a null product keeps its line.
    assert got == sorted([
        ("O1", "P1", 20260105, 2, 14),
        ("O1", "P1", 20260105, 1, 7),
        ("O4", "P3", None, 1, 30),
        ("O5", None, 20260106, 1, 5),
    ])
    reasons = sorted((r.order_id, r.reason) for r in facts.quarantine_lines(lines).collect())
    assert reasons == [("O1", "bad_quantity"), ("O5", "bad_price"), ("O5", "bad_quantity"), ("O5", "bad_quantity")]
    overall = {r.date_id: (r.total_sales, r.total_quantity) for r in marts.overall_sales(fact).collect()}
    assert overall == {20260105: (21, 3), 20260106: (5, 1)}


def test_top_products_keep_ties_at_the_cut(spark):
    sales = [90, 80, 70, 60, 50, 50, 40]
    rows = [(20260105, "S1", f"P{i}", f"n{i}", s) for i, s in enumerate(sales)]
    df = spark.createDataFrame(rows, "date_id int, store_id string, product_id string, product_name string, total_sales bigint")
    top = marts.top_products(df).collect()
    assert sorted(r.rank for r in top) == [1, 2, 3, 4, 5, 5]
    ranked = sorted(r.rank for r in marts.rank_products(df).collect())
    assert ranked == [1, 2, 3, 4, 5, 5, 7]


def test_dimensions_count_identical_rows_once_and_drop_conflicts(spark):
    prods = products(spark, [
        ("P1", "Apple", "C1", 10), ("P1", "Apple", "C1", 10),
        ("P2", "Bread", "C1", 20), ("P2", "Bread", "C1", 21),
        ("P3", "Cheese", None, None), ("P3", "Cheese", None, None),
    ])
    status = {(r.key, r.rows, r.status) for r in quality.dimension_status(prods, "product_id", "product").collect()}
    assert status == {("P1", 2, "ok"), ("P2", 2, "conflict"), ("P3", 2, "ok")}
    fact = spark.createDataFrame(
        [("O1", "S1", "P1", 20260105, 20260105, 1, 10), ("O1", "S9", "P2", 20260105, 20260105, 1, 20),
         ("O2", None, "P9", 20260105, 20260105, 2, 10)],
        "order_id string, store_id string, product_id string, date_id int, batch_id int, quantity bigint, order_amount bigint",
    )
    joined = dimensions.with_store(dimensions.with_product(fact, prods), stores(spark))
    got = sorted((r.product_id, r.product_name, r.city) for r in joined.collect())
    assert got == [("P1", "Apple", "Avon"), ("P2", None, None), ("P9", None, None)]
    cat = marts.category_sales(fact, prods, stores(spark))
    assert cat.agg(F.sum("daily_category_sales")).first()[0] == 40


def test_deduplicate_prefers_latest_batch_then_larger_values(spark):
    fact = spark.createDataFrame(
        [("O1", "S1", "P1", 20260105, 20260105, 1, 10), ("O1", "S1", "P1", 20260105, 20260107, 1, 10),
         ("O1", "S1", "P1", 20260105, 20260107, 2, 20), ("O1", "S1", "P1", 20260105, 20260107, 2, 20),
         ("O2", None, None, None, 20260105, 1, 5), ("O2", None, None, None, 20260105, 3, 15)],
        "order_id string, store_id string, product_id string, date_id int, batch_id int, quantity bigint, order_amount bigint",
    )
    got = sorted((r.order_id, r.batch_id, r.quantity) for r in quality.deduplicate(fact).collect())
    assert got == [("O1", 20260107, 2), ("O2", 20260105, 3)]


def test_daily_summary_best_store_ties_and_null_only_days(spark):
    base = spark.createDataFrame(
        [(1, "S2", "P1", 20, 1), (1, "S2", "P2", 30, 1), (1, "S1", "P1", 50, 2), (1, None, "P1", 99, 1), (2, None, "P1", 10, 1)],
        "date_id int, store_id string, product_id string, total_sales bigint, total_quantity bigint",
    )
    got = {r.date_id: tuple(r)[1:] for r in marts.daily_summary(base).collect()}
    assert got == {1: (199, 5, 2, "S1", 50), 2: (10, 1, 0, None, None)}
