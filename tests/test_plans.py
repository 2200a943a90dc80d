"""Physical plans: pruning, pushdown, top-k limits, broadcasts and no Python evaluation."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import marts
from tillroll.plans import analytics, core, lakejobs, marts as mart_jobs, quality
from tillroll.sources import lake as lk
from tillroll.sources import storage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_scan_prunes_partitions(spark):
    root = storage.new_run_folder(spark, "plan-test")
    lk.write_fact(core.feed_fact(spark, data_dir("sf0.001")), f"{root}/fact")
    scan = lk.read_fact_days(spark, f"{root}/fact", 20251215, 20260115)
    text = plan(scan)
    assert "PartitionFilters: [isnotnull(date_id" in text and "20251215" in text
    files = [r.f for r in scan.select(F.input_file_name().alias("f")).distinct().collect()]
    assert files and all("date_id=202512" in f or "date_id=202601" in f for f in files)


def test_fact_scan_reads_only_needed_columns(spark):
    fact = core.feed_fact(spark, data_dir("sf0.001"))
    read_schema = plan(marts.overall_sales(fact)).split("ReadSchema: ")[1].split("\n")[0]
    assert "order_timestamp" in read_schema and "items" in read_schema
    assert "order_id" not in read_schema and "source_file" not in read_schema and "batch_id" not in read_schema


def test_top_products_use_a_window_group_limit(spark):
    top = marts.top_products(mart_jobs.daily_product_sales(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan(top)


def test_dimensions_are_broadcast_and_no_python_runs(spark):
    source = data_dir("sf0.001")
    for df in [
        mart_jobs.daily_product_sales(spark, source),
        quality.join_product_store(spark, source),
        analytics.sales_rollup(spark, source),
        analytics.city_daily_sales(spark, source),
    ]:
        text = plan(df)
        assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
        assert not any(node in text for node in PYTHON_NODES)


def test_marts_aggregate_partially_before_the_shuffle(spark):
    fact = core.feed_fact(spark, data_dir("sf0.001"))
    text = plan(marts.store_revenue(fact))
    assert "partial_sum" in text


def test_gold_refresh_twice_gives_the_same_marts(spark):
    from tests.fixtures import feed, item, products, stores
    from tillroll.operators.facts import build_fact

    rows = [
        ("A1", "S1", "2026-01-05 10:00:00", [item("P1", 2, 10), item("P2", 1, 20)], 20260105, "a"),
        ("A2", "S2", "2026-01-06 11:00:00", [item("P3", 1, 30)], 20260106, "a"),
    ]
    lake = lk.Lake(storage.new_run_folder(spark, "plan-test"))
    fact = build_fact(feed(spark, rows))
    lakejobs.write_gold(spark, lake, fact, products(spark), stores(spark))
    first = sorted(map(tuple, lakejobs.mart_day_totals(spark, lake).collect()))
    lakejobs.write_gold(spark, lake, fact, products(spark), stores(spark))
    second = sorted(map(tuple, lakejobs.mart_day_totals(spark, lake).collect()))
    assert first == second
    assert ("daily_store_revenue", 20260105, 1, 40) in first
