"""Lake loads: reruns, late orders, shrunken batches, backfills and snapshots."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tests.fixtures import feed, item, products, stores
from tillroll.plans import refresh
from tillroll.sources import lake as lk
from tillroll.sources import snapshots, storage


def _rows():
    # Made-up batches: 0105 and 0106 are on time; 0108 brings a late order for 0105.
    return [
        ("A1", "S1", "2026-01-05 10:00:00", [item("P1", 2, 10)], 20260105, "a"),
        ("A2", "S2", "2026-01-05 11:00:00", [item("P2", 1, 20)], 20260105, "a"),
        ("B1", "S1", "2026-01-06T09:00:00", [item("P3", 1, 30)], 20260106, "b"),
        ("C1", "S2", "2026-01-08 09:00:00", [item("P4", 1, 40)], 20260108, "c"),
        ("C2", "S1", "2026-01-05 18:00:00", [item("P1", 5, 10)], 20260108, "c"),
    ]


def _overall(spark, lake):
    return {r.date_id: (r.total_sales, r.total_quantity) for r in refresh.overall_in_lake(spark, lake).collect()}


def _snapshot(spark, lake):
    files = {}
    for path in glob.glob(os.path.join(lake.root.replace("file:", ""), "snapshots", "dt=*", "*.csv")):
        mart, day = os.path.basename(path).removesuffix(".csv"), path.split(os.sep)[-2]
        files.setdefault((mart, day), []).append(open(path).read())
    return files


def test_refresh_is_idempotent_and_folds_late_orders(spark):
    lake = lk.Lake(storage.new_run_folder(spark, "lake-test"))
    f, p, s = feed(spark, _rows()), products(spark), stores(spark)
    for batch in [20260105, 20260106]:
        refresh.load_batches(spark, lake, f.where(F.col("batch_id") == batch), p, s)
    assert _overall(spark, lake) == {20260105: (40, 3), 20260106: (30, 1)}
    days = refresh.load_batches(spark, lake, f.where(F.col("batch_id") == 20260108), p, s)
    assert days == {20260105, 20260108}
    once = _overall(spark, lake)
    assert once == {20260105: (90, 8), 20260106: (30, 1), 20260108: (40, 1)}
    # Rerunning any batch changes nothing.
    refresh.load_batches(spark, lake, f.where(F.col("batch_id") == 20260108), p, s)
    refresh.load_batches(spark, lake, f.where(F.col("batch_id") == 20260105), p, s)
    assert _overall(spark, lake) == once
    weekly = {(r.year, r.week, r.is_weekend): r.total_sales for r in spark.read.parquet(lake.mart("weekly_sales")).collect()}
    # Monday 5, Tuesday 6 and Thursday 8 January 2026 share one weekday row of week 1.
    assert weekly == {(2026, 1, "No"): 160}
    files = _snapshot(spark, lake)
    assert sorted(files) == [
        ("daily_overall_sales", "dt=20260105"), ("daily_overall_sales", "dt=20260106"), ("daily_overall_sales", "dt=20260108"),
        ("daily_store_revenue", "dt=20260105"), ("daily_store_revenue", "dt=20260106"), ("daily_store_revenue", "dt=20260108"),
    ]
    assert all(len(v) == 1 for v in files.values())
    assert files[("daily_store_revenue", "dt=20260105")][0] == "store_id,daily_store_revenue\nS1,70\nS2,20\n"
    assert files[("daily_overall_sales", "dt=20260105")][0] == "total_sales,total_quantity\n90,8\n"


def test_corrected_batch_removes_stale_days(spark):
    lake = lk.Lake(storage.new_run_folder(spark, "lake-test"))
    f, p, s = feed(spark, _rows()), products(spark), stores(spark)
    refresh.load_batches(spark, lake, f, p, s)
    assert _overall(spark, lake)[20260105] == (90, 8)
    corrected = f.where((F.col("batch_id") == 20260108) & (F.col("order_id") != "C2"))
    refresh.load_batches(spark, lake, corrected, p, s)
    assert _overall(spark, lake) == {20260105: (40, 3), 20260106: (30, 1), 20260108: (40, 1)}
    assert lk.partition_pairs(spark, lake.fact, [20260108]) == {(20260108, 20260108)}
    assert lk.read_fact(spark, lake.fact).where("date_id = 20260105 and batch_id = 20260108").isEmpty()
    # A correction that empties a day removes the day from marts and snapshots.
    emptied = f.where(F.col("batch_id") == 20260106).withColumn("items", F.array().cast("array<struct<product_id:string,quantity:bigint,unit_price:bigint>>"))
    refresh.load_batches(spark, lake, emptied, p, s)
    assert 20260106 not in _overall(spark, lake)
    assert ("daily_store_revenue", "dt=20260106") not in _snapshot(spark, lake)


def test_backfill_equals_daily_loads_in_any_order(spark):
    f, p, s = feed(spark, _rows()), products(spark), stores(spark)
    one = lk.Lake(storage.new_run_folder(spark, "lake-test"))
    refresh.load_batches(spark, one, f, p, s)
    other = lk.Lake(storage.new_run_folder(spark, "lake-test"))
    for batch in [20260108, 20260105, 20260106]:
        refresh.load_batches(spark, other, f.where(F.col("batch_id") == batch), p, s)
    assert _overall(spark, one) == _overall(spark, other)
    for name in ["daily_store_revenue", "daily_top_products", "daily_category_sales"]:
        a = sorted(map(tuple, spark.read.parquet(one.mart(name)).collect()))
        b = sorted(map(tuple, spark.read.parquet(other.mart(name)).collect()))
        assert a == b, name


def test_snapshots_follow_a_rerun_in_waves(spark):
    lake = lk.Lake(storage.new_run_folder(spark, "lake-test"))
    f, p, s = feed(spark, _rows()), products(spark), stores(spark)
    refresh.load_in_waves(spark, lake, f, p, s, waves=2)
    once = _snapshot(spark, lake)
    refresh.load_in_waves(spark, lake, f, p, s, waves=3, reverse=True)
    assert len(once) == 6 and _snapshot(spark, lake) == once


def test_marts_can_count_repeats_once_and_leave_out_unknown_keys(spark):
    # Made-up batches: the second delivers A1 again and brings an unknown product and store.
    rows = [
        ("A1", "S1", "2026-01-05 10:00:00", [item("P1", 2, 10)], 20260105, "a"),
        ("A1", "S1", "2026-01-05 10:00:00", [item("P1", 2, 10)], 20260106, "b"),
        ("B1", "S1", "2026-01-05 12:00:00", [item("P9", 1, 100), item("P2", 1, 20)], 20260106, "b"),
        ("B2", "S9", "2026-01-05 12:00:00", [item("P1", 1, 1000)], 20260106, "b"),
    ]
    totals = {}
    for once, known in [(False, False), (True, False), (False, True), (True, True)]:
        lake = lk.Lake(storage.new_run_folder(spark, "lake-test"))
        for batch in [20260105, 20260106]:
            orders = feed(spark, rows).where(F.col("batch_id") == batch)
            refresh.load_batches(spark, lake, orders, products(spark), stores(spark), refresh.SalesRules(once, known))
        totals[once, known] = _overall(spark, lake)[20260105][0]
    assert totals == {(False, False): 1160, (True, False): 1140, (False, True): 60, (True, True): 40}
    assert [r.date_id for r in spark.read.parquet(lake.calendar).collect()] == [20260105]


def test_any_store_id_survives_export_and_reading_back(spark):
    dest = storage.new_run_folder(spark, "snapshot-test")
    ids = ["a,b", 'say "hi"', '"', "two\nlines", "back\\slash", " padded ", None, "S1"]
    mart = spark.createDataFrame([(20260105, i, 10) for i in ids], "date_id int, store_id string, daily_store_revenue long")
    snapshots.export_mart(mart, "daily_store_revenue", dest)
    got = snapshots.read_snapshots(spark, dest, "daily_store_revenue").collect()
    assert [tuple(r) for r in got] == [("daily_store_revenue", 20260105, "store_id,daily_store_revenue", 8, 80)]
    options = {"header": True, "multiLine": True, **snapshots.QUOTING}
    back = spark.read.schema("store_id string, revenue long").csv(f"{dest}/dt=20260105", **options)
    assert {r.store_id for r in back.collect()} == set(ids)


def test_corrections_empty_all_stale_partitions_in_one_write(spark, monkeypatch):
    lake = lk.Lake(storage.new_run_folder(spark, "lake-test"))
    rows = [(f"O{d}", "S1", f"2026-01-{d:02d} 10:00:00", [item("P1", 1, 10)], 20260131, "a") for d in range(1, 29)]
    f, p, s = feed(spark, rows), products(spark), stores(spark)
    refresh.load_batches(spark, lake, f, p, s)
    writes = []
    monkeypatch.setattr(lk, "write_fact", lambda fact, path, write=lk.write_fact: (writes.append(path), write(fact, path)))
    # The first attempt fails before it cleans up; the second still finds what to clean.
    monkeypatch.setattr(lk, "empty_fact_partitions", lambda *_, empty=lk.empty_fact_partitions: writes.append("failed"))
    refresh.load_batches(spark, lake, f.where("order_id = 'O7'"), p, s)
    monkeypatch.undo()
    # One write of sales and one to clean up, however many days became stale.
    assert len(writes) == 2 and "failed" in writes
    refresh.load_batches(spark, lake, f.where("order_id = 'O7'"), p, s)
    assert _overall(spark, lake) == {20260107: (10, 1)}
    assert lk.partition_pairs(spark, lake.fact, [20260131]) == {(20260107, 20260131)}
