"""The command line runs a refresh and a backfill over made-up folders."""

from __future__ import annotations

import json
import os

from tests.fixtures import feed, item, products, stores
from tillroll.__main__ import main
from tillroll.plans import refresh
from tillroll.sources import lake as lk
from tillroll.sources import storage


def test_refresh_then_backfill(spark):
    root = storage.new_run_folder(spark, "cli-test")
    rows = [
        ("A1", "S1", "2026-01-05 10:00:00", [item("P1", 2, 10)], 20260105, "a"),
        ("B1", "S2", "2026-01-05 12:00:00", [item("P2", 1, 20)], 20260106, "b"),
    ]
    feed(spark, rows).write.parquet(f"{root}/in/order_feed.parquet")
    products(spark).write.parquet(f"{root}/in/products.parquet")
    stores(spark).write.parquet(f"{root}/in/stores.parquet")
    args = ["--feed", f"{root}/in", "--catalogue", f"{root}/in", "--lake", f"{root}/lake"]
    main(["refresh", *args, "--batch", "20260105"])
    lake = lk.Lake(f"{root}/lake")
    assert {r.date_id: r.total_sales for r in refresh.overall_in_lake(spark, lake).collect()} == {20260105: 20}
    main(["backfill", *args, "--first", "20260105", "--last", "20260106"])
    assert {r.date_id: r.total_sales for r in refresh.overall_in_lake(spark, lake).collect()} == {20260105: 40}
    corrected = f"{root}/corrected"
    feed(spark, rows[:1]).write.parquet(f"{corrected}/order_feed.parquet")
    main(["refresh", "--feed", corrected, *args[2:], "--batch", "20260106"])
    assert {r.date_id: r.total_sales for r in refresh.overall_in_lake(spark, lake).collect()} == {20260105: 20}


def _day_file(*orders):
    # Made-up orders of one product line each: id, time and quantity.
    return json.dumps(
        [
            {"order_id": i, "store_id": "S1", "order_timestamp": t, "items": [{"product_id": "P1", "quantity": q, "unit_price": 10}]}
            for i, t, q in orders
        ]
    )


def test_day_files_to_marts_and_snapshots(spark, tmp_path):
    root = storage.new_run_folder(spark, "cli-test")
    products(spark).write.parquet(f"{root}/in/products.parquet")
    stores(spark).write.parquet(f"{root}/in/stores.parquet")
    first, second = tmp_path / "orders_20260105_a.json", tmp_path / "orders_20260106_a.json"
    first.write_text(_day_file(("A1", "2026-01-05 10:00:00", 2)))
    second.write_text(_day_file(("B1", "2026-01-06 10:00:00", 1), ("B2", "2026-01-05 23:00:00", 3)))
    lake = lk.Lake(f"{root}/lake")

    def load(pattern):
        main(["dayfiles", "--files", f"{tmp_path}/{pattern}", "--catalogue", f"{root}/in", "--lake", lake.root])
        return {r.date_id: r.total_sales for r in refresh.overall_in_lake(spark, lake).collect()}

    assert load("orders_*.json") == {20260105: 50, 20260106: 10}
    assert load("orders_20260106_*.json") == {20260105: 50, 20260106: 10}
    # A correction that is cut off in the middle takes back what the file gave before.
    second.write_text(second.read_text()[:-5])
    os.utime(second, (2_000_000_000, 2_000_000_000))
    assert load("orders_20260106_*.json") == {20260105: 20}
    status = {r.file_name: r.reason for r in spark.read.parquet(lake.file_status).collect()}
    assert status == {first.name: None, second.name: "invalid_json"}
    exported = spark.read.text(lake.snapshots, pathGlobFilter="daily_overall_sales.csv")
    assert {(r.dt, r.value) for r in exported.collect()} == {(20260105, "total_sales,total_quantity"), (20260105, "20,2")}
