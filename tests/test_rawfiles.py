"""Raw day files: acceptance rule against Python's own JSON parser, and bronze landing."""

from __future__ import annotations

import datetime as dt
import json

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tillroll.sources import rawfiles, storage

_MAX = 2**63 - 1


def _whole(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool) and -_MAX - 1 <= v <= _MAX)


def _python_parse(body):
    try:
        doc = json.loads(body, parse_float=lambda s: ("float", s))
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
        return None
    for o in doc:
        for it in o.get("items") or []:
            if it is not None and not (_whole(it.get("quantity")) and _whole(it.get("unit_price"))):
                return None
    return doc


def test_acceptance_rule_matches_python_json(spark):
    source = data_dir("sf0.01")
    landings = spark.read.parquet(f"{source}/order_files.parquet")
    latest = {}
    for r in landings.collect():
        if r.file_name not in latest or r.landed_at > latest[r.file_name].landed_at:
            latest[r.file_name] = r
    expected = []
    for r in latest.values():
        doc = _python_parse(r.body)
        for o in doc or []:
            items = o.get("items")
            items = None if items is None else tuple(
                None if i is None else (i.get("product_id"), i.get("quantity"), i.get("unit_price")) for i in items
            )
            expected.append((r.file_name, r.batch_id, o.get("order_id"), o.get("store_id"), o.get("order_timestamp"), items))
    parsed = rawfiles.accepted_orders(rawfiles.parse_files(rawfiles.latest_landings(landings)))
    got = [
        (r.file_name, r.batch_id, r.order_id, r.store_id, r.order_timestamp,
         None if r.items is None else tuple(None if i is None else tuple(i) for i in r.items))
        for r in parsed.collect()
    ]
    assert_same_rows(got, expected, "json scan")


def test_made_up_bodies(spark):
    # Made-up day files: good, empty, truncated, fractional price, quoted quantity, object, null.
    bodies = {
        "good": '[{"order_id": "O1", "store_id": " S1", "order_timestamp": "x", "items": [{"product_id": "P1", "quantity": 2, "unit_price": 5}]},'
                ' {"order_id": "O2", "items": null}, {"order_id": "O3", "items": []}]',
        "empty": "[]",
        "truncated": '[{"order_id": "O1", "items": [{"product_id": "P1", "quantity": 2',
        "fraction": '[{"order_id": "O1", "items": [{"product_id": "P1", "quantity": 2, "unit_price": 45.5}]}]',
        "quoted": '[{"order_id": "O1", "items": [{"product_id": "P1", "quantity": "2", "unit_price": 4}]}]',
        "object": '{"order_id": "O1"}',
        "null": "null",
    }
    at = dt.datetime(2026, 1, 6, 11, 50)
    df = spark.createDataFrame([(k, 20260105, at, b) for k, b in bodies.items()], "file_name string, batch_id int, landed_at timestamp, body string")
    parsed = rawfiles.parse_files(df)
    status = {r.file_name: r.status for r in parsed.collect()}
    assert status == {"good": "accepted", "empty": "accepted", "truncated": "rejected", "fraction": "rejected",
                      "quoted": "rejected", "object": "rejected", "null": "rejected"}
    orders = {(r.order_id, r.store_id, None if r.items is None else len(r.items)) for r in rawfiles.accepted_orders(parsed).collect()}
    assert orders == {("O1", " S1", 1), ("O2", None, None), ("O3", None, 0)}


def test_bronze_landing_keeps_latest_and_is_rerunnable(spark):
    t1, t2 = dt.datetime(2026, 1, 6, 11, 50), dt.datetime(2026, 1, 7, 9, 0)
    first = spark.createDataFrame(
        [("f1", 20260105, t1, "[1"), ("f2", 20260105, t1, "[]"), ("g1", 20260106, t1, "[]\n")],
        "file_name string, batch_id int, landed_at timestamp, body string",
    )
    again = spark.createDataFrame([("f1", 20260105, t2, "[]"), ("f2", 20260105, dt.datetime(2026, 1, 5), "old")],
                                  "file_name string, batch_id int, landed_at timestamp, body string")
    bronze = storage.new_run_folder(spark, "bronze-test")
    rawfiles.land_files(spark, first, bronze)
    rawfiles.land_files(spark, again, bronze)
    rawfiles.land_files(spark, again, bronze)
    got = {r.file_name: (r.batch_id, r.landed_at, r.body) for r in rawfiles.read_bronze(spark, bronze).collect()}
    assert got == {"f1": (20260105, t2, "[]"), "f2": (20260105, t1, "[]"), "g1": (20260106, t1, "[]\n")}


def test_day_files_read_from_disk(spark, tmp_path):
    # Made-up day files written to a scratch folder.
    (tmp_path / "orders_20260105_001.json").write_text('[{"order_id": "O1", "items": [{"product_id": "P1", "quantity": 1, "unit_price": 2}]}]')
    (tmp_path / "orders_20260105_002.json").write_text('[{"order_id": "O2", "items": [{"product_id": "P1", "quantity": 1.5, "unit_price": 2}]}]')
    files = rawfiles.read_day_files(spark, str(tmp_path))
    parsed = rawfiles.parse_files(rawfiles.latest_landings(files))
    status = {r.file_name: (r.batch_id, r.status) for r in parsed.collect()}
    assert status == {"orders_20260105_001.json": (20260105, "accepted"), "orders_20260105_002.json": (20260105, "rejected")}
    assert [r.order_id for r in rawfiles.accepted_orders(parsed).collect()] == ["O1"]


def test_landing_file_report_matches_python_json(spark):
    source = data_dir("sf0.01")
    landings = spark.read.parquet(f"{source}/order_files.parquet")
    rows = landings.collect()
    latest, count = {}, {}
    for r in rows:
        count[r.file_name] = count.get(r.file_name, 0) + 1
        if r.file_name not in latest or r.landed_at > latest[r.file_name].landed_at:
            latest[r.file_name] = r
    expected = []
    for name, r in latest.items():
        doc = _python_parse(r.body)
        orders = len(doc) if doc is not None else 0
        lines = sum(len(o.get("items") or []) for o in doc) if doc is not None else 0
        status = "accepted" if doc is not None else "rejected"
        expected.append((name, r.batch_id, count[name], status, orders, lines))
    got = [tuple(r) for r in rawfiles.file_report(landings).collect()]
    assert_same_rows(got, expected, "landing report")
