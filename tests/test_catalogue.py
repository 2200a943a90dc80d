"""Catalogue files through time: versions of entries, prices in force, repaired keys and price reactions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

import pytest

from tests.compare import assert_same_rows, canon, spark_rows
from tests.conftest import data_dir
from tillroll import schemas
from tillroll.operators import history, keys, pricing
from tillroll.plans import catalogue as jobs
from tillroll.plans.expected_sql import PRICE_ELASTICITY_SQL
from tillroll.sources import catalogue

UTC = dt.timezone.utc


def at(day):
    return dt.datetime(2026, 1, day, 12, tzinfo=UTC)


def landings(spark, bodies):
    rows = [("p.csv", "product", at(day), "product_id,product_name,category_id,unit_price\n" + body) for day, body in bodies]
    return spark.createDataFrame(rows, schemas.CATALOGUE_FILES)


def versions_of(spark, bodies):
    files = landings(spark, bodies)
    entries = catalogue.parse_landings(files, schemas.PRODUCTS, "product_id").where("reason is null").drop("reason")
    return history.entry_versions(files, entries, "product_id")


def test_versions_follow_returns_conflicts_and_absences(spark):
    # Made-up price lists: P1 changes and changes back, P2 is absent once and then listed in two ways, P3 stays.
    bodies = [
        (1, "P1,Tea,C1,10\nP2,Jam,C1,5\nP3,Rice,,7\n"),
        (2, "P1,Tea,C1,12\nP3,Rice,,7\nP3,Rice,,7"),
        (3, "P1,Tea,C1,10\nP2,Jam,C1,5\nP3,Rice,,7\n"),
        (4, "P1,Tea,C1,10\nP2,Jam,C1,5\nP2,Jam,C1,6\nP3,Rice,,7\n"),
        (5, ""),
    ]
    got = sorted((r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.unit_price) for r in versions_of(spark, bodies).collect())
    assert got == [("P1", 1, 2, 10), ("P1", 2, 3, 12), ("P1", 3, 5, 10), ("P2", 1, 2, 5), ("P2", 3, 4, 5), ("P3", 1, 5, 7)]


def test_odd_lines_are_read_or_set_aside(spark):
    header = '"unit_price","product_id",product_name,category_id\r\n'
    body = header + '" 12 ",P1,"Two\nlines, ""quoted""",C1\r\n,P2,  padded ,\r\n1,P3,C1\r\n45.5,P4,x,C1\r\n3,  ,x,C1\r\n1,P5,x,C1,more'
    files = spark.createDataFrame([("a", "product", at(1), body), ("b", "product", at(1), "id,price\nP1,2\n")], schemas.CATALOGUE_FILES)
    rows = catalogue.parse_landings(files, schemas.PRODUCTS, "product_id").drop("landed_at").collect()
    good = {tuple(r)[1:5] for r in rows if r.reason is None}
    assert good == {("P1", 'Two\nlines, "quoted"', "C1", 12), ("P2", "  padded ", None, None)}
    assert sorted(r.reason for r in rows if r.reason) == ["columns", "fields", "fields", "key", "number"]


def plain_history(con):
    """Versions worked out file by file with Python's own CSV reader."""
    files, out = {}, []
    for name, landed, body in con.execute("SELECT file_name, landed_at, body FROM catalogue_files WHERE catalogue = 'product'").fetchall():
        files.setdefault(name, {})[landed] = body
    for name, bodies in files.items():
        times, open_rows = sorted(bodies), {}
        for landed in times:
            head, *lines = csv.reader(io.StringIO(bodies[landed], newline=""))
            found = {}
            for line in lines:
                entry = dict(zip(head, line))
                price = entry.get("unit_price", "").strip()
                if len(line) == 4 and entry["product_id"].strip() and re.fullmatch("[0-9]*", price):
                    values = (entry["product_name"] or None, entry["category_id"] or None, int(price) if price else None)
                    found.setdefault(entry["product_id"], set()).add(values)
            listed = {key: next(iter(v)) for key, v in found.items() if len(v) == 1}
            for key in set(open_rows) | set(listed):
                held = open_rows.get(key)
                if held and held[0] != listed.get(key):
                    out.append((name, key, *held[0], held[1], landed))
                    del open_rows[key]
                if key in listed and key not in open_rows:
                    open_rows[key] = (listed[key], landed)
        out += [(name, key, *values, since, None) for key, (values, since) in open_rows.items()]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_a_plain_walk_through_the_files(spark, oracle, folder):
    source = data_dir(folder)
    got = spark_rows(jobs.catalogue_history(spark, source))
    con = oracle(source)
    con.execute("SET timezone = 'UTC'")
    assert_same_rows(got, [tuple(map(canon, row)) for row in plain_history(con)], "catalogue history")


def test_each_sale_gets_the_version_in_force(spark):
    version = "file_name string, product_id string, unit_price long, valid_from timestamp, valid_to timestamp"
    versions = spark.createDataFrame(
        [("a", "P1", 10, at(1), at(3)), ("a", "P1", 12, at(3), None), ("b", "P1", 99, at(5), at(6)), ("c", "P1", 98, at(5), at(6))], version
    )
    noon = [dt.datetime(2026, 1, day, 12) for day in range(1, 8)]
    sold = [*noon, noon[0] - dt.timedelta(microseconds=1), noon[2] - dt.timedelta(microseconds=1), None]
    rows = [(i, "P1", time) for i, time in enumerate(sold)] + [(20, "P2", noon[0]), (21, None, noon[0]), (0, "P1", noon[0])]
    lines = spark.createDataFrame(rows, "line long, product_id string, order_ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((r.line, r.list_price) for r in history.with_price_in_force(lines, versions).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    prices = [10, 10, 12, 12, 98, 12, 12, None, 10, None]
    assert got == [(0, 10), *enumerate(prices), (20, None), (21, None)]


def test_keys_are_proposed_only_without_doubt(spark):
    known = spark.createDataFrame([("S017",), ("S018",), ("S400",), ("X-1",), ("x-1 ",), ("S400",)], "store_id string")
    wrong = ["s017 ", "S4O0", "S01", "S0177", "400S", " S400", "x-1", "", "SO17", "é"]
    got = keys.propose_keys(spark.createDataFrame([(k,) for k in wrong], "store_id string"), known, "store_id").collect()
    assert {r.store_id: (r.candidates, r.proposed_key) for r in got} == {
        "s017 ": (1, "S017"), "S4O0": (1, "S400"), "S01": (2, None), "S0177": (1, "S017"), "400S": (0, None),
        " S400": (1, "S400"), "x-1": (2, None), "": (0, None), "SO17": (1, "S017"), "é": (0, None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elasticities_match_expected_sql(spark, oracle, folder):
    source = data_dir(folder)
    want = {row[0]: row[1:] for row in oracle(source).execute(PRICE_ELASTICITY_SQL).fetchall()}
    got = {row[0]: row[1:] for row in jobs.price_elasticity(spark, source).collect()}
    assert set(got) == set(want) and got
    assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for key in want for a, b in zip(got[key], want[key]))


def test_known_elasticities_are_recovered(spark):
    # Made-up sales: units are a power of the price, in twelve weeks.
    rows = []
    for week in range(12):
        day = dt.date(2026, 1, 5) + dt.timedelta(weeks=week)
        price = 100 * 2 ** (week % 4)
        for product, units in (("falls", 64_000_000 // price**2), ("steady", 5)):
            rows.append(("O", "S1", product, int(f"{day:%Y%m%d}"), 1, units, units * price))
        rows.append(("O", "S1", "one price", int(f"{day:%Y%m%d}"), 1, 1 + week, 10 * (1 + week)))
    got = {r.product_id: r for r in pricing.price_elasticity(spark.createDataFrame(rows, schemas.FACT)).collect()}
    assert set(got) == {"falls", "steady"}
    assert abs(got["falls"].elasticity + 2) < 1e-9 and got["falls"].std_error < 1e-6
    assert (got["steady"].elasticity, got["steady"].std_error) == (0, 0)
