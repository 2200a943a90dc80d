"""Steps whose cost must not follow the size of the whole history."""

from __future__ import annotations

from tests.fixtures import feed, item, products, stores
from tillroll.functions.dates import date_key, order_date, order_day_key, order_time
from tillroll.operators import facts, marts, quality
from tillroll.plans import lakejobs, refresh
from tillroll.sources import lake as lk
from tillroll.sources import storage

# Made-up orders of two days and batches; the last two give the fact nothing.
ROWS = [
    ("A1", "S1", "2026-01-05 10:00:00", [item("P1", 2, 10), item("P2", 0, 10)], 20260105, "a"),
    ("A1", "S1", "2026-01-05 10:00:00", [item("P1", 3, 10)], 20260106, "b"),
    ("B1", "S2", "not a time", [item("P1", 1, 10)], 20260106, "b"),
    ("B2", "S2", "2026-01-07 10:00:00", [item("P1", 0, 10)], 20260106, "b"),
    ("B3", "S2", "2026-01-08 10:00:00", None, 20260106, "b"),
]


def test_sales_are_dealt_by_day_and_store_before_grouping(spark, capsys):
    marts.store_product_day(facts.build_fact(feed(spark, ROWS))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]


def test_merging_does_not_store_the_fact_twice(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("the merged fact was stored before it was written")

    monkeypatch.setattr(storage, "cut_lineage", refuse)
    table, orders = storage.new_run_folder(spark, "upsert-test"), feed(spark, ROWS)
    for batch in (20260105, 20260106, 20260106, 20260105):
        lakejobs.upsert_batches(spark, table, orders.where(f"batch_id = {batch}"))
    got = {(r.order_id, r.date_id, r.batch_id, r.quantity) for r in lk.read_fact(spark, table).collect()}
    assert got == {("A1", 20260105, 20260106, 3), ("B1", None, 20260106, 1)}


def test_order_days_are_parsed_once(spark, capsys):
    facts.build_fact(feed(spark, ROWS)).explain()
    assert capsys.readouterr().out.count("RLIKE") <= 2
    texts = ["2026-01-05 10:00:00", "2026-01-05T10:00:00.123456", "2024-02-29 23:59:59", "0000-01-01 00:00:00", "9999-12-31 23:59:59.9"]
    texts += ["2026-02-30 10:00:00", "2026-01-05 25:00:00", "2026-1-5 10:00:00", "2026-01-05 10:00:00\n", " 2026-01-05 10:00:00", "", None]
    orders = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = orders.select("t", order_day_key("t").alias("key"), date_key(order_date(order_time("t"))).alias("expected")).collect()
    assert all(r.key == r.expected for r in rows) and sum(r.key is not None for r in rows) == 5


def test_a_load_notes_its_partitions_while_it_writes(spark):
    lake = lk.Lake(storage.new_run_folder(spark, "load-test"))
    parsed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    orders = feed(spark, ROWS).coalesce(1)
    orders = orders.mapInArrow(seen, orders.schema)
    days = refresh.load_batches_of(spark, lake, orders, [20260105, 20260106], products(spark), stores(spark))
    assert days == {20260105}
    # Once to see whether there are sales at all, and once to write them.
    assert parsed.value <= 2 * len(ROWS)
    assert lk.partition_pairs(spark, lake.fact, [20260105, 20260106]) == {(20260105, 20260105), (20260105, 20260106), (None, 20260106)}


def test_days_are_written_by_as_many_tasks_after_grouping_by_day(spark, capsys):
    storage.spread_by(marts.overall_sales(facts.build_fact(feed(spark, ROWS))), "date_id").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_only_ranked_products_are_joined_to_their_names(spark, capsys):
    base = marts.store_product_day(facts.build_fact(feed(spark, ROWS)))
    marts.named_top_products(base, products(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("WindowGroupLimit")


def test_daily_marts_derive_from_a_few_rows_per_day_and_store(spark):
    # Made-up sales of 40 products, most of them unknown to the catalogue, with ties at the cut.
    items = [item(f"P{n}", 1, 10 * (n // 2)) for n in range(2, 42)]
    orders = feed(spark, [("A1", s, "2026-01-05 10:00:00", items, 20260105, "a") for s in ("S1", None)])
    base = marts.store_product_day(facts.build_fact(orders)).cache()
    sales = marts.merged_sales(base, products(spark)).cache()
    assert base.count() == 80 and sales.count() <= 24
    expected = {
        "daily_store_revenue": marts.store_revenue(base),
        "daily_top_products": marts.named_top_products(base, products(spark)),
        "daily_category_sales": marts.category_sales(base, products(spark), stores(spark)),
        "daily_overall_sales": marts.overall_sales(base),
    }
    for name, mart in marts.daily_marts(sales, products(spark), stores(spark)).items():
        assert mart.columns == expected[name].columns
        assert sorted(map(str, mart.collect())) == sorted(map(str, expected[name].collect())), name


def test_a_reload_finds_what_it_replaces_without_reading_sales(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("rows were read only to list them")

    lake = lk.Lake(storage.new_run_folder(spark, "load-test"))
    unbatched = ("N1", "S1", "2026-01-05 10:00:00", [item("P1", 1, 10)], None, "n")
    lk.write_fact(facts.build_fact(feed(spark, [*ROWS, unbatched])), lake.fact)
    monkeypatch.setattr(lk, "read_fact", refuse)
    assert lk.partition_pairs(spark, lake.fact, [20260105]) == {(20260105, 20260105)}
    assert lk.partition_pairs(spark, lake.fact, [20260106, 20260107]) == {(20260105, 20260106), (None, 20260106)}
    lk.empty_fact_partitions(spark, lake.fact, {(None, 20260106), (20260105, 20260105)})
    assert lk.partition_pairs(spark, lake.fact, [20260105, 20260106]) == {(20260105, 20260106)}
    assert lk.partition_pairs(spark, lake.fact, []) == set()
    monkeypatch.setattr(refresh, "feed_batches", refuse)
    loaded = []
    monkeypatch.setattr(refresh, "load_batches_of", lambda spark, lake, feed, group, *_: loaded.append(group))
    refresh.load_in_waves(spark, lake, None, None, None, waves=2, reverse=True, batches=[1, 2, 3])
    assert loaded == [[3], [1, 2]]


def test_lines_are_dealt_for_writing_without_gathering_a_whole_split(spark, monkeypatch, capsys):
    monkeypatch.setattr(lk, "_dynamic_overwrite", lambda df, *_: df.explain())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for session, shares in ((8, 80), (100, 200), (200, 200), (300, 3000)):
            spark.conf.set("spark.sql.shuffle.partitions", session)
            lk.write_fact(facts.build_fact(feed(spark, ROWS)), "unused")
            assert f", {shares}), REBALANCE_PARTITIONS_BY_COL" in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_repeats_are_sorted_only_once_and_nulls_are_values(spark, capsys):
    # Made-up lines: one product delivered in three batches, and lines without some of their keys.
    rows = [("A1", "S1", "P1", 20260105, b, q, 10 * q) for b, q in ((1, 9), (2, 1), (2, 3), (2, 3))]
    rows += [(None, None, "P1", None, 1, 1, 10), (None, None, "P1", None, 3, 1, 10), (None, "S1", "P1", None, 1, 1, 10)]
    latest = quality.deduplicate(spark.createDataFrame(rows, "order_id string, store_id string, product_id string, date_id int, batch_id int, quantity long, order_amount long"))
    latest.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert sorted(map(tuple, latest.collect()), key=str) == sorted([rows[3], rows[5], rows[6]], key=str)
