"""Jobs that write the lake: marts, snapshots, refreshes, backfills and upserts.

Each job writes into a fresh lake folder under the shared checkpoint
location and returns what it reads back from that lake.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import marts, quality
from tillroll.operators.facts import build_fact
from tillroll.plans import refresh
from tillroll.plans.core import feed_fact
from tillroll.sources import lake as lk
from tillroll.sources import snapshots, storage, tables

# Default parameters of the parameterised jobs.
REFRESH_BATCH = 20260125
BACKFILL_FIRST = 20251220
BACKFILL_LAST = 20260110
SCAN_FIRST = 20251215
SCAN_LAST = 20260115
LOAD_WAVES = 4


def _new_lake(spark: SparkSession, name: str) -> lk.Lake:
    return lk.Lake(storage.new_run_folder(spark, name))


def write_gold(spark: SparkSession, lake: lk.Lake, fact: DataFrame, products: DataFrame, stores: DataFrame) -> None:
    """Write the four daily marts partitioned by day and the weekly mart and calendar whole, replacing earlier output."""
    sales = marts.merged_sales(marts.store_product_day(fact), products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, mart in marts.daily_marts(sales, products, stores).items():
            lk.write_daily_mart(mart, lake.mart(name))
    finally:
        sales.unpersist()
    refresh.write_summaries(spark, lake)


def mart_day_totals(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    """Rows and money total per daily mart and day, read from the lake."""
    parts = []
    for name in schemas.DAILY_MARTS:
        mart = lk.read_mart(spark, lake.mart(name), name)
        parts.append(
            mart.groupBy("date_id").agg(
                F.count(F.lit(1)).alias("rows"), F.sum(schemas.MART_MONEY[name]).alias("total")
            ).select(F.lit(name).alias("mart"), "date_id", "rows", "total")
        )
    return reduce(DataFrame.unionByName, parts)


def gold_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Recompute and write the five marts; report rows and totals per mart and day."""
    lake = _new_lake(spark, "gold_refresh")
    write_gold(spark, lake, feed_fact(spark, source), tables.products(spark, source), tables.stores(spark, source))
    return mart_day_totals(spark, lake)


def csv_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Export every day of the store-revenue and overall marts as headed CSV files."""
    dest = storage.new_run_folder(spark, "snapshots")
    fact = feed_fact(spark, source)
    snapshots.export_mart(marts.store_revenue(fact), "daily_store_revenue", dest)
    snapshots.export_mart(marts.overall_sales(fact), "daily_overall_sales", dest)
    return snapshots.read_snapshots(spark, dest, "daily_store_revenue").unionByName(
        snapshots.read_snapshots(spark, dest, "daily_overall_sales")
    )


def daily_refresh(spark: SparkSession, source: str, batch: int = REFRESH_BATCH) -> DataFrame:
    """Refresh one landing batch on top of a lake holding every earlier batch."""
    lake = _new_lake(spark, "daily_refresh")
    feed = tables.order_feed(spark, source)
    products, stores = tables.products(spark, source), tables.stores(spark, source)
    refresh.load_batches(spark, lake, feed.where(F.col("batch_id") < batch), products, stores)
    days = refresh.load_batches_of(spark, lake, feed, [batch], products, stores)
    return refresh.overall_in_lake(spark, lake).where(F.col("date_id").isin(sorted(days)))


def day_files_to_marts(spark: SparkSession, source: str) -> DataFrame:
    """Bring a lake up to date from raw day files; report rows and totals per mart and day.

    First landings are loaded before second ones, and so on, so corrected
    files meet a lake that holds what they replace.
    """
    lake = _new_lake(spark, "day_files")
    products, stores = tables.products(spark, source), tables.stores(spark, source)
    landing = F.dense_rank().over(Window.partitionBy("file_name").orderBy("landed_at"))
    landings = tables.order_files(spark, source).withColumn("landing", landing)
    for n in range(1, (landings.agg(F.max("landing")).first()[0] or 0) + 1):
        refresh.load_day_files(spark, lake, landings.where(F.col("landing") == n).drop("landing"), products, stores)
    return mart_day_totals(spark, lake)


def verified_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Publish the marts from verified sales only; report what each day's revenue loses by that.

    Verified rows count once however often they were delivered, and their
    product, store and day all resolve.
    """
    lake = _new_lake(spark, "verified_refresh")
    products, stores = tables.products(spark, source), tables.stores(spark, source)
    checked = storage.cut_lineage(spark, quality.verify(feed_fact(spark, source), products, stores))
    write_gold(spark, lake, checked.where("verified").select(*schemas.FACT_COLUMNS), products, stores)
    return quality.verification_by_day(checked)


def backfill_range(spark: SparkSession, source: str, first: int = BACKFILL_FIRST, last: int = BACKFILL_LAST) -> DataFrame:
    """Load a range of landing batches into an empty lake in one run."""
    lake = _new_lake(spark, "backfill")
    feed = tables.order_feed(spark, source).where(F.col("batch_id").between(first, last))
    refresh.load_batches(spark, lake, feed, tables.products(spark, source), tables.stores(spark, source))
    return refresh.overall_in_lake(spark, lake)


def partition_reprocess(spark: SparkSession, source: str) -> DataFrame:
    """Load every batch in batch order, then reload all of them in reverse order."""
    lake = _new_lake(spark, "reprocess")
    feed = tables.order_feed(spark, source)
    products, stores = tables.products(spark, source), tables.stores(spark, source)
    batches = refresh.feed_batches(feed)
    for reverse in (False, True):
        refresh.load_in_waves(spark, lake, feed, products, stores, waves=2, reverse=reverse, batches=batches)
    return refresh.overall_in_lake(spark, lake)


def late_order_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Load batches in batch order; late orders fold into their earlier days. Reports late sales."""
    lake = _new_lake(spark, "late_orders")
    feed = tables.order_feed(spark, source)
    refresh.load_in_waves(
        spark, lake, feed, tables.products(spark, source), tables.stores(spark, source), waves=LOAD_WAVES
    )
    late = (
        lk.read_fact(spark, lake.fact)
        .where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(F.sum(F.when(F.col("batch_id") > F.col("date_id"), F.col("order_amount")).otherwise(0)).alias("late_sales"))
    )
    return refresh.overall_in_lake(spark, lake).join(late, "date_id", "left").select(
        "date_id", "total_sales", "total_quantity", F.coalesce("late_sales", F.lit(0)).cast("long").alias("late_sales")
    )


def partition_scan(spark: SparkSession, source: str, first: int = SCAN_FIRST, last: int = SCAN_LAST) -> DataFrame:
    """Write the fact partitioned, then read only the partitions of a day range."""
    lake = _new_lake(spark, "partition_scan")
    lk.write_fact(feed_fact(spark, source), lake.fact)
    return lk.read_fact_days(spark, lake.fact, first, last)


def upsert_batches(spark: SparkSession, table: str, orders: DataFrame) -> None:
    """Merge feed rows into the deduplicated fact keyed by order, product, store and day.

    Only the day partitions the incoming rows touch are read, merged (latest
    batch, then larger quantity, then larger amount wins) and rewritten. The
    merge is idempotent: merging the same rows again changes nothing. The new
    partitions replace the old ones only once all are written, so the table can
    be read while it is merged.
    """
    incoming = build_fact(orders)
    if storage.path_exists(spark, table):
        # The touched days are partition values (bounded by the calendar), so
        # they are listed on the driver and only their partitions are read.
        days = [r.date_id for r in incoming.select("date_id").distinct().collect()]
        known = [d for d in days if d is not None]
        touched = F.col("date_id").isin(known) if known else F.lit(False)
        if None in days:
            touched = touched | F.col("date_id").isNull()
        held = lk.read_fact(spark, table).where(touched)
        incoming = held.unionByName(incoming)
    merged = quality.deduplicate(incoming).select(*schemas.FACT_COLUMNS)
    (
        merged.hint("rebalance", "date_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_id")
        .parquet(table)
    )


def fact_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Merge the feed batch range by batch range, in batch order, into a keyed fact."""
    table = storage.new_run_folder(spark, "fact_upsert")
    feed = tables.order_feed(spark, source)
    for group in refresh.batch_waves(refresh.feed_batches(feed), LOAD_WAVES):
        upsert_batches(spark, table, feed.where(F.col("batch_id").isin(group)))
    return lk.read_fact(spark, table)


def mart_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Write the marts, then check that the fact and every mart carry the same revenue total."""
    lake = _new_lake(spark, "reconciliation")
    fact = feed_fact(spark, source)
    products, stores = tables.products(spark, source), tables.stores(spark, source)
    write_gold(spark, lake, fact, products, stores)

    def mart(name):
        return lk.read_mart(spark, lake.mart(name), name)

    dated = fact.where(F.col("date_id").isNotNull())
    return quality.reconcile(
        {
            "fact": (dated, "order_amount"),
            "daily_store_revenue": (mart("daily_store_revenue"), "daily_store_revenue"),
            "daily_product_sales": (marts.product_sales(dated, products), "total_sales"),
            "daily_category_sales": (mart("daily_category_sales"), "daily_category_sales"),
            "daily_overall_sales": (mart("daily_overall_sales"), "total_sales"),
            "weekly_sales": (mart("weekly_sales"), "total_sales"),
        }
    )
