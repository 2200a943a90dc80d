"""Quality, integrity and catalogue jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import key_date
from tillroll.operators import amendments, dimensions, quality
from tillroll.plans.core import feed_fact, order_lines
from tillroll.sources import storage, tables


def fact_dedup(spark: SparkSession, source: str) -> DataFrame:
    return quality.deduplicate(feed_fact(spark, source))


def integrity_conforming(spark: SparkSession, source: str) -> DataFrame:
    return quality.conforming(feed_fact(spark, source), tables.products(spark, source), tables.stores(spark, source))


def integrity_orphans(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphans(
        feed_fact(spark, source),
        tables.products(spark, source),
        tables.stores(spark, source),
        tables.categories(spark, source),
    )


def join_product(spark: SparkSession, source: str) -> DataFrame:
    return dimensions.with_product(feed_fact(spark, source), tables.products(spark, source))


def join_product_store(spark: SparkSession, source: str) -> DataFrame:
    return dimensions.with_store(join_product(spark, source), tables.stores(spark, source))


def calendar_dimension(spark: SparkSession, source: str) -> DataFrame:
    """The calendar table over the order days of the feed, from its first to its last day."""
    days = feed_fact(spark, source).where(F.col("date_id").isNotNull())
    bounds = days.agg(F.min(key_date("date_id")).alias("lo"), F.max(key_date("date_id")).alias("hi"))
    return dimensions.calendar_between(bounds)


def join_calendar(spark: SparkSession, source: str) -> DataFrame:
    cal = dimensions.calendar(spark, dt.date(2025, 1, 1), dt.date(2026, 12, 31))
    return dimensions.with_calendar(feed_fact(spark, source), cal)


def dimension_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the three catalogue tables one row per key; quarantine keys whose rows disagree."""
    out = storage.new_run_folder(spark, "dimensions")
    dims = {
        "product": tables.products(spark, source),
        "store": tables.stores(spark, source),
        "category": tables.categories(spark, source),
    }
    statuses = []
    for label, dim in dims.items():
        key = dimensions.DIMENSION_KEYS[label]
        dimensions.conform(dim, key).select(*dim.columns).write.mode("overwrite").parquet(f"{out}/{label}")
        dimensions.conflicting_rows(dim, key).write.mode("overwrite").parquet(f"{out}/quarantine/{label}")
        statuses.append(quality.dimension_status(dim, key, label))
    return reduce(DataFrame.unionByName, statuses)


def batch_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Per-batch defect counts, written as a report table and read back."""
    path = storage.new_run_folder(spark, "batch_quality_report")
    report = quality.batch_quality(tables.order_feed(spark, source), tables.stores(spark, source))
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repeated_order_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.repeated_orders(tables.order_feed(spark, source))


def order_amendments(spark: SparkSession, source: str) -> DataFrame:
    """What amended orders changed, product by product, for booking the corrections."""
    return amendments.order_amendments(tables.order_feed(spark, source))


def catalogue_price_deviation(spark: SparkSession, source: str) -> DataFrame:
    return quality.catalogue_price_deviation(order_lines(spark, source), tables.products(spark, source))
