"""Raw orders to the sales fact, and the fact's validity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import facts
from tillroll.sources import lake, storage, tables


def feed_fact(spark: SparkSession, source: str) -> DataFrame:
    """The fact of the whole order feed, as a lazy plan (nothing written)."""
    return facts.build_fact(tables.order_feed(spark, source))


def order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every order line of the feed with its order header, values as stored."""
    return facts.order_lines(tables.order_feed(spark, source))


def order_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each feed row's order time parsed to timestamp, date and day key."""
    return facts.order_dates(tables.order_feed(spark, source))


def valid_quantity(spark: SparkSession, source: str) -> DataFrame:
    """Order lines with a positive quantity."""
    return facts.keep_valid_quantity(order_lines(spark, source))


def valid_price(spark: SparkSession, source: str) -> DataFrame:
    """Order lines with a positive unit price."""
    return facts.keep_valid_price(order_lines(spark, source))


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """Build the fact from the feed, write it partitioned by day and batch, read it back."""
    out = lake.Lake(storage.new_run_folder(spark, "fact_orders"))
    lake.write_fact(feed_fact(spark, source), out.fact)
    return lake.read_fact(spark, out.fact)


def line_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Write the rejected lines with their reasons and read the table back."""
    path = storage.new_run_folder(spark, "line_quarantine")
    rejected = facts.quarantine_lines(order_lines(spark, source))
    rejected.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)
