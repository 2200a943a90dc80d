"""The daily sales marts as standalone jobs over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import marts
from tillroll.plans.core import feed_fact
from tillroll.sources import lake, storage, tables


def _write_daily(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    path = storage.new_run_folder(spark, name)
    lake.write_daily_mart(mart, path)
    return lake.read_mart(spark, path, name)


def daily_store_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per day and store, written partitioned by day."""
    return _write_daily(spark, "daily_store_revenue", marts.store_revenue(feed_fact(spark, source)))


def daily_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per day, store and product with the catalogue name."""
    return marts.product_sales(feed_fact(spark, source), tables.products(spark, source))


def product_rank(spark: SparkSession, source: str) -> DataFrame:
    """Every product of a day and store ranked by revenue."""
    return marts.rank_products(daily_product_sales(spark, source))


def daily_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Top five products per day and store, ties included, written partitioned by day."""
    top = marts.top_products(daily_product_sales(spark, source))
    return _write_daily(spark, "daily_top_products", top.select(*schemas.DAILY_TOP_PRODUCTS.fieldNames()))


def daily_category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per day, store, city and category, written partitioned by day."""
    mart = marts.category_sales(
        feed_fact(spark, source), tables.products(spark, source), tables.stores(spark, source)
    )
    return _write_daily(spark, "daily_category_sales", mart)


def daily_overall_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue and units per day, written partitioned by day."""
    return _write_daily(spark, "daily_overall_sales", marts.overall_sales(feed_fact(spark, source)))


def weekly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue and units per year, Sunday week and weekend flag, written whole."""
    path = storage.new_run_folder(spark, "weekly_sales")
    lake.write_whole(marts.weekly_sales(marts.overall_sales(feed_fact(spark, source))), path)
    return lake.read_mart(spark, path, "weekly_sales")


def daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per day: sales, units, trading stores and the best store."""
    return marts.daily_summary(marts.store_product_day(feed_fact(spark, source)))
