"""Sales analytics jobs over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics, drivers, levels, marts
from tillroll.plans.core import feed_fact, order_lines
from tillroll.sources import tables

# Default day range of the range reports: the last two months of 2026.
RANGE_FIRST = 20261101
RANGE_LAST = 20261231


def _store_revenue(spark: SparkSession, source: str) -> DataFrame:
    return marts.store_revenue(feed_fact(spark, source))


def monthly_store_revenue(spark: SparkSession, source: str) -> DataFrame:
    return analytics.monthly_store_revenue(feed_fact(spark, source))


def store_revenue_moving_avg(spark: SparkSession, source: str) -> DataFrame:
    return analytics.moving_average(_store_revenue(spark, source))


def store_week_over_week(spark: SparkSession, source: str) -> DataFrame:
    return analytics.week_over_week(_store_revenue(spark, source))


def store_daily_rank(spark: SparkSession, source: str) -> DataFrame:
    return analytics.store_daily_rank(_store_revenue(spark, source))


def city_daily_sales(spark: SparkSession, source: str) -> DataFrame:
    return analytics.city_daily_sales(feed_fact(spark, source), tables.stores(spark, source))


def basket_metrics(spark: SparkSession, source: str) -> DataFrame:
    return analytics.basket_metrics(feed_fact(spark, source))


def hourly_sales_profile(spark: SparkSession, source: str) -> DataFrame:
    return analytics.hourly_profile(order_lines(spark, source))


def weekday_weekend_trend(spark: SparkSession, source: str) -> DataFrame:
    return analytics.weekday_weekend_trend(_store_revenue(spark, source))


def product_pareto(spark: SparkSession, source: str) -> DataFrame:
    return analytics.product_pareto(feed_fact(spark, source))


def product_sales_span(spark: SparkSession, source: str) -> DataFrame:
    return analytics.product_sales_span(feed_fact(spark, source))


def dormant_products(spark: SparkSession, source: str) -> DataFrame:
    return analytics.dormant_products(feed_fact(spark, source), tables.products(spark, source))


def store_category_share(spark: SparkSession, source: str) -> DataFrame:
    return analytics.store_category_share(feed_fact(spark, source), tables.products(spark, source))


def category_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    return analytics.category_revenue_trend(
        feed_fact(spark, source), tables.products(spark, source), tables.categories(spark, source)
    )


def sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    return analytics.sales_rollup(
        feed_fact(spark, source), tables.products(spark, source), tables.stores(spark, source)
    )


def top_products_range(spark: SparkSession, source: str, first: int = RANGE_FIRST, last: int = RANGE_LAST) -> DataFrame:
    return analytics.top_products_range(feed_fact(spark, source), tables.products(spark, source), first, last)


def anomaly_store_days(spark: SparkSession, source: str) -> DataFrame:
    return analytics.anomaly_store_days(_store_revenue(spark, source))


def returns_report(spark: SparkSession, source: str) -> DataFrame:
    return analytics.returns_report(order_lines(spark, source))


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    return analytics.basket_size_distribution(feed_fact(spark, source))


def batch_day_coverage(spark: SparkSession, source: str) -> DataFrame:
    return analytics.batch_day_coverage(feed_fact(spark, source))


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    return analytics.late_arrival_report(feed_fact(spark, source))


def store_missing_days(spark: SparkSession, source: str) -> DataFrame:
    return analytics.store_missing_days(_store_revenue(spark, source))


def like_for_like_sales(spark: SparkSession, source: str) -> DataFrame:
    """Year-over-year growth per month of the stores that traded in both years."""
    return analytics.like_for_like_sales(monthly_store_revenue(spark, source))


def suspected_stockouts(spark: SparkSession, source: str) -> DataFrame:
    """Sales gaps per store and product that chance doesn't explain."""
    return analytics.suspected_stockouts(feed_fact(spark, source))


def revenue_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    """For every day, the few cities, stores and categories behind its change from a week earlier."""
    products, stores = tables.products(spark, source), tables.stores(spark, source)
    return drivers.change_drivers(marts.category_sales(feed_fact(spark, source), products, stores))


def store_level_shifts(spark: SparkSession, source: str) -> DataFrame:
    """When each store's share of all sales moved to a lasting new level."""
    return levels.store_level_shifts(_store_revenue(spark, source))
