"""Catalogue tables: conforming them to one row per key and joining them on.

A key whose rows are identical counts once; a key whose rows disagree is
ambiguous and resolves to nothing, so it can never multiply revenue in a
join. Conforming is one hash aggregate (min and max of the row per key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, quarter_label, sunday_week, weekend_label


DIMENSION_KEYS = {"product": "product_id", "store": "store_id", "category": "category_id"}


def key_status(dim: DataFrame, key: str) -> DataFrame:
    """Per key: row count, the row itself (``row``) and whether all rows agree."""
    others = [c for c in dim.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(row).alias("lo"), F.max(row).alias("hi"))
        .select(
            key,
            "rows",
            F.col("lo").alias("row"),
            F.col("lo").eqNullSafe(F.col("hi")).alias("agrees"),
        )
    )


def conform(dim: DataFrame, key: str) -> DataFrame:
    """One row per key whose rows all agree; conflicting keys are left out."""
    return key_status(dim, key).where("agrees").select(key, "row.*")


def conflicting_rows(dim: DataFrame, key: str) -> DataFrame:
    """The input rows of keys whose rows disagree."""
    bad = key_status(dim, key).where(~F.col("agrees")).select(key)
    return dim.join(bad, key, "left_semi")


def product_attributes(products: DataFrame) -> DataFrame:
    return conform(products, "product_id").select("product_id", "product_name", "category_id")


def store_attributes(stores: DataFrame) -> DataFrame:
    return conform(stores, "store_id").select("store_id", "city")


def category_attributes(categories: DataFrame) -> DataFrame:
    return conform(categories, "category_id").select("category_id", "category_name")


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``category_id``; nulls for unknown or ambiguous ids."""
    dim = product_attributes(products)
    return df.join(dim, "product_id", "left").select(*df.columns, "product_name", "category_id")


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add only ``category_id`` from the products."""
    dim = product_attributes(products).select("product_id", "category_id")
    return df.join(dim, "product_id", "left").select(*df.columns, "category_id")


def with_product_name(df: DataFrame, products: DataFrame) -> DataFrame:
    dim = product_attributes(products).select("product_id", "product_name")
    return df.join(dim, "product_id", "left").select(*df.columns, "product_name")


def with_store(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``city``; null for a null, unknown or ambiguous store id."""
    dim = store_attributes(stores)
    return df.join(dim, "store_id", "left").select(*df.columns, "city")


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    dim = category_attributes(categories)
    return df.join(dim, "category_id", "left").select(*df.columns, "category_name")


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its attributes.

    Its size is fixed by the two dates, so it is always safe to broadcast.
    """
    bounds = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    return calendar_between(bounds)


def calendar_between(bounds: DataFrame) -> DataFrame:
    """The calendar from ``lo`` to ``hi`` of a one-row DataFrame of dates (empty when null)."""
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        date_key("date").alias("date_id"),
        "date",
        F.dayofmonth("date").alias("day"),
        sunday_week("date").alias("week"),
        F.month("date").alias("month"),
        quarter_label("date").alias("quarter"),
        F.year("date").alias("year"),
        weekend_label("date").alias("is_weekend"),
    )


def with_calendar(df: DataFrame, cal: DataFrame, columns=("year", "month", "quarter", "week", "is_weekend")) -> DataFrame:
    """Add calendar attributes of ``date_id``; nulls outside the calendar."""
    dim = F.broadcast(cal.select("date_id", *columns))
    return df.join(dim, "date_id", "left").select(*df.columns, *columns)
