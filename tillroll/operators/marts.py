"""The five daily sales marts, product ranking and the daily report data.

Aggregates are taken before any catalogue join (valid because conformed
catalogues have one row per key), so joins see day-level rows, not lines.
Every aggregate runs as a partial (map-side) and a final hash aggregate, which
absorbs hot keys such as one store holding a tenth of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import key_date, sunday_week, weekend_label
from tillroll.operators.dimensions import with_category, with_product_name, with_store
from tillroll.operators.facts import dated_fact

TOP_K = 5


def store_product_day(fact: DataFrame) -> DataFrame:
    """Sales and units per day, store and product: the base every daily mart derives from.

    Few lines share all three keys, so they are dealt by day and store first: no
    task then holds the groups of a whole input split.
    """
    lines = dated_fact(fact).select("date_id", "store_id", "product_id", "order_amount", "quantity")
    return (
        lines.repartition("date_id", "store_id")
        .groupBy("date_id", "store_id", "product_id")
        .agg(F.sum("order_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    )


def store_revenue(base: DataFrame) -> DataFrame:
    """Revenue per day and store (``base`` is the fact or ``store_product_day``)."""
    amount = "total_sales" if "total_sales" in base.columns else "order_amount"
    return (
        dated_fact(base)
        .groupBy("date_id", "store_id")
        .agg(F.sum(amount).alias("daily_store_revenue"))
    )


def product_sales(base: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per day, store and product, with the product's catalogue name."""
    if "total_sales" not in base.columns:
        base = store_product_day(base)
    named = with_product_name(base.select("date_id", "store_id", "product_id", "total_sales"), products)
    return named.select("date_id", "store_id", "product_id", "product_name", "total_sales")


def rank_products(sales: DataFrame) -> DataFrame:
    """Rank products within day and store by revenue, highest first; ties share a rank."""
    w = Window.partitionBy("date_id", "store_id").orderBy(F.col("total_sales").desc())
    return sales.withColumn("rank", F.rank().over(w).cast("int"))


def top_products(sales: DataFrame, k: int = TOP_K) -> DataFrame:
    """Products ranked ``k`` or better, ties at the cut included.

    Filtering a ``rank`` with a literal bound is planned as a window group
    limit, which trims each group before and after the shuffle.
    """
    return rank_products(sales).where(F.col("rank") <= F.lit(k))


def merged_sales(base: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """``store_product_day`` with the products below the top ``k`` of their day and store merged by category.

    Every daily mart derives from it. It holds a few rows per day and store,
    however many lines and products were sold; only those of top products have
    a ``rank``.
    """
    ranked = with_category(rank_products(base), products)
    is_top = F.col("rank") <= F.lit(k)
    return ranked.groupBy(
        "date_id",
        "store_id",
        "category_id",
        F.when(is_top, F.col("product_id")).alias("product_id"),
        F.when(is_top, F.col("rank")).alias("rank"),
    ).agg(F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity"))


def daily_marts(sales: DataFrame, products: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    """The four daily marts by name, from ``merged_sales``."""
    return {
        "daily_store_revenue": store_revenue(sales),
        "daily_top_products": named_top_products(sales, products),
        "daily_category_sales": category_sales(sales, products, stores),
        "daily_overall_sales": overall_sales(sales),
    }


def named_top_products(base: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top products of ``store_product_day`` or ``merged_sales`` with their names, joined to the few ranked rows only."""
    top = base.where(F.col("rank") <= F.lit(k)) if "rank" in base.columns else top_products(base, k)
    top = with_product_name(top, products)
    return top.select("date_id", "store_id", "product_id", "product_name", "total_sales", "rank")


def category_sales(base: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per day, store, city and category; unknown ids keep their revenue under null."""
    if "total_sales" not in base.columns:
        base = store_product_day(base)
    if "category_id" not in base.columns:
        base = with_category(base.select("date_id", "store_id", "product_id", "total_sales"), products)
    per_category = base.groupBy("date_id", "store_id", "category_id").agg(
        F.sum("total_sales").alias("daily_category_sales")
    )
    return with_store(per_category, stores).select(
        "date_id", "store_id", "city", "category_id", "daily_category_sales"
    )


def overall_sales(base: DataFrame) -> DataFrame:
    """Revenue and units per day across all stores."""
    if "total_sales" in base.columns:
        amount, units = "total_sales", "total_quantity"
    else:
        amount, units = "order_amount", "quantity"
    return (
        dated_fact(base)
        .groupBy("date_id")
        .agg(F.sum(amount).alias("total_sales"), F.sum(units).alias("total_quantity"))
    )


def weekly_sales(daily_overall: DataFrame) -> DataFrame:
    """Revenue and units per year, Sunday-based week and weekend flag.

    Built from the one-row-per-day overall mart, so a week is always summed
    over all of its days, however they were loaded.
    """
    d = key_date("date_id")
    return (
        daily_overall.select(
            F.year(d).alias("year"),
            sunday_week(d).alias("week"),
            weekend_label(d).alias("is_weekend"),
            "total_sales",
            "total_quantity",
        )
        .groupBy("year", "week", "is_weekend")
        .agg(F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity"))
    )


def daily_summary(base: DataFrame) -> DataFrame:
    """Per day: sales, units, trading stores and the best store with its revenue.

    ``base`` is ``store_product_day``. The best store is the largest revenue,
    ties going to the smallest id; null stores are never counted or chosen.
    """
    per_store = base.groupBy("date_id", "store_id").agg(
        F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity")
    )
    named = F.struct((-F.col("total_sales")).alias("neg"), "store_id", "total_sales")
    best = F.min(F.when(F.col("store_id").isNotNull(), named)).alias("best")
    per_day = per_store.groupBy("date_id").agg(
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        F.count("store_id").alias("trading_stores"),
        best,
    )
    return per_day.select(
        "date_id",
        "total_sales",
        "total_quantity",
        "trading_stores",
        F.col("best.store_id").alias("best_store"),
        F.col("best.total_sales").alias("best_store_revenue"),
    )
