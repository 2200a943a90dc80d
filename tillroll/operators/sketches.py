"""Approximate aggregates for cheap dashboards at scale.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
they keep exact coupon lists while a group is small, so small stores and
months are counted exactly, and switch to a fixed-size HLL array of 2^14
registers (about 0.8% relative standard error) once a group grows.
Quantiles use Spark's Greenwald-Khanna summaries. Both merge partial sketches
map-side, so a hot store or month costs one sketch per task, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import with_store
from tillroll.operators.facts import dated_fact
from tillroll.sources import storage

# log2 of the number of HLL registers of the distinct-count sketches.
DISTINCT_LG_K = 14
# Accuracy parameter of the quantile summaries (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def _month_keys():
    return [
        (F.col("date_id") / 10000).cast("int").alias("year"),
        ((F.col("date_id") / 100).cast("int") % 100).cast("int").alias("month"),
        F.col("store_id"),
    ]


def distinct_estimate(column: str, lg_k: int = DISTINCT_LG_K):
    """Aggregate expression: estimated number of distinct non-null values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_distinct_orders(fact: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct orders per year, month and store."""
    return (
        dated_fact(fact)
        .groupBy(*_month_keys())
        .agg(distinct_estimate("order_id", lg_k).alias("approx_orders"))
    )


def approx_distinct_products(fact: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null products per year, month and store."""
    return (
        dated_fact(fact)
        .groupBy(*_month_keys())
        .agg(F.coalesce(distinct_estimate("product_id", lg_k), F.lit(0.0)).alias("approx_products"))
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of order value per store.

    An order's value is summed exactly first (one row per store and order),
    then the per-store quantile summary is built from those values.
    """
    per_order = (
        fact.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "order_id")
        .agg(F.sum("order_amount").alias("value"))
    )
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return per_order.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "store_id",
        "orders",
        F.col("q")[0].cast("double").alias("median_value"),
        F.col("q")[1].cast("double").alias("p90_value"),
    )


def heavy_hitters(fact: DataFrame, share: float = 0.005) -> DataFrame:
    """Products selling at least ``share`` of all units, with their unit counts.

    Units are summed per product with map-side partial aggregation, so the
    shuffle carries one partial per product and task; the grand total is a
    one-row aggregate joined back by broadcast. The counts are exact, which
    is within any error bound a sketch would be allowed.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    per_product = storage.cut_lineage(fact.sparkSession, per_product)
    total = per_product.agg(F.sum("units").alias("all_units")).withColumn("one", F.lit(1))
    return (
        per_product.withColumn("one", F.lit(1))
        .join(F.broadcast(total), "one")
        .where(F.col("units") >= F.lit(share) * F.col("all_units"))
        .select("product_id", F.col("units").cast("double").alias("approx_units"))
    )


def daily_sketches(fact: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per day and store: small summaries of the distinct orders and products, which can be united later."""
    return (
        dated_fact(fact)
        .groupBy("date_id", "store_id")
        .agg(F.hll_sketch_agg("order_id", lg_k).alias("orders"), F.hll_sketch_agg("product_id", lg_k).alias("products"))
    )


def distinct_by_city(sketches: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct orders and products per city over all days of ``sketches``, each value counted once."""
    united = with_store(sketches, stores).groupBy("city").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(f"approx_{c}") for c in ("orders", "products")]
    )
    return united.select("city", "approx_orders", F.coalesce("approx_products", F.lit(0.0)).alias("approx_products"))
