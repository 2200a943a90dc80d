"""Market-basket analysis: frequent itemsets, pair affinity and product bundles.

Baskets are the distinct products of an order, so a basket is bounded by the
catalogue however many lines the order has. Itemsets grow by one product a
round, within the baskets that hold them. Pairs are counted on their own:
products too rare to be in any frequent pair leave the baskets first. Counts
are summed before the shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.lines import valid_price, valid_quantity
from tillroll.sources import storage

PAIR_MIN_COUNT = 5
PAIR_MIN_SHARE = 0.0005
ITEMSET_MIN_COUNT = 5
ITEMSET_MIN_SHARE = 0.001
BUNDLE_MIN_LIFT = 1.5


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with at least one valid, named product: ``items`` = its distinct products."""
    return (
        lines.where(valid_quantity() & valid_price() & F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def min_count(n_baskets: int, floor: int, share: float) -> int:
    return max(floor, math.ceil(share * n_baskets))


def frequent_products(basket_df: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Products in at least ``threshold`` baskets (``product``, ``freq``), and the baskets without all others."""
    held = basket_df.select("order_id", F.explode("items").alias("product"))
    singles = held.groupBy("product").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= threshold)
    singles = storage.cut_lineage(basket_df.sparkSession, singles)
    kept = held.join(singles, "product").groupBy("order_id").agg(F.array_sort(F.collect_list("product")).alias("items"))
    return singles, kept


def _extended(held: DataFrame) -> DataFrame:
    """Each ``itemset`` with one of the products ``after`` it added, and those that sort after that one."""
    placed = held.where(F.size("after") > 1).select("itemset", "after", F.posexplode("after").alias("place", "product"))
    return placed.select(
        F.concat("itemset", F.array("product")).alias("itemset"), F.expr("slice(after, place + 2, size(after))").alias("after")
    )


def mine_itemsets(basket_df: DataFrame, threshold: int) -> DataFrame:
    """All itemsets held by at least ``threshold`` baskets: ``items`` (sorted) and ``freq``.

    ``held`` has a row for each frequent itemset of a basket, with the basket's
    products that sort after it. Each round counts the itemsets one product
    longer and drops products that make no frequent one, so later rounds see
    only what the baskets share with frequent itemsets.
    """
    spark = basket_df.sparkSession
    singles, kept = frequent_products(basket_df, threshold)
    found = [singles.select(F.array("product").alias("items"), "freq")]
    held = _extended(kept.select(F.array().cast("array<string>").alias("itemset"), F.col("items").alias("after")))
    while True:
        held = storage.cut_lineage(spark, held)
        longer = held.select("itemset", F.explode("after").alias("product")).groupBy("itemset", "product")
        longer = storage.cut_lineage(spark, longer.agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= threshold))
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(longer.select(F.concat("itemset", F.array("product")).alias("items"), "freq"))
        # Bounded by the share of baskets that an itemset needs, not by the number of baskets.
        fitting = F.broadcast(longer.groupBy("itemset").agg(F.collect_set("product").alias("fitting")))
        trimmed = held.join(fitting, "itemset").select("itemset", F.array_intersect("after", "fitting").alias("after"))
        held = _extended(trimmed.withColumn("after", F.sort_array("after")))


def frequent_itemsets(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Itemsets of any size in at least max(5, 0.1% of baskets), with count and support."""
    b = storage.cut_lineage(spark, baskets(lines))
    n = b.count()
    sets = mine_itemsets(b, min_count(n, ITEMSET_MIN_COUNT, ITEMSET_MIN_SHARE))
    return sets.select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / F.lit(float(max(n, 1)))).alias("support"),
    )


def pair_affinity(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Product pairs bought together in at least max(5, 0.05% of baskets): support, confidence, lift."""
    b = storage.cut_lineage(spark, baskets(lines))
    n = b.count()
    threshold = min_count(n, PAIR_MIN_COUNT, PAIR_MIN_SHARE)
    singles, frequent = frequent_products(b, threshold)
    # Each product meets those after it, one product at a time, so no task holds all pairs of a basket.
    first = frequent.select("items", F.posexplode("items").alias("place", "product_a"))
    pairs = (
        first.select("product_a", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("both"))
        .where(F.col("both") >= threshold)
    )
    a = singles.select(F.col("product").alias("product_a"), F.col("freq").alias("count_a"))
    c = singles.select(F.col("product").alias("product_b"), F.col("freq").alias("count_b"))
    total = F.lit(float(max(n, 1)))
    return (
        pairs.join(a, "product_a")
        .join(c, "product_b")
        .select(
            "product_a",
            "product_b",
            "both",
            "count_a",
            "count_b",
            (F.col("both") / total).alias("support"),
            (F.col("both") / F.col("count_a")).alias("confidence"),
            (F.col("both") * total / (F.col("count_a") * F.col("count_b"))).alias("lift"),
        )
    )


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex of its component.

    Iterative min-label propagation over DataFrames: each round joins the
    edges with the current labels and keeps the smallest label seen. It stops
    when no label changes; every round's labels are a reliable checkpoint, so
    the plan never grows with the number of rounds.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = storage.cut_lineage(spark, both.distinct())
    labels = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label")).withColumnRenamed("src", "id")
    labels = storage.cut_lineage(spark, labels)
    while True:
        incoming = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("offered")
        )
        updated = labels.join(incoming.withColumnRenamed("dst", "id"), "id", "left").select(
            "id",
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
            (F.col("offered") < F.col("label")).alias("changed"),
        )
        updated = storage.cut_lineage(spark, updated)
        changed = updated.where("changed").count()
        labels = updated.select("id", "label")
        if changed == 0:
            return labels


def bundles(spark: SparkSession, affinity: DataFrame, min_lift: float = BUNDLE_MIN_LIFT) -> DataFrame:
    """Products linked by lift >= ``min_lift``, grouped into connected bundles."""
    edges = affinity.where(F.col("lift") >= min_lift).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst")
    )
    labels = connected_components(spark, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("bundle_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("product_id"), F.col("label").alias("bundle"), "bundle_size"
    )
