"""Data-quality operators: deduplication, referential integrity and batch reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.contents import content_digest
from tillroll.functions.dates import order_time
from tillroll.functions.lines import length, valid_price, valid_quantity
from tillroll.operators.dimensions import conform, key_status
from tillroll.schemas import FACT_COLUMNS
from tillroll.sources import storage

FACT_GRAIN = ["order_id", "product_id", "store_id", "date_id"]


def deduplicate(fact: DataFrame, *extra: Column) -> DataFrame:
    """One row per order, product, store and day: the latest batch wins, then the
    larger quantity, then the larger amount. Nulls are values of the grain.
    ``extra`` aggregates over the repeats follow as further columns.

    A single aggregate with ``max`` of a struct, for which Spark sorts the rows.
    Few rows are repeats, so they are dealt by the grain first: they are sorted
    once, and no task has to hold a whole input split.
    """
    best = F.max(F.struct("batch_id", "quantity", "order_amount")).alias("best")
    merged = fact.repartition(*FACT_GRAIN).groupBy(*FACT_GRAIN).agg(best, *extra)
    return merged.select(
        "order_id",
        "store_id",
        "product_id",
        "date_id",
        F.col("best.batch_id").alias("batch_id"),
        F.col("best.quantity").alias("quantity"),
        F.col("best.order_amount").alias("order_amount"),
        *merged.columns[len(FACT_GRAIN) + 1 :],
    )


def _keys(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def conforming(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact rows whose product, store and day all resolve (semi joins, rows unchanged)."""
    return (
        fact.where(F.col("date_id").isNotNull())
        .join(_keys(products, "product_id"), "product_id", "left_semi")
        .join(_keys(stores, "store_id"), "store_id", "left_semi")
        .select(*FACT_COLUMNS)
    )


def verify(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """The deduplicated dated fact with ``delivered_amount`` over all repeats and ``verified``.

    A row is verified when its product and store both resolve.
    """
    rows = deduplicate(fact.where(F.col("date_id").isNotNull()), F.sum("order_amount").alias("delivered_amount"))
    known_products = _keys(products, "product_id").withColumn("known_product", F.lit(True))
    known_stores = _keys(stores, "store_id").withColumn("known_store", F.lit(True))
    resolved = rows.join(known_products, "product_id", "left").join(known_stores, "store_id", "left")
    verified = F.col("known_product").isNotNull() & F.col("known_store").isNotNull()
    return resolved.select(*rows.columns, verified.alias("verified"))


def verification_by_day(verified: DataFrame) -> DataFrame:
    """Each day's revenue in three parts: verified, not resolving, and delivered more than once."""
    amount = F.col("order_amount")
    return verified.groupBy("date_id").agg(
        F.sum(F.when(F.col("verified"), amount).otherwise(0)).alias("verified_sales"),
        F.sum(F.when(F.col("verified"), 0).otherwise(amount)).alias("orphan_sales"),
        F.sum(F.col("delivered_amount") - amount).alias("repeated_sales"),
    )


def orphans(fact: DataFrame, products: DataFrame, stores: DataFrame, categories: DataFrame) -> DataFrame:
    """Keys that do not resolve, with the number of rows carrying each.

    The fact is counted once by product and store; all its keys derive from those counts.
    """
    undated = F.when(F.col("date_id").isNull(), 1).otherwise(0)
    counts = storage.cut_lineage(
        fact.sparkSession,
        fact.groupBy("product_id", "store_id").agg(F.count(F.lit(1)).alias("n"), F.sum(undated).alias("undated")),
    )

    def unresolved(child: DataFrame, key: str, parent: DataFrame, parent_key: str, label: str) -> DataFrame:
        counted = child.groupBy(F.col(key).alias("key")).agg(F.sum("n").alias("row_count"))
        known = _keys(parent, parent_key).withColumnRenamed(parent_key, "key")
        return counted.join(known, "key", "left_anti").select(
            F.lit(label).alias("dimension"), F.col("key").cast("string"), "row_count"
        )

    missing_day = counts.agg(F.sum("undated").alias("row_count"))
    missing_day = missing_day.where(F.col("row_count") > 0).select(
        F.lit("date").alias("dimension"), F.lit(None).cast("string").alias("key"), "row_count"
    )
    return (
        unresolved(counts, "product_id", products, "product_id", "product")
        .unionByName(unresolved(counts, "store_id", stores, "store_id", "store"))
        .unionByName(missing_day)
        .unionByName(unresolved(products.withColumn("n", F.lit(1)), "category_id", categories, "category_id", "category"))
    )


def dimension_status(dim: DataFrame, key: str, label: str) -> DataFrame:
    """One row per key: how many input rows it has and whether they agree."""
    return key_status(dim, key).select(
        F.lit(label).alias("dimension"),
        F.col(key).cast("string").alias("key"),
        F.col("rows").cast("long").alias("rows"),
        F.when(F.col("agrees"), F.lit("ok")).otherwise(F.lit("conflict")).alias("status"),
    )


def batch_quality(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Per landing batch: orders, repeats, empty orders, bad times, lines and line defects.

    Line counts use higher-order functions over ``items`` row by row, so the
    report needs no explode and no shuffle beyond the final per-batch aggregate.
    """
    items = F.col("items")

    def q_ok(x):
        return x["quantity"].isNotNull() & (x["quantity"] > 0)

    def p_ok(x):
        return x["unit_price"].isNotNull() & (x["unit_price"] > 0)

    n_lines = length(items)
    n_bad_q = length(F.filter(items, lambda x: ~q_ok(x)))
    n_bad_p = length(F.filter(items, lambda x: q_ok(x) & ~p_ok(x)))
    known_store = _keys(stores, "store_id").withColumn("known", F.lit(True))
    rows = feed.join(known_store, "store_id", "left")
    per_row = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(items.isNull() | (F.size(items) == 0), 1).otherwise(0)).cast("long").alias("empty_orders"),
        F.sum(F.when(order_time("order_timestamp").isNull(), 1).otherwise(0)).cast("long").alias("bad_timestamp"),
        F.sum(n_lines).cast("long").alias("lines"),
        F.sum(n_bad_q).cast("long").alias("bad_quantity"),
        F.sum(n_bad_p).cast("long").alias("bad_price"),
        F.sum(F.when(F.col("known").isNull(), 1).otherwise(0)).cast("long").alias("unknown_store"),
    )
    distinct_rows = (
        feed.groupBy("batch_id", content_digest(*feed.columns).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("batch_id")
        .agg(F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"))
    )
    return per_row.join(distinct_rows, "batch_id", "left").select(
        "batch_id",
        "orders",
        "repeated_rows",
        "empty_orders",
        "bad_timestamp",
        "lines",
        "bad_quantity",
        "bad_price",
        (F.col("lines") - F.col("bad_quantity") - F.col("bad_price")).alias("valid_lines"),
        "unknown_store",
    )


def repeated_orders(feed: DataFrame) -> DataFrame:
    """Orders held by two or more feed rows: copies, batches and distinct contents."""
    content = content_digest("store_id", "order_timestamp", "items")
    per_content = feed.groupBy("order_id", content.alias("content"), "batch_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        per_content.groupBy("order_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            F.count_distinct("content").alias("variants"),
        )
        .where(F.col("rows") >= 2)
    )


def catalogue_price_deviation(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold at other than their catalogue price, and the revenue difference."""
    catalogue = conform(products, "product_id").where(F.col("unit_price").isNotNull())
    catalogue = (
        catalogue.select("product_id", F.col("unit_price").alias("catalogue_price"))
    )
    per_price = (
        lines.where(valid_quantity() & valid_price())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )
    deviating = per_price.join(catalogue, "product_id").where(
        F.col("unit_price") != F.col("catalogue_price")
    )
    return deviating.groupBy("product_id", "catalogue_price").agg(
        F.sum("lines").alias("deviating_lines"),
        F.min("unit_price").alias("min_line_price"),
        F.max("unit_price").alias("max_line_price"),
        F.sum(F.col("units") * (F.col("catalogue_price") - F.col("unit_price"))).alias("revenue_gap"),
    )


def reconcile(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count and money total of each named source, one row per source."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.sum(money).alias("total")).select(
            F.lit(name).alias("source"), "rows", "total"
        )
        for name, (df, money) in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

