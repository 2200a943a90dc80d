"""What amended orders changed between their first and their last delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.contents import content_digest
from tillroll.functions.lines import valid_price, valid_quantity


def amended_orders(feed: DataFrame) -> DataFrame:
    """Orders whose content differs between their first and last batch.

    Returns ``order_id``, ``old_batch``, ``new_batch``, and in ``old_copies`` and
    ``new_copies`` how often each version was delivered there. An order with
    several contents in one of the two batches has no clear version and is left out.
    """
    digest = content_digest("store_id", "order_timestamp", "items")
    versions = feed.groupBy("order_id", "batch_id", digest.alias("digest")).agg(F.count("*").alias("copies"))
    deliveries = versions.groupBy("order_id", "batch_id").agg(
        F.count("*").alias("contents"), F.min("digest").alias("digest"), F.max("copies").alias("copies")
    )
    delivery = F.struct("batch_id", "contents", "digest", "copies")
    ends = deliveries.groupBy("order_id").agg(F.min(delivery).alias("old"), F.max(delivery).alias("new"))
    return ends.where("old.contents = 1 and new.contents = 1 and old.digest <> new.digest").select(
        "order_id",
        F.col("old.batch_id").alias("old_batch"),
        F.col("new.batch_id").alias("new_batch"),
        F.col("old.copies").alias("old_copies"),
        F.col("new.copies").alias("new_copies"),
    )


def order_amendments(feed: DataFrame) -> DataFrame:
    """Units and amount, before and after, of each product that an amendment changed.

    Only lines with a positive quantity and price count; a null product is a
    product. A product missing from a version has 0 there. Orders whose lines
    only moved give no row. Only digests of the orders are compared; the lines are
    read for amended orders alone.
    """
    amended = amended_orders(feed)
    is_old = F.col("batch_id") == F.col("old_batch")
    lines = (
        feed.select("order_id", "batch_id", "items")
        .join(amended, "order_id")
        .where(is_old | (F.col("batch_id") == F.col("new_batch")))
        .select("order_id", is_old.alias("is_old"), "old_copies", "new_copies", F.inline("items"))
        .where(valid_quantity("quantity") & valid_price("unit_price"))
    )

    def total(value: str, old: bool) -> Column:
        # Copies of a version carry the same lines, so their sum is a multiple of the version's.
        copies = "old_copies" if old else "new_copies"
        return F.expr(f"coalesce(sum({value}) filter (where is_old = {old}), 0) div {copies}")

    changes = lines.groupBy("order_id", "product_id", "old_copies", "new_copies").agg(
        total("quantity", True).alias("old_units"),
        total("quantity", False).alias("new_units"),
        total("quantity * unit_price", True).alias("old_amount"),
        total("quantity * unit_price", False).alias("new_amount"),
    )
    return changes.drop("old_copies", "new_copies").where("old_units <> new_units or old_amount <> new_amount")
