"""Telling readers which published daily figures a later load changed.

Beside the marts lies what each landing batch contributed to every day and
store. Loading batches, new or corrected, is compared with it: the difference
in contributions gives each batch's changes, however many batches one load
brings. A change on a day that was published before is a restatement.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.facts import dated_fact
from tillroll.plans import refresh
from tillroll.plans.core import feed_fact
from tillroll.sources import storage, tables

CONTRIBUTIONS = "date_id int, store_id string, revenue long, lines long, batch_id int"
REPORT = "date_id int, store_id string, old_revenue long, new_revenue long, load string, batch_id int"


def restated(held: DataFrame, loaded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The restatements of a load, and its batches' new contributions.

    Both tables have the columns of ``CONTRIBUTIONS``: ``held`` for all batches
    loaded before, ``loaded`` for those of this load, which replace theirs.
    Batches count in their order. A figure that a store did not have before,
    or no longer has, is null.
    """
    batches = loaded.select("batch_id").distinct()
    kept = loaded.where("date_id is not null")
    replaced = held.join(F.broadcast(batches), "batch_id", "left_semi")
    signed = kept.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
    change = signed.groupBy("date_id", "store_id", "batch_id").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(f"{c}_change") for c in ("revenue", "lines")],
        *[F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(0)).alias(c) for c in ("revenue", "lines")],
    )
    # What was published before this load enters as a batch before all others.
    published = held.groupBy("date_id", "store_id").agg(F.sum("revenue").alias("revenue_change"), F.sum("lines").alias("lines_change"))
    steps = change.drop("revenue", "lines").unionByName(published.withColumn("batch_id", F.lit(-1)))
    upto = Window.partitionBy("date_id", "store_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({"revenue": F.sum("revenue_change").over(upto), "lines": F.sum("lines_change").over(upto)})
    of_day = Window.partitionBy("date_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("date_id", "batch_id").agg(F.sum("lines_change").alias("lines_change"))
    days = days.select("date_id", "batch_id", (F.coalesce(F.sum("lines_change").over(of_day), F.lit(0)) > 0).alias("was_published"))
    had = F.col("lines") - F.col("lines_change") > 0
    report = steps.where("batch_id >= 0 and (revenue_change <> 0 or lines_change <> 0)").join(days, ["date_id", "batch_id"])
    report = report.where("was_published").select(
        "batch_id",
        "date_id",
        "store_id",
        F.when(had, F.col("revenue") - F.col("revenue_change")).alias("old_revenue"),
        F.when(F.col("lines") > 0, F.col("revenue")).alias("new_revenue"),
    )
    return report.where(~F.col("old_revenue").eqNullSafe(F.col("new_revenue"))), change.select(
        "date_id", "store_id", "revenue", "lines", "batch_id"
    )


def publish(spark: SparkSession, root: str, fact: DataFrame, batches: Iterable[int], load: str) -> None:
    """Report what loading ``batches`` of ``fact`` changes, then remember their figures.

    ``load`` names this run: a run that failed is repeated under the same name
    and replaces its report. Loading unchanged batches again reports nothing.
    """
    batches = spark.createDataFrame([(b,) for b in batches], "batch_id int")
    sums = dated_fact(fact).join(F.broadcast(batches), "batch_id", "left_semi").groupBy("date_id", "store_id", "batch_id").agg(
        F.sum("order_amount").alias("revenue"), F.count("*").alias("lines")
    )
    # A batch without any sales left still takes part, as a row without a day.
    loaded = sums.unionByName(batches, allowMissingColumns=True)
    path = f"{root}/contributions"
    held = (
        spark.read.schema(CONTRIBUTIONS).parquet(path)
        if storage.path_exists(spark, path)
        else spark.createDataFrame([], CONTRIBUTIONS)
    )
    report, contributions = restated(held, storage.cut_lineage(spark, loaded))
    contributions = storage.cut_lineage(spark, contributions)
    named = report.withColumn("load", F.lit(load))
    for rows, folder, keys in ((named, "restatements", ["load", "batch_id"]), (contributions, "contributions", ["batch_id"])):
        writer = storage.spread_by(rows, "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*keys).parquet(f"{root}/{folder}")


def restatements(spark: SparkSession, root: str) -> DataFrame:
    """All restatements reported so far."""
    return spark.read.schema(REPORT).parquet(f"{root}/restatements")


def restated_days(spark: SparkSession, source: str) -> DataFrame:
    """Publish the store figures of every landing batch in turn; list what later batches changed."""
    root = storage.new_run_folder(spark, "restated_days")
    publish(spark, root, feed_fact(spark, source), refresh.feed_batches(tables.order_feed(spark, source)), "all")
    return restatements(spark, root).select("batch_id", "date_id", "store_id", "old_revenue", "new_revenue")
