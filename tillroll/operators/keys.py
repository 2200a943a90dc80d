"""Repairing keys that the catalogue doesn't know: misspelt, padded or in another case."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_key(key: str) -> Column:
    """A key without spaces at its ends and in lower case, as far as A to Z go."""
    return F.translate(F.trim(F.col(key)), string.ascii_uppercase, string.ascii_lowercase)


def _shortened(key: Column) -> Column:
    """The key itself and every text that is left when one of its characters goes."""
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))))
    return F.array_distinct(F.concat(F.array(key), without))


def propose_keys(unknown: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """For each row of ``unknown`` (distinct ``key``), how many ``known`` keys it may stand for, and which if only one.

    Keys that differ in padding or case only are candidates; failing these,
    keys that one inserted, deleted or replaced character turns into each
    other. Two such keys become equal when each loses at most one character,
    so candidates meet in a join on these shortened keys: nothing is compared
    with the whole catalogue.
    """
    wrong = unknown.withColumn("_plain", plain_key(key))
    right = known.select(F.col(key).alias("_proposed")).where("_proposed is not null").distinct()
    right = right.withColumn("_right", plain_key("_proposed"))
    pairs = (
        wrong.select(key, "_plain", F.explode(_shortened(F.col("_plain"))).alias("_short"))
        .join(right.select("_proposed", "_right", F.explode(_shortened(F.col("_right"))).alias("_short")), "_short")
        .withColumn("_distance", F.levenshtein("_plain", "_right"))
        .where("_distance <= 1")
        .select(key, "_proposed", "_distance")
        .distinct()
    )
    found = pairs.groupBy(key, "_distance").agg(F.count("*").alias("n"), F.min("_proposed").alias("only"))
    nearest = found.groupBy(key).agg(F.min_by(F.struct("n", "only"), "_distance").alias("_best"))
    return wrong.join(nearest, key, "left").select(
        *unknown.columns,
        F.coalesce("_best.n", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("_best.n") == 1, F.col("_best.only")).alias("proposed_key"),
    )


def orphan_keys(fact: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of the fact that ``table`` lacks as written, with their ``row_count``."""
    used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("row_count"))
    return used.join(table.select(key), key, "left_anti")
