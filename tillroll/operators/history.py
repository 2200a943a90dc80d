"""Catalogue entries through time: every version with its period, and the price in force at a sale.

Catalogue files land again and again, each landing replacing what the file
listed before. An entry's history is the runs of landings that list it with the
same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entry_versions(landings: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """One row per file, ``key`` and longest run of landings with the same values, with ``valid_from`` and ``valid_to``.

    ``landings`` has ``file_name`` and ``landed_at`` of every landing, those
    that list nothing included. ``entries`` has these two, ``key`` and its
    values. A landing whose rows for a key differ doesn't list that key. The
    last version of a key that its file still lists has no ``valid_to``.
    """
    values = [c for c in entries.columns if c not in ("file_name", "landed_at", key)]
    in_turn = Window.partitionBy("file_name").orderBy("landed_at")
    numbered = landings.select("file_name", "landed_at").distinct().select(
        "file_name", "landed_at", F.row_number().over(in_turn).alias("landing"), F.lead("landed_at").over(in_turn).alias("next_at")
    )
    row = F.struct(*values)
    listed = (
        entries.groupBy("file_name", "landed_at", key)
        .agg(F.min(row).alias("entry"), F.max(row).alias("other"))
        .where(F.col("entry").eqNullSafe(F.col("other")))
        .join(numbered, ["file_name", "landed_at"])
    )
    of_key = Window.partitionBy("file_name", key).orderBy("landing")
    goes_on = (F.lag("landing").over(of_key) == F.col("landing") - 1) & F.lag("entry").over(of_key).eqNullSafe(F.col("entry"))
    runs = listed.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("starts").over(of_key))
    return (
        runs.groupBy("file_name", key, "run")
        .agg(F.first("entry").alias("entry"), F.min("landed_at").alias("valid_from"), F.max_by("next_at", "landing").alias("valid_to"))
        .select("file_name", key, "entry.*", "valid_from", "valid_to")
    )


def with_price_in_force(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """``lines`` with ``valid_from`` and ``list_price`` of the catalogue version in force at ``order_ts``.

    ``order_ts`` has no time zone and is read as UTC. If several files have a
    version in force, the latest one counts, then that of the last file name.
    Each line stays one row; both columns are null where nothing was in force.

    A product's versions, few as they are, lie in one row. So lines are joined
    by equal product ids alone, and Spark can broadcast the versions or split
    a product that sells more than others.
    """
    period = F.struct("valid_from", "file_name", "valid_to", F.col("unit_price").alias("list_price"))
    latest_first = versions.groupBy("product_id").agg(F.sort_array(F.collect_list(period), asc=False).alias("_versions"))
    # Moments as microseconds since 1970, whatever the session's time zone.
    sold_at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', order_ts)")
    in_force = F.filter(
        "_versions",
        lambda v: (F.unix_micros(v["valid_from"]) <= F.col("_sold_at"))
        & (v["valid_to"].isNull() | (F.unix_micros(v["valid_to"]) > F.col("_sold_at"))),
    )
    return (
        lines.withColumn("_sold_at", sold_at)
        .join(latest_first, "product_id", "left")
        .withColumn("_version", F.get(in_force, F.lit(0)))
        .select(*lines.columns, "_version.valid_from", "_version.list_price")
    )
