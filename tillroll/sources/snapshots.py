"""CSV snapshots of the daily marts: one headed, sorted file per mart and day.

A day's files are ``dt=<date_id>/<mart>.csv``. Each mart is shuffled by day so
one task writes one day, sorted within the task, into a folder of this export.
Each file then takes its final name in one step, over the file of an earlier
export, so readers never see half a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import storage

# Columns written per mart (date_id becomes the folder) and the sort order of rows.
SNAPSHOT_LAYOUT = {
    "daily_store_revenue": (["store_id", "daily_store_revenue"], ["store_id"], 1),
    "daily_overall_sales": (["total_sales", "total_quantity"], [], 0),
}

#: A quote within a value is doubled, as spreadsheets expect.
QUOTING = {"quote": '"', "escape": '"'}


def export_mart(mart: DataFrame, name: str, dest: str) -> None:
    """Write the days that ``mart`` holds, replacing their files; other days keep theirs."""
    spark = mart.sparkSession
    columns, order, _ = SNAPSHOT_LAYOUT[name]
    fresh = f"{dest}/_{name}-{uuid.uuid4().hex[:12]}"
    (
        storage.spread_by(mart.select(F.col("date_id").alias("dt"), *columns), "dt")
        .sortWithinPartitions("dt", *order)
        .write.options(header=True, **QUOTING)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("dt")
        .csv(fresh)
    )
    storage.place_partition_files(spark, fresh, dest, f"{name}.csv")
    storage.delete_path(spark, fresh)


def read_snapshots(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """One row per exported file: mart, date_id, header, data rows and money total read back.

    Values may hold commas, quotes and line breaks.
    """
    columns, _, money_index = SNAPSHOT_LAYOUT[name]
    whole = spark.read.schema("value string, dt int").text(dest, wholetext=True, pathGlobFilter=f"{name}.csv")
    headers = whole.select("dt", F.substring_index("value", "\n", 1).alias("header"))
    fields = ", ".join(f"{c} string" for c in columns)
    rows = spark.read.schema(f"{fields}, dt int").csv(dest, pathGlobFilter=f"{name}.csv", header=True, multiLine=True, **QUOTING)
    sums = rows.groupBy("dt").agg(
        F.count("*").alias("data_rows"), F.sum(F.col(columns[money_index]).cast("long")).alias("total")
    )
    return headers.join(sums, "dt", "left").select(
        F.lit(name).alias("mart"),
        F.col("dt").alias("date_id"),
        "header",
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
    )
