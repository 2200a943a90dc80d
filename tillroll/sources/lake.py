"""The partitioned Parquet lake: fact, marts and CSV snapshots.

Layout under a lake root::

    fact/date_id=<d>/batch_id=<b>/        line-level fact
    marts/<daily mart>/date_id=<d>/       four daily marts
    marts/weekly_sales/                   weekly mart, rewritten whole
    snapshots/dt=<d>/<mart>.csv           one headed CSV per mart and day
    calendar/                             attributes of every day from the first sale to the last
    bronze/batch_id=<b>/                  raw day files as they landed
    file_status/batch_id=<b>/             whether each day file was accepted, or why not

Partitioning the fact by landing batch as well as by day lets a batch be
reloaded without touching rows that other batches delivered for the same day.
Writes use dynamic partition overwrite, so a rerun replaces, never appends.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sources import storage

FACT_PARTITIONS = ["date_id", "batch_id"]
#: The folder name of rows without an order day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
PARTITION_FOLDER = re.compile(r"/date_id=([^/]+)/batch_id=([^/]+)/[^/]+$")
#: Shares that fact rows are dealt to before writing, per shuffle partition of the session, at most.
WRITE_SHARES = 10


class Lake:
    """Paths of one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def calendar(self) -> str:
        return f"{self.root}/calendar"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def file_status(self) -> str:
        return f"{self.root}/file_status"


def _dynamic_overwrite(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet") -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .format(fmt)
        .save(path)
    )


def write_fact(fact: DataFrame, path: str) -> None:
    """Write fact rows, replacing only the (date_id, batch_id) partitions they cover.

    The rebalance hint clusters rows of one partition into few files, and
    adaptive execution splits a partition that is too large into several
    tasks, so a hot day cannot end up in one task. Each of those tasks makes a
    file in every folder it shares, so rows are dealt finely first: small
    shares are merged again, and few folders are split with a large one.
    """
    _dynamic_overwrite(fact.hint("rebalance", write_shares(fact.sparkSession), *FACT_PARTITIONS), path, FACT_PARTITIONS)


def write_shares(spark: SparkSession) -> int:
    """Shares to deal fact rows to: no more than Spark writes without sorting, if the session's partitions allow it.

    Up to that number a task writes each row to its share at once. Beyond it, a
    task first gathers the lines of its whole input split, and spills them.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    fine = WRITE_SHARES * partitions
    return min(fine, unsorted) if partitions <= unsorted else fine


def note_partitions(fact: DataFrame) -> tuple[DataFrame, Callable[[], set[tuple[int | None, int]]]]:
    """``fact``, which must hold rows, and a function that tells its (date_id, batch_id) pairs once it was written.

    The pairs are noted while the rows pass, so the orders are parsed only once.
    """
    noted = Observation()
    pairs = F.to_json(F.collect_set(F.struct(*FACT_PARTITIONS))).alias("pairs")

    def written() -> set[tuple[int | None, int]]:
        return {(p.get("date_id"), p["batch_id"]) for p in json.loads(noted.get["pairs"])}

    return fact.observe(noted, pairs), written


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact with ``date_id`` and ``batch_id`` restored from the folder names, without emptied partitions."""
    return spark.read.schema(schemas.FACT).parquet(path).where("quantity is not null").select(*schemas.FACT_COLUMNS)


def read_fact_days(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """Fact rows of order days ``first``..``last``; only those partitions are listed and read."""
    return read_fact(spark, path).where(F.col("date_id").between(first, last))


def write_daily_mart(mart: DataFrame, path: str) -> None:
    """Write a daily mart, replacing only the days it holds."""
    _dynamic_overwrite(storage.spread_by(mart, "date_id"), path, ["date_id"])


def write_daily_sketches(sketches: DataFrame, path: str) -> None:
    """Write the summaries of distinct values, replacing only the days they hold."""
    _dynamic_overwrite(storage.spread_by(sketches, "date_id"), path, ["date_id"])


def read_daily_sketches(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The summaries of the days ``first``..``last``; only those partitions are read."""
    schema = "store_id string, orders binary, products binary, date_id int"
    return spark.read.schema(schema).parquet(path).where(F.col("date_id").between(first, last))


def read_mart(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = schemas.DAILY_MARTS.get(name, schemas.WEEKLY_SALES)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_whole(df: DataFrame, path: str) -> None:
    """Replace a table whole (the weekly mart, reports)."""
    df.write.mode("overwrite").parquet(path)


def write_file_status(status: DataFrame, path: str) -> None:
    """Write one row per day file, replacing only the landing batches it covers."""
    _dynamic_overwrite(storage.spread_by(status, "batch_id"), path, ["batch_id"])


def partition_pairs(spark: SparkSession, fact_path: str, batches: Iterable[int]) -> set[tuple[int | None, int]]:
    """(date_id, batch_id) partitions of the given batches that hold sales.

    They are told by their folders. Only emptied partitions have a row without a
    quantity, and Parquet's statistics show where one is, so no sales are read.
    """
    if not storage.path_exists(spark, fact_path):
        return set()
    batches = list(batches)
    names = {str(batch) for batch in batches}
    stored = spark.read.schema(schemas.FACT).parquet(fact_path)
    folders = {PARTITION_FOLDER.search(file).groups() for file in stored.inputFiles()}
    pairs = {(None if day == NO_DAY else int(day), int(batch)) for day, batch in folders if batch in names}
    emptied = stored.where(F.col("batch_id").isin(batches) & F.col("quantity").isNull())
    return pairs - {(r.date_id, r.batch_id) for r in emptied.select(*FACT_PARTITIONS).distinct().collect()}


def empty_fact_partitions(spark: SparkSession, fact_path: str, pairs: Iterable[tuple[int | None, int]]) -> None:
    """Replace partitions by one row each without any values, all in a single write.

    ``read_fact`` leaves such rows out: a sale always has a quantity.
    """
    keys = spark.createDataFrame(list(pairs), "date_id int, batch_id int")
    values = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FACT if f.name not in FACT_PARTITIONS]
    no_sales = keys.select("*", *values).select(*schemas.FACT_COLUMNS)
    _dynamic_overwrite(storage.spread_by(no_sales, *FACT_PARTITIONS), fact_path, FACT_PARTITIONS)


def mart_days(spark: SparkSession, path: str) -> set[int]:
    """Days present in a daily mart, from its folder names."""
    days = set()
    for name in storage.list_dirs(spark, path):
        if name.startswith("date_id=") and not name.endswith(NO_DAY):
            days.add(int(name.split("=", 1)[1]))
    return days
