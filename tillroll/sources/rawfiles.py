"""Raw JSON day files: the bronze landing folder and parsing with a declared schema.

A day file is one JSON array of orders. It is parsed with ``from_json`` under
a declared schema: quantities and prices must be whole JSON numbers that fit
64 bits. Any mismatch (truncated text, a fraction such as 45.5, a quoted
number, an object instead of an array) fills the corrupt-record column, and
the whole file is rejected rather than loaded with silently nulled values.
Parsing is per row, so files spread over all executors and no file is ever
split or reassembled on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.lines import length
from tillroll.schemas import ORDER_FILES, RAW_ORDER
from tillroll.sources import storage

_WRAPPED = T.StructType(
    [
        T.StructField("orders", T.ArrayType(RAW_ORDER)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

ORDER_COLUMNS = ["order_id", "store_id", "order_timestamp", "items"]


def latest_landings(landings: DataFrame) -> DataFrame:
    """The latest landing (largest ``landed_at``) of each file name."""
    latest = F.max_by(F.struct("batch_id", "landed_at", "body"), "landed_at").alias("latest")
    return landings.groupBy("file_name").agg(latest).select("file_name", "latest.*")


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: ``status`` (accepted or rejected), ``reason`` and the parsed ``orders``.

    Keeps every other column of ``files``; ``orders`` is null for a rejected file.
    """
    # The closing key shows that the body was one whole value and nothing after it.
    wrapped = F.concat(F.lit('{"orders":'), F.col("body"), F.lit(',"end":true}'))
    parsed = files.withColumn(
        "_j",
        F.from_json(
            wrapped,
            _WRAPPED,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"},
        ),
    )
    whole = F.coalesce(F.json_object_keys(wrapped) == F.array(F.lit("orders"), F.lit("end")), F.lit(False))
    ok = (
        whole
        & F.col("_j._corrupt_record").isNull()
        & F.col("_j.orders").isNotNull()
        & ~F.exists("_j.orders", lambda order: order.isNull())
    )
    json_ok = whole & F.try_parse_json("body").isNotNull()
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(~json_ok, F.lit("invalid_json"))
        .when(~F.col("body").rlike(r"^\s*\["), F.lit("not_an_array"))
        .otherwise(F.lit("bad_field_type"))
    )
    return parsed.select(
        *[c for c in files.columns],
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(ok, F.col("_j.orders")).alias("orders"),
    )


def accepted_orders(parsed: DataFrame) -> DataFrame:
    """One row per order object of the accepted files, fields as written."""
    return parsed.where(F.col("status") == "accepted").select(
        "file_name", "batch_id", F.explode("orders").alias("o")
    ).select("file_name", "batch_id", *[F.col(f"o.{c}").alias(c) for c in ORDER_COLUMNS])


def rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "rejected").select("file_name", "batch_id", "landed_at", "reason")


def file_report(landings: DataFrame) -> DataFrame:
    """Per file name: landings, batch, status of the latest landing, orders and lines."""
    counts = landings.groupBy("file_name").agg(F.count(F.lit(1)).alias("landings"))
    parsed = parse_files(latest_landings(landings))
    lines = F.aggregate(
        F.col("orders"), F.lit(0).cast("long"), lambda acc, o: acc + length(o["items"])
    )
    return parsed.join(counts, "file_name").select(
        "file_name",
        "batch_id",
        "landings",
        "status",
        length(F.col("orders")).cast("long").alias("orders"),
        F.coalesce(lines, F.lit(0)).cast("long").alias("lines"),
    )


def land_files(spark: SparkSession, landings: DataFrame, bronze: str) -> None:
    """File each landed day file, untransformed, under its batch day.

    The bronze folder is Parquet partitioned by ``batch_id`` with one row per
    file name (``file_name``, ``landed_at``, ``body``). New landings are merged
    with what the touched batch folders already hold, the latest landing of
    each file wins, and only those batch folders are rewritten. Landing the
    same files again, or in any order, leaves the same folder.
    """
    incoming = latest_landings(landings)
    if storage.path_exists(spark, bronze):
        touched = incoming.select("batch_id").distinct()
        held = read_bronze(spark, bronze).join(F.broadcast(touched), "batch_id", "left_semi")
        incoming = latest_landings(held.unionByName(incoming.select(*held.columns)))
    merged = storage.cut_lineage(spark, incoming.select("batch_id", "file_name", "landed_at", "body"))
    (
        merged.repartition("batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(bronze)
    )


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return spark.read.schema(ORDER_FILES).parquet(bronze).select("batch_id", "file_name", "landed_at", "body")


def read_day_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw day files on disk as landings: one row per file, its whole text as ``body``.

    Reads any number of files in one scan (``wholetext``), so files spread
    over executors; ``batch_id`` comes from the ``orders_<yyyyMMdd>_...``
    file name and ``landed_at`` from the file's modification time. The result
    feeds ``parse_files`` exactly like landed rows.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    batch = F.regexp_extract("file_name", r"^orders_(\d{8})", 1)
    return files.select(
        "file_name",
        F.when(batch != "", batch.cast("int")).alias("batch_id"),
        "landed_at",
        "body",
    )
