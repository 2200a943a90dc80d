"""Jobs over the raw landed day files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import rawfiles, storage, tables


def bronze_landing(spark: SparkSession, source: str) -> DataFrame:
    """Land every file (latest landing wins) under its batch folder and read the folder back."""
    bronze = storage.new_run_folder(spark, "bronze")
    rawfiles.land_files(spark, tables.order_files(spark, source), bronze)
    return rawfiles.read_bronze(spark, bronze)


def orders_json_scan(spark: SparkSession, source: str) -> DataFrame:
    """Parse the latest landing of every file; broken files go to a quarantine table."""
    out = storage.new_run_folder(spark, "orders_json_scan")
    parsed = rawfiles.parse_files(rawfiles.latest_landings(tables.order_files(spark, source)))
    parsed = storage.cut_lineage(spark, parsed)
    rawfiles.rejected_files(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return rawfiles.accepted_orders(parsed)


def landing_file_report(spark: SparkSession, source: str) -> DataFrame:
    """Every landed file: landings, batch, accepted or rejected, orders and lines."""
    return rawfiles.file_report(tables.order_files(spark, source))
