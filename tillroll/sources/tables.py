"""Source tables read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}.parquet")


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def order_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_files")


def catalogue_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue_files")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def stores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stores")


def categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "categories")
