"""Jobs on the catalogue through time, on its keys and on its prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import history, keys, pricing
from tillroll.operators.dimensions import DIMENSION_KEYS
from tillroll.plans.core import feed_fact
from tillroll.sources import catalogue, storage, tables


def catalogue_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of each product's catalogue entry with the period it held, from all landed product files.

    The history is written as a table, and entries that can't be used beside it.
    """
    path = storage.new_run_folder(spark, "catalogue_history")
    files = tables.catalogue_files(spark, source).where(F.col("catalogue") == "product")
    entries = catalogue.parse_landings(files, schemas.PRODUCTS, "product_id")
    entries.where("reason is not null").write.parquet(f"{path}/quarantine")
    versions = history.entry_versions(files, entries.where("reason is null").drop("reason"), "product_id")
    versions.write.parquet(f"{path}/history")
    return spark.read.schema(versions.schema).parquet(f"{path}/history")


def orphan_key_repair(spark: SparkSession, source: str) -> DataFrame:
    """Store and product ids of the fact that the catalogue lacks, with the key each probably means."""
    fact = feed_fact(spark, source)
    found = []
    for dimension, table in (("product", tables.products(spark, source)), ("store", tables.stores(spark, source))):
        key = DIMENSION_KEYS[dimension]
        proposed = keys.propose_keys(keys.orphan_keys(fact, table, key), table, key)
        found.append(proposed.select(F.lit(dimension).alias("dimension"), F.col(key).alias("key"), "row_count", "candidates", "proposed_key"))
    return found[0].unionByName(found[1])


def price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """How strongly each product's weekly sales react to its price."""
    return pricing.price_elasticity(feed_fact(spark, source))
