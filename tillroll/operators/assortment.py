"""Products that a store should take up, learned from what similar stores sell.

Stores and products get short vectors such that their product is large where a
store sells a product well (matrix factorisation of implicit feedback). Stores
with a similar mix get similar vectors, so a product scores high at a store
that lacks it if it sells at stores like it, not just if it sells everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dimensions import product_attributes
from tillroll.sources import storage

SUGGESTED = "store_number int, product_number int, rank int, score double"


def store_product_sales(fact: DataFrame) -> DataFrame:
    """Units per store and product; sales without a store or product are left out."""
    named = fact.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    return named.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))


def recommend_products(
    sales: DataFrame, products: DataFrame, count: int = 10, factors: int = 8, rounds: int = 10, trust: float = 1.0
) -> DataFrame:
    """The ``count`` best products of the catalogue that each store doesn't sell, best first.

    ``sales`` has ``store_id``, ``product_id`` and ``units``. A product sold at
    no store is never suggested; a store that sells every product gets no row.
    ``selling_stores`` tells how many stores sell the product already.

    The vectors of all products are sent to every task: the catalogue bounds
    them, at 32 bytes a product. Stores are scored independently of each other.
    """
    spark = sales.sparkSession
    storage.ensure_checkpoint_dir(spark)
    catalogue = product_attributes(products)
    known = sales.join(catalogue.select("product_id"), "product_id", "left_semi")
    if known.isEmpty():
        empty = "store_id string, rank int, product_id string, product_name string, score double, selling_stores long"
        return spark.createDataFrame([], empty)
    # How much of a product a store sells, next to what is usual for the store and for the product.
    of_store, of_product = (F.sum("units").over(Window.partitionBy(c)) for c in ("store_id", "product_id"))
    weighed = known.withColumn("strength", F.log1p(100 * F.col("units") / F.sqrt(of_store) / F.sqrt(of_product)))
    indexer = StringIndexer(
        inputCols=["store_id", "product_id"], outputCols=["store_number", "product_number"], stringOrderType="alphabetAsc"
    ).fit(weighed)
    numbered = storage.cut_lineage(
        spark,
        indexer.transform(weighed).select(
            "store_id",
            "product_id",
            F.col("store_number").cast("int").alias("store_number"),
            F.col("product_number").cast("int").alias("product_number"),
            "strength",
        ),
    )
    model = ALS(
        userCol="store_number", itemCol="product_number", ratingCol="strength", implicitPrefs=True,
        rank=factors, maxIter=rounds, alpha=trust, regParam=0.05, seed=1,
    ).fit(numbered)
    items = model.itemFactors.orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast((items.id.to_numpy(np.int32), np.stack(items.features).astype(np.float32)))

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = shared.value
        for batch in batches:
            for store, features, sold in zip(batch.id, batch.features, batch.sold):
                score = vectors @ np.asarray(features, np.float32)
                score[np.searchsorted(ids, sold)] = -np.inf
                best = np.lexsort((ids, -score))[:count]
                best = best[np.isfinite(score[best])]
                yield pd.DataFrame(
                    {"store_number": store, "product_number": ids[best], "rank": np.arange(1, len(best) + 1), "score": score[best]}
                )

    sold = numbered.groupBy(F.col("store_number").alias("id")).agg(F.collect_list("product_number").alias("sold"))
    suggested = model.userFactors.join(sold, "id").mapInPandas(suggest, SUGGESTED)
    stores = numbered.select("store_number", "store_id").distinct()
    sellers = numbered.groupBy("product_number", "product_id").agg(F.count("*").alias("selling_stores"))
    return (
        suggested.join(stores, "store_number")
        .join(sellers, "product_number")
        .join(catalogue, "product_id")
        .select("store_id", "rank", "product_id", "product_name", "score", "selling_stores")
    )
