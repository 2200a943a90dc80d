"""Exact top-k search by inner product, as a k-nearest-neighbour join over Voronoi cells.

One more component makes all vectors equally long, and then the largest inner
product is the smallest distance. Vectors go to the cell of their nearest pivot.
From summaries of the cells - sizes and the smallest distances to the pivot -
follows how far a query group's k-th neighbour can be at most, and with the
triangle inequality which vectors of which cells can be that near. Only
those packs of vectors meet the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import vectors as vec
from tillroll.sources import storage

PIVOTS = 16
PART_ROWS = 1 << 17


def _cells(rows: DataFrame, pivots: np.ndarray, longest: float, dimension: int) -> DataFrame:
    """``rows`` (``vec_id``, ``vector``, ``query``) with their nearest pivot's number and distance, for either role."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = vec.matrix(batch.column(1), dimension)
            last = np.sqrt(np.maximum(longest - (own**2).sum(1), 0))
            columns = {n: batch.column(i) for i, n in enumerate(("vec_id", "vector", "query"))}
            for role, end in (("", last), ("query_", 0 * last)):
                extended = np.column_stack([own, end])
                apart = np.sqrt(np.maximum((extended**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * extended @ pivots.T, 0))
                columns |= {f"{role}cell": pa.array(apart.argmin(1)), f"{role}distance": pa.array(apart.min(1))}
            yield pa.record_batch(columns)

    kinds = "vec_id long, vector array<double>, query boolean, cell long, distance double, query_cell long, query_distance double"
    return rows.select("vec_id", "vector", "query").mapInArrow(assign, kinds)


def _reach(cells: DataFrame, pivots: np.ndarray, k: int) -> list[tuple]:
    """(query group, cell, part, lowest, highest distance to the cell's pivot) of the vectors a group needs."""
    nearest = Window.partitionBy("cell").orderBy("distance")
    close = cells.select("cell", "distance").withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    close = close.select("cell", "distance").toPandas()
    sizes = {r.cell: r["n"] for r in cells.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    groups = cells.where("query").groupBy("query_cell").agg(F.max("query_distance").alias("radius")).collect()
    apart = np.sqrt(((pivots[:, None] - pivots) ** 2).sum(2))
    slack = 1e-6 * (1 + np.abs(pivots).max(initial=0)) * len(pivots[0])
    needed = []
    for group, radius in groups:
        at_most = np.sort(radius + apart[group][close.cell] + close.distance.to_numpy())
        bound = at_most[k] if len(at_most) > k else np.inf
        for cell, size in sizes.items():
            low, high = apart[group, cell] - radius - bound - slack, apart[group, cell] + radius + bound + slack
            needed += [(int(group), int(cell), part, float(low), float(high)) for part in range(-(-size // PART_ROWS))]
    return needed


def top_products(vectors: DataFrame, is_query: Column, k: int, component: str = "x", pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` largest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` (on ``vec_id``)
    holds are the queries. ``component`` is an SQL expression for each
    component x and must give whole numbers, with scores that fit a long.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. Null, empty and non-finite vectors take no part.
    """
    spark = vectors.sparkSession
    rows = storage.cut_lineage(spark, vec.usable(vectors, component).withColumn("query", is_query))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dimension, longest = rows.agg(F.max(F.size("vector")), F.max(squares)).first()
    if dimension is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = vec.padded(rows, dimension)
    drawn = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()])
    centres = np.column_stack([drawn, np.sqrt(np.maximum(longest - (drawn**2).sum(1), 0))])
    cells = storage.cut_lineage(spark, _cells(rows, centres, longest, dimension))
    reach = spark.createDataFrame(
        _reach(cells, centres, k), "query_part long, cell long, piece long, from_distance double, to_distance double"
    )
    # Each cell's vectors are dealt over parts of bounded size; both tables of parts count packs, not vectors.
    pieces = cells.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).alias("pieces"))
    part = F.col("cell") + pivots * F.pmod(F.xxhash64("vec_id"), "pieces")
    data = vec.pack(cells.join(F.broadcast(pieces), "cell").withColumn("part", part), dimension)
    queries = cells.where("query").select(
        F.col("query_cell").alias("part"), F.col("query_distance").alias("distance"), "vec_id", "vector"
    )
    queries = vec.pack(queries, dimension).select(
        F.col("part").alias("query_part"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    sent = queries.join(F.broadcast(reach), "query_part").withColumn("part", F.col("cell") + pivots * F.col("piece"))
    pairs = data.join(sent, "part").where("high >= from_distance and low <= to_distance")

    def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if longest < 2**53:  # every partial sum is a whole number that a double holds exactly
            return queries @ candidates.T
        return queries.astype(np.int64) @ candidates.astype(np.int64).T

    return vec.best_matches(pairs, dimension, k, products, "long")
