"""Approximate nearest neighbours by cosine, from randomly rotated one-bit codes.

After a random rotation, the signs of a unit vector's components are a code of
one bit each. A query's inner product with the code, divided by the vector's own
inner product with it, is an unbiased estimate of their cosine, and the error
is bounded with high probability. Only vectors whose upper bound reaches the
k-th best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import vectors as vec
from tillroll.sources import storage

PART_ROWS = 1 << 17
ERROR_WIDTH = 2.5


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    directions, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return directions * np.sign(np.diag(upper))


def encode(units: np.ndarray, rotate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and each vector's inner product with its code."""
    rotated = units @ rotate
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / np.sqrt(units.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, agreement: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of rotated unit ``queries`` with coded vectors, and the error bound of each vector."""
    dimension = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    cosines = queries.astype(np.float32) @ signs.T / np.sqrt(dimension) / agreement
    error = width * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / np.sqrt(max(dimension - 1, 1))
    return cosines, error


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int, width: float = ERROR_WIDTH) -> DataFrame:
    """The ``k`` vectors found nearest to each query vector, by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` (on
    ``vec_id``) holds are the queries. Every vector is coded and every code is
    looked at; ``width`` sets how many standard errors the bound allows, and
    so the recall. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the exact
    cosine as ``score``; ties go to the smaller id. Null, empty, zero and
    non-finite vectors take no part.
    """
    spark = vectors.sparkSession
    rows = vec.usable(vectors).where("exists(vector, x -> x <> 0)").withColumn("query", is_query)
    rows = storage.cut_lineage(spark, rows)
    dimension, count = rows.agg(F.max(F.size("vector")), F.count("*")).first()
    if dimension is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = vec.padded(rows, dimension).withColumn("distance", F.lit(0.0))
    rotate, parts = rotation(dimension), -(-count // PART_ROWS) * 8

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = np.frombuffer(batch.column("vectors")[i].as_py()).reshape(-1, dimension)
                codes, agreement = encode(_units(own), rotate)
                coded = {"codes": pa.array([codes.tobytes()], pa.binary()), "agreement": pa.array([agreement.tobytes()], pa.binary())}
                yield pa.record_batch({n: batch.column(n).slice(i, 1) for n in ("part", "ids", "vectors")} | coded)

    kinds = "part long, ids binary, vectors binary, codes binary, agreement binary"
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    data = vec.pack(rows.withColumn("part", dealt), dimension).mapInArrow(add_codes, kinds)
    queries = vec.pack(rows.where("query").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // PART_ROWS)))), dimension)
    # The queries, the smaller side, are sent to every part of the data.
    sent = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )

    def cosines(queries: np.ndarray, candidates: np.ndarray, codes: np.ndarray, agreement: np.ndarray) -> np.ndarray:
        guess, error = estimate(_units(queries) @ rotate, codes, agreement, width)
        scores = np.full(guess.shape, -np.inf)
        lengths = np.sqrt((candidates**2).sum(1))
        # One more than k, because the query itself may be among them.
        place = max(guess.shape[1] - k - 1, 0)
        for i, query in enumerate(queries):
            bar = np.partition(guess[i] - error, place)[place]
            chosen = np.flatnonzero(guess[i] + error >= bar)
            scores[i, chosen] = candidates[chosen] @ query / (lengths[chosen] * np.sqrt(query @ query))
        return scores

    # Spark guesses the size of the copied queries from one copy; the merge keeps them off the driver.
    return vec.best_matches(data.join(sent.hint("merge"), "part"), dimension, k, cosines, "double", coded=True)


def _units(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))
