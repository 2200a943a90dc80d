"""Vector tables for nearest-neighbour search: clean rows, packs of vectors, and best matches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PACK_ROWS = 4096
PACK = "part long, low double, high double, ids binary, vectors binary"


def usable(vectors: DataFrame, component: str = "x") -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows fit for search.

    Nulls, empty vectors and vectors with a null or non-finite component are
    left out. ``component`` is an SQL expression applied to each component x.
    Of several rows with one id, the vector that sorts first stays.
    """
    finite = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return (
        vectors.where("vec_id is not null and embedding is not null")
        .where(finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn("vector", F.expr(f"transform(cast(vector as array<double>), x -> cast({component} as double))"))
    )


def padded(vectors: DataFrame, dimension: int) -> DataFrame:
    """Shorter vectors filled up with zeros."""
    return vectors.withColumn("vector", F.expr(f"concat(vector, array_repeat(0D, {dimension} - size(vector)))"))


def matrix(column: pa.ListArray, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dimension)


def pack(vectors: DataFrame, dimension: int) -> DataFrame:
    """Rows of up to ``PACK_ROWS`` vectors of one ``part``, in order of ``distance``.

    ``vectors`` has ``part``, ``distance``, ``vec_id`` and ``vector``; a pack tells
    its lowest and highest distance.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, distance, ids = (batch.column(i).to_numpy() for i in range(3))
            rows = matrix(batch.column(3), dimension)
            for group in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                for i in range(0, len(group), PACK_ROWS):
                    some = slice(group[i], group[min(i + PACK_ROWS, len(group)) - 1] + 1)
                    yield pa.record_batch(
                        {
                            "part": pa.array(part[some][:1], pa.int64()),
                            "low": pa.array([distance[some].min()], pa.float64()),
                            "high": pa.array([distance[some].max()], pa.float64()),
                            "ids": pa.array([ids[some].astype(np.int64).tobytes()], pa.binary()),
                            "vectors": pa.array([rows[some].tobytes()], pa.binary()),
                        }
                    )

    ordered = vectors.select("part", "distance", "vec_id", "vector").repartition("part")
    return ordered.sortWithinPartitions("part", "distance", "vec_id").mapInArrow(build, PACK)


def best_matches(
    pairs: DataFrame,
    dimension: int,
    k: int,
    score: Callable[..., np.ndarray],
    kind: str,
    coded: bool = False,
) -> DataFrame:
    """The ``k`` best rows for each query: ``query_id``, ``rank``, ``vec_id`` and ``score`` of SQL type ``kind``.

    ``pairs`` joins packs of queries (``query_ids``, ``queries``) to packs of
    candidates (``ids``, ``vectors``). ``score`` gets both matrices and gives a
    score for each pair, minus infinity for those ruled out; if the candidates
    are ``coded`` it also gets their ``codes`` and ``agreement``. A query never meets
    its own id; ties go to the smaller id.
    """
    number = pa.int64() if kind == "long" else pa.float64()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries = np.frombuffer(row["queries"]).reshape(-1, dimension)
                candidates = [np.frombuffer(row["vectors"]).reshape(-1, dimension)]
                if coded:
                    candidates.append(np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1))
                    candidates.append(np.frombuffer(row["agreement"]))
                scores = score(queries, *candidates)
                found: list[list[np.ndarray]] = [[], [], []]
                for query, own in zip(query_ids, scores):
                    open_to = np.flatnonzero((ids != query) & (own > -np.inf))
                    if len(open_to) > k:
                        bar = np.partition(own[open_to], len(open_to) - k)[len(open_to) - k]
                        open_to = open_to[own[open_to] >= bar]
                    open_to = open_to[np.lexsort((ids[open_to], -own[open_to]))][:k]
                    found[0].append(np.full(len(open_to), query))
                    found[1].append(ids[open_to])
                    found[2].append(own[open_to])
                columns = [np.concatenate(c) for c in found]
                yield pa.record_batch(
                    [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2]).cast(number)],
                    names=["query_id", "vec_id", "score"],
                )

    pairs = pairs.select("query_ids", "queries", "ids", "vectors", *(["codes", "agreement"] if coded else []))
    found = pairs.mapInArrow(solve, f"query_id long, vec_id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
