"""Expected grades of texts from an ordinal regression on hashed text features.

A cumulative-link model: one weight vector shared by all grades, and ordered
thresholds. The chance that a text's grade is above k is
``sigmoid(weights . features - threshold_k)``. Their sum is the expected
grade, and any one of them is a tail probability to select by.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BITS = 18
_OUTER = b".,;:!?\"'()"
# The mark that a shape puts for each byte; bytes outside ASCII count as small letters.
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[ord("0") : ord("9") + 1] = ord("9")
_MARKS[ord("A") : ord("Z") + 1] = ord("A")
_MARKS[ord("a") : ord("z") + 1] = _MARKS[128:] = ord("a")
_JOINS = np.isin(np.arange(256), list(b"9Aa"))


def _shapes(text: str) -> set[bytes]:
    """Distinct word shapes of a text that isn't empty."""
    marks = _MARKS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    repeated = (marks[1:] == marks[:-1]) & _JOINS[marks[1:]]
    return set(marks[np.append(True, ~repeated)].tobytes().split())


def text_features(text: str | None, bits: int = HASH_BITS) -> np.ndarray:
    """Distinct hash buckets of a text's words, word shapes and word variety.

    Words are taken without case and outer punctuation. A shape keeps
    punctuation and puts one mark for each run of letters or digits (``THE!!``
    gives ``A!!``). Variety is the share of distinct words in tenths, which
    gives repetitive text away. Null and blank text have only the feature of
    having no words.
    """
    words = (text or "").lower().encode("utf-8", "replace").split()
    distinct = set(words)
    names = {word.strip(_OUTER) for word in distinct}
    if words:
        names.update(b"shape " + shape for shape in _shapes(text))
        names.add(b"variety %d" % (10 * len(distinct) // len(words)))
    else:
        names.add(b"no words")
    return np.unique(np.fromiter(map(zlib.crc32, names), np.uint32, len(names)) >> (32 - bits)).astype(np.int32)


@dataclass(frozen=True)
class GradeModel:
    """Shared weights of the hashed features and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    bits: int

    def tails(self, text: str | None) -> np.ndarray:
        """Probability of a grade above each threshold, descending."""
        features = text_features(text, self.bits)
        margin = self.weights[features].sum(dtype=np.float64) / np.sqrt(len(features))
        return 1 / (1 + np.exp(np.clip(self.thresholds - margin, -30, 30)))


def train(ratings: DataFrame, top_grade: int, bits: int = HASH_BITS, penalty: float = 0.1, steps: int = 300) -> GradeModel:
    """Fit the model to ``ratings`` (``text``, integer ``grade`` from 0 to ``top_grade``).

    ``ratings`` must be bounded: tasks extract the features, and their bucket
    numbers are gathered on Spark's driver. Rows without a grade in range are left out.
    Grades that nobody gave keep thresholds beside their neighbours'.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t, bits).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"grade": batch.column("grade"), "features": pa.array(found, pa.binary())})

    graded = ratings.where(F.col("grade").between(0, top_grade)).select(F.col("grade").cast("int"), "text")
    rows = graded.mapInArrow(extract, "grade int, features binary").toArrow()
    grade = np.array(rows.column("grade").to_pylist(), np.int64)
    found = [np.frombuffer(b, np.int32) for b in rows.column("features").to_pylist()]
    above = grade[:, None] > np.arange(top_grade)
    share = (above.sum(0) + 0.5) / (len(grade) + 1)
    thresholds = np.maximum.accumulate(np.log((1 - share) / share) + 1e-6 * np.arange(top_grade))
    weights = np.zeros(1 << bits)
    if not len(grade):
        return GradeModel(weights.astype(np.float32), thresholds, bits)
    counts = np.array([len(f) for f in found])
    value = 1 / np.sqrt(counts)
    used, feature, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    # Every text has a feature and every feature a text, so sums run over stretches that are never empty.
    text_starts, feature_starts = np.cumsum(counts) - counts, np.cumsum(times) - times
    row = np.repeat(np.arange(len(grade)), counts)[np.argsort(feature, kind="stable")]
    weight, squares, moved = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(top_grade, 1e-8)
    for _ in range(steps):
        margin = np.add.reduceat(weight[feature], text_starts) * value
        # The likelihood of grade g is tail(g - 1) - tail(g), tails running from 1 to 0.
        tail = 1 / (1 + np.exp(np.clip(thresholds - margin[:, None], -30, 30)))
        bounded = np.hstack([np.ones((len(grade), 1)), tail, np.zeros((len(grade), 1))])
        slope_at = bounded * (1 - bounded)
        each = np.arange(len(grade))
        chance = np.maximum(bounded[each, grade] - bounded[each, grade + 1], 1e-9)
        upper, lower = slope_at[each, grade] / chance, slope_at[each, grade + 1] / chance
        pull = np.add.reduceat(((lower - upper) * value)[row], feature_starts)
        slope = (pull + penalty * weight) / len(grade)
        squares += slope**2
        weight -= 0.3 * slope / np.sqrt(squares)
        shift = np.array([upper[grade == k + 1].sum() - lower[grade == k].sum() for k in range(top_grade)]) / len(grade)
        moved += shift**2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * shift / np.sqrt(moved) + 1e-6 * np.arange(top_grade))
    weights[used] = weight
    return GradeModel(weights.astype(np.float32), thresholds, bits)


def add_grades(documents: DataFrame, model: GradeModel) -> DataFrame:
    """``documents`` with ``expected_grade`` and ``top_probability``, the chance of the highest grade.

    Whole texts are read; null text grades like blank text. Other columns pass
    through; existing columns of these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def tails(texts):
        return texts.map(shared.value.tails)

    scored = documents.withColumn("expected_grade", tails(F.coalesce(F.col("text"), F.lit(""))))
    return scored.withColumn("top_probability", F.element_at("expected_grade", -1)).withColumn(
        "expected_grade", F.aggregate("expected_grade", F.lit(0.0), lambda total, tail: total + tail)
    )
