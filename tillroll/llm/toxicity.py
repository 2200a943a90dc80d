"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Every n-gram present in a text contributes its log-count ratio (how much more
often toxic training texts hold it than others) times a learned weight. The
ratios make a handful of telling n-grams stand out from thousands of ordinary
ones, so few labelled texts suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ngrams import present_ngrams
from tillroll.sources import storage

NGRAM_LENGTHS = (4, 5)
HASH_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bucket (``2**bits`` floats, ratio included) and the intercept."""

    weights: np.ndarray
    intercept: float
    lengths: tuple[int, ...]
    bits: int

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; empty text gets the intercept's."""
        total = self.weights[present_ngrams(text, self.lengths, self.bits)].sum(dtype=np.float64)
        return float(1 / (1 + np.exp(-np.clip(total + self.intercept, -30, 30))))


def training_sample(documents: DataFrame, labels: DataFrame, toxic_rows: int, other_rows: int) -> DataFrame:
    """At most ``toxic_rows`` and ``other_rows`` labelled texts, drawn by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic``. Rows with a null in either are
    left out; a document labelled twice counts as toxic if one label says so.
    ``stands_for`` tells how many labelled documents of its class each row stands for.
    """
    marked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    labelled = dict(marked.groupBy("toxic").count().collect())

    def draw(toxic: int, most: int) -> DataFrame:
        rows = marked.where(F.col("toxic") == toxic).orderBy("draw", "doc_id").limit(most)
        return rows.withColumn("stands_for", F.lit(max(1.0, labelled.get(toxic, 0) / most)))

    drawn = draw(1, toxic_rows).unionByName(draw(0, other_rows))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(drawn.select("doc_id", "toxic", "stands_for")), "doc_id")


def train(
    sample: DataFrame,
    lengths: tuple[int, ...] = NGRAM_LENGTHS,
    bits: int = HASH_BITS,
    min_texts: int = 5,
    min_ratio: float = 0.7,
    penalty: float = 3.0,
    steps: int = 60,
) -> ToxicityModel:
    """Fit the classifier to ``sample`` (``text``, ``toxic``), which must be bounded.

    N-grams in fewer than ``min_texts`` texts, or whose log-count ratio is below
    ``min_ratio`` either way, take no part. Tasks extract and count all n-grams;
    only those that take part are gathered on the driver for each text. A sample
    without both classes gives a model that scores every text with the share of toxic rows.

    If the sample has ``stands_for``, the same for all rows of a class, the intercept
    is set for the classes' shares among all labelled texts. So scores don't depend
    on how many rows of each class were drawn.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [present_ngrams(t, lengths, bits) for t in batch.column("text").to_pylist()]
            ngrams = pa.array(found, pa.list_(pa.int32()))
            yield pa.record_batch({"toxic": batch.column("toxic"), "stands_for": batch.column("stands_for"), "ngrams": ngrams})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(size, -1, np.int32)
        place[used] = np.arange(len(used))
        for batch in batches:
            ngrams = batch.column("ngrams")
            column = place[ngrams.flatten().to_numpy()]
            text = np.repeat(np.arange(len(batch)), ngrams.value_lengths().to_numpy())
            ends = np.cumsum(np.bincount(text[column >= 0], minlength=len(batch)))
            chosen = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), column[column >= 0])
            yield pa.record_batch({"toxic": batch.column("toxic"), "stands_for": batch.column("stands_for"), "columns": chosen})

    size = 1 << bits
    stands_for = F.col("stands_for") if "stands_for" in sample.columns else F.lit(1.0).alias("stands_for")
    texts = sample.select("toxic", stands_for, "text").mapInArrow(extract, "toxic int, stands_for double, ngrams array<int>")
    texts = storage.cut_lineage(sample.sparkSession, texts)
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))), lengths, bits)
    counts = texts.select("toxic", F.explode("ngrams").alias("ngram")).groupBy("ngram")
    counts = counts.agg(F.count("*").alias("seen"), F.sum("toxic").alias("in_toxic")).where(F.col("seen") >= min_texts).toArrow()
    seen, in_toxic = np.zeros(size), np.zeros(size)
    seen[counts.column("ngram").to_numpy()] = counts.column("seen").to_numpy()
    in_toxic[counts.column("ngram").to_numpy()] = counts.column("in_toxic").to_numpy()
    ratio = np.log((in_toxic + 1) / (toxic + 2)) - np.log((seen - in_toxic + 1) / (total - toxic + 2))
    used = np.flatnonzero((seen >= min_texts) & (np.abs(ratio) >= min_ratio)).astype(np.int32)
    rows = texts.mapInArrow(choose, "toxic int, stands_for double, columns array<int>").toArrow()
    y = rows.column("toxic").to_numpy().astype(np.float64)
    columns = rows.column("columns").combine_chunks()
    column, text = columns.flatten().to_numpy(), np.repeat(np.arange(len(y), dtype=np.int32), columns.value_lengths().to_numpy())
    value = ratio[used].astype(np.float32)[column]
    weight, intercept = _logistic(column, text, value, y, len(used), penalty, steps)
    each = rows.column("stands_for").to_numpy()
    intercept += float(np.log(each[y == 1].mean() / each[y == 0].mean()))
    weights = np.zeros(size, np.float32)
    weights[used] = weight * ratio[used]
    return ToxicityModel(weights, intercept, lengths, bits)


def _logistic(column, row, value, y, columns: int, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression by adaptive gradient steps over the non-zero entries."""
    weight, squares = np.zeros(columns), np.full(columns, 1e-10)
    intercept, square = float(np.log(y.mean() / (1 - y.mean()))), 1e-10
    for _ in range(steps):
        margin = np.bincount(row, value * weight[column], len(y)) + intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
        slope = (np.bincount(column, value * error[row], columns) + penalty * weight) / len(y)
        squares += slope**2
        weight -= 0.05 * slope / np.sqrt(squares)
        square += error.mean() ** 2
        intercept -= 0.1 * error.mean() / np.sqrt(square)
    return weight, float(intercept)


def add_scores(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with the toxicity of each whole ``text`` in a new double ``column``.

    Every other column passes through; null text scores like empty text. An
    existing column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score)

    return documents.withColumn(column, score(F.coalesce(F.col("text"), F.lit(""))))
