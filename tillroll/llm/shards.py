"""Shard files in the order of a Hilbert curve over several metadata columns.

Readers often want the documents of one language, one source or a range of
sizes. Each of these columns is divided into ranges of about equal numbers of
documents, so a document lies in a cell of a grid. A Hilbert curve visits every
cell of the grid and always steps to a neighbouring one. Documents sorted along
it and cut into runs therefore give files that cover a small range of every
column at once, and the minimum and maximum that Parquet keeps for each file
let Spark skip most files, whichever columns a filter names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import storage

GRID_BITS = 4


def _numbers(documents: DataFrame, dimensions: list[str]) -> dict[str, Column]:
    """Each column as a number in the same order; text by its first bytes after what all values share."""
    texts = [d for d in dimensions if isinstance(documents.schema[d].dataType, T.StringType)]
    ends = documents.agg(F.lit(0), *[f(d) for d in texts for f in (F.min, F.max)]).first()[1:]
    numbers = {d: F.col(d).cast("double") for d in dimensions}
    for i, d in enumerate(texts):
        low, high = ((v or "").encode() for v in ends[2 * i : 2 * i + 2])
        shared = len(os.path.commonprefix([low, high]))
        start = F.substring(F.col(d).cast("binary"), shared + 1, 6)
        numbers[d] = F.conv(F.rpad(F.hex(start), 12, "0"), 16, 10).cast("double")
    return numbers


def _grid(documents: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """Each document's cell along every dimension: how many of the limits between ranges lie below it."""
    numbers = _numbers(documents, dimensions)
    shares = [i / 2**bits for i in range(1, 2**bits)]
    limits = documents.agg(F.lit(0), *[F.percentile_approx(n, shares, 10_000) for n in numbers.values()]).first()[1:]
    return [
        F.size(F.filter(F.lit(some), lambda limit: limit < number)) if some else F.lit(0)
        for number, some in zip(numbers.values(), limits)
    ]


def with_curve_place(documents: DataFrame, cells: list[Column], bits: int, column: str) -> DataFrame:
    """``documents`` with its grid cell's place on a Hilbert curve in a new long ``column``.

    ``cells`` are numbers from 0 to 2**``bits`` - 1. From the coarsest bit to
    the finest, the rest of the coordinates is mirrored or swapped into the
    orientation of the part of the curve that runs there; what results is the
    place in Gray code, its bits dealt out over the coordinates.
    """
    axes = [f"_axis_{i}" for i in range(len(cells))]
    columns = documents.columns
    turned = documents.withColumns(dict(zip(axes, cells)))
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            mirrored = F.col(axis).bitwiseAND(1 << bit) != 0
            differing = F.col(axes[0]).bitwiseXOR(F.col(axis)).bitwiseAND(F.lit(finer))
            first = F.when(mirrored, F.col(axes[0]).bitwiseXOR(F.lit(finer))).otherwise(F.col(axes[0]).bitwiseXOR(differing))
            swapped = F.when(mirrored, F.col(axis)).otherwise(F.col(axis).bitwiseXOR(differing))
            turned = turned.withColumns({axis: swapped, axes[0]: first} if axis != axes[0] else {axis: first})
    # Undo the Gray code: each bit of the place is the parity of all Gray bits down to it.
    place, parity = F.lit(0).cast("long"), F.lit(0)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity.bitwiseXOR(F.shiftright(axis, bit).bitwiseAND(F.lit(1)))
            place = place * 2 + parity
    return turned.select(*columns, place.alias(column))


def write_shards(documents: DataFrame, dimensions: list[str], shards: int, folder: str, bits: int = GRID_BITS) -> None:
    """Write ``documents`` to a new ``folder`` as ``shards`` Parquet partitions, none over one row larger than another.

    Every row is stored once with all its columns, its ``shard`` and its
    ``slot`` there, counted from 0; existing columns of these names are
    replaced. ``dimensions`` name columns of numbers or text. Rows of one grid
    cell lie in the order of their text, so equal texts are together; null
    values count as the lowest. The driver gets one row count for each task.
    """
    spark = documents.sparkSession
    documents = documents.drop("shard", "slot")
    placed = with_curve_place(documents, _grid(documents, dimensions, bits), bits, "_curve")
    order = ["_curve", "_text_hash", "doc_id"]
    ordered = placed.withColumn("_text_hash", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    # A task's rows are numbered in turn in the lower 33 bits.
    numbered = ordered.drop("_text_hash", "_curve").withColumns(
        {"_run": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}
    )
    runs = f"{folder}/_runs"
    numbered.write.option("compression", "zstd").parquet(runs)
    stored = spark.read.schema(numbered.schema).parquet(runs)
    counts = sorted((r._run, r.n) for r in stored.groupBy("_run").agg(F.count("*").alias("n")).collect())
    total, before = 0, []
    for run, n in counts:
        before.append((run, total))
        total += n
    offsets = spark.createDataFrame(before, "_run int, _before long")
    rank = F.col("_before") + F.col("_row")
    (
        stored.join(F.broadcast(offsets), "_run")
        .withColumn("_rank", rank)
        .withColumn("shard", F.expr(f"cast(_rank * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*documents.columns, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(f"{folder}/shards")
    )
    storage.delete_path(spark, runs)


def read_shards(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All stored rows; ``schema`` is that of the documents written."""
    fields = [f for f in schema if f.name.lower() not in ("shard", "slot")]
    stored = T.StructType([*fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(stored).parquet(f"{folder}/shards")
