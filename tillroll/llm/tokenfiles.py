"""Tokenised documents in Huffman-coded files.

A stored corpus is a folder with two Parquet tables. ``code`` holds the code
length of every token id in use; canonical codes follow from it. ``blocks``
holds independent blocks of whole documents in ascending ``doc_id`` order: the
bit stream, the bit offset of every 128th token so decoding can start there,
and each document's id and token count. Blocks decode on their own, so readers
can take any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.huffman import HuffmanCode, code_lengths
from tillroll.llm.tokens import portions, word_encoder
from tillroll.sources import storage

BLOCK_TOKENS = 1 << 18
CODE_BITS = 16
_DOCUMENTS = "part int, first_token long, doc_ids array<long>, doc_tokens array<long>"


def _arrow(kind: str) -> pa.Schema:
    shared = [("part", pa.int32()), ("first_token", pa.int64())]
    shared += [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
    return pa.schema(shared + [(c, pa.binary()) for c in kind.split()])


def _tokenised_blocks(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def block(part: int, first: int, held: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(i for _, i in held), "<u4")
        packed = ids.astype("<u2") if ids.max() < 1 << 16 else ids
        columns = [[part], [first], [[d for d, _ in held]], [[len(i) // 4 for _, i in held]], [packed.tobytes()]]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _arrow("ids"))], schema=_arrow("ids"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        first, tokens, held = 0, 0, []
        for batch in batches:
            for some in portions(batch):
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text"))):
                    held.append((doc_id, ids + end))
                    tokens += len(ids) // 4 + 1
                    if tokens >= BLOCK_TOKENS:
                        yield block(part, first, held)
                        first, tokens, held = first + tokens, 0, []
        if held:
            yield block(part, first, held)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, f"{_DOCUMENTS}, ids binary")


def _ids(packed: bytes, tokens: int) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if len(packed) == 2 * tokens else "<u4")


def _token_counts(blocks: DataFrame) -> np.ndarray:
    """How often each token id occurs; summed in every task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for packed, lengths in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(_ids(packed, sum(lengths)), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch({"token": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    partial = blocks.select("ids", "doc_tokens").mapInArrow(count, "token long, n long")
    rows = partial.groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows.token.max()) + 1 if len(rows) else 1, np.int64)
    counts[rows.token] = rows.n
    return counts


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Tokenise ``documents`` (``doc_id``, ``text``) and store them in a new ``folder``.

    ``end_id`` follows every document; null text counts as empty. Documents
    with equal ids are stored in order of their text. Other columns are
    ignored. Only the token counts, bounded by the vocabulary, reach the driver.
    """
    spark = documents.sparkSession
    plain = f"{folder}/plain"
    _tokenised_blocks(documents, tokenizer_file, end_id).write.parquet(plain)
    blocks = spark.read.schema(f"{_DOCUMENTS}, ids binary").parquet(plain)
    counts = _token_counts(blocks)
    lengths = code_lengths(counts, max(CODE_BITS, int(np.count_nonzero(counts)).bit_length()))
    used = np.flatnonzero(lengths)
    code_rows = pa.table({"token": pa.array(used, pa.int64()), "bits": pa.array(lengths[used], pa.int32())})
    spark.createDataFrame(code_rows).coalesce(1).write.parquet(f"{folder}/code")
    shared = spark.sparkContext.broadcast(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(shared.value)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                tokens = sum(row.column("doc_tokens")[0].as_py())
                coded = code.encode(_ids(row.column("ids")[0].as_py(), tokens))
                columns = row.columns[:4] + [pa.array([c], pa.binary()) for c in coded]
                yield pa.record_batch(columns, schema=_arrow("bits checkpoints"))

    blocks.mapInArrow(compress, f"{_DOCUMENTS}, bits binary, checkpoints binary").write.parquet(f"{folder}/blocks")
    storage.delete_path(spark, plain)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end token included.
    """
    code_rows = spark.read.schema("token long, bits int").parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code_rows.token.max()) + 1 if len(code_rows) else 1, np.uint8)
    lengths[code_rows.token] = code_rows.bits
    blocks = spark.read.schema(f"{_DOCUMENTS}, bits binary, checkpoints binary").parquet(f"{folder}/blocks")
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(tokens).alias("tokens")).orderBy("part").toPandas()
    before = dict(zip(parts.part.tolist(), (parts.tokens.cumsum() - parts.tokens).tolist()))
    shared = spark.sparkContext.broadcast((lengths, before))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, before = shared.value
        code = HuffmanCode(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_tokens"], np.int64)
                ids = code.decode(row["bits"], row["checkpoints"], int(sizes.sum())).tobytes()
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts + before[row["part"]] + row["first_token"], pa.int64()),
                        "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    return blocks.mapInArrow(expand, "doc_id long, start long, ids binary")
