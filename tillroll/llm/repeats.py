"""Removing passages of 50 bytes or more that an earlier document holds too.

Suffixes of all texts are indexed, sampled so that equal passages share one
(see ``passages``). The index is dealt in slices of the suffixes' range. In
each slice the batches of documents arrive one by one and join a family of
sorted levels that merge geometrically, and every merge finds the suffixes that
both sides hold. Most repeats are settled there, by a hash over all bytes of a
run of windows. Where only a part of a run can repeat, as at the ends of a
passage, the bytes themselves are sent and each window is indexed.

Suffixes are dealt by the gram they start with. A phrase found all over the table
would send too much to one slice, so what starts with a frequent gram is dealt by a
hash of all its bytes; equal windows still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.passages import WINDOW, IndexFamily, Runs, eight_bytes, find_runs, window_hashes
from tillroll.sources import storage

SLICE_BYTES = 1 << 23
#: The filter of grams that need a closer look has 2**27 bits, 16 MB at any size of input. A fuller one sends more bytes.
FILTER_BITS = 27
#: A gram is frequent from about ``SAMPLE_OF * FREQUENT_SEEN`` runs on; one document in ``SAMPLE_OF`` is looked at.
SAMPLE_OF, FREQUENT_SEEN = 1 << 10, 1 << 4
#: Repeats that a task holds before it writes them out.
HELD_REPEATS = 1 << 19
_HALF = np.uint64(32)
REPEATS = "bucket long, documents binary, keys binary, first binary, last binary"


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with all first bytes first, then all second bytes; sorted ones then compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def _bucket(documents: np.ndarray, buckets: int) -> np.ndarray:
    return (documents + (documents >> 10)) % buckets


def _bucket_of(column: str, buckets: int) -> Column:
    return F.expr(f"coalesce(pmod({column} + shiftright({column}, 10), {buckets}L), 0L)")


def _scanned(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Runs]]:
    """The runs of a batch's texts with their document ids; texts without an id have none."""
    rows = [(d, t.encode("utf-8", "replace")) for d, t in zip(*(c.to_pylist() for c in batch.columns)) if d is not None and t]
    ids = np.array([d for d, _ in rows], np.int64)
    for runs in find_runs([t for _, t in rows]):
        yield ids[runs.text], runs


def _distinct(places: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows of a batch's distinct (key, document), sorted by place, key and document."""
    order = np.lexsort((ids, keys, places))
    same = (keys[order[1:]] == keys[order[:-1]]) & (ids[order[1:]] == ids[order[:-1]])
    return order[np.concatenate([[True], ~same])]


def _is_frequent(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which ``grams`` are among the sorted ``frequent`` ones."""
    if not len(frequent):
        return np.zeros(len(grams), bool)
    return frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams


def _places(grams: np.ndarray, hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Where in the suffixes' range, of 32 bits, each suffix is filed: by its gram, or by all its bytes if that is frequent."""
    return np.where(_is_frequent(grams, frequent), (hashes >> _HALF).astype(np.uint32), grams)


def _slice_of(places: np.ndarray, slices: int) -> np.ndarray:
    return (places.astype(np.uint64) * np.uint64(slices) >> _HALF).astype(np.int64)


def _cuts(places: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice numbers that sorted ``places`` fall in, and where each begins."""
    return np.unique(_slice_of(places, slices), return_index=True)


def _split(column: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array([_planes(p) for p in np.split(column, starts[1:])], pa.binary())


def _windows(covered: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number within its run of each window; ``covered`` holds the bytes of one run after the other."""
    sizes = count + WINDOW - 1
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return window_hashes(eight_bytes(covered), np.repeat(np.cumsum(sizes) - sizes, count) + offset), offset.astype(np.uint8)


def _frequent_grams(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the grams with so many runs that no single slice should take them, judged by a sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, runs in _scanned(batch):
                grams, seen = np.unique(runs.gram[_distinct(runs.gram, runs.key, ids)], return_counts=True)
                yield pa.record_batch([pa.array(grams.astype(np.int64)), pa.array(seen)], names=["gram", "seen"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_OF)) == 0)
    seen = sample.mapInArrow(count, "gram long, seen long").groupBy("gram").agg(F.sum("seen").alias("seen"))
    return np.array(sorted(r[0] for r in seen.where(F.col("seen") >= FREQUENT_SEEN).collect()), np.uint32)


def _repeat_rows(found: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """(document, key, first and last repeated window) dealt into rows by the bucket of the document."""
    documents, keys, first, last = (np.concatenate(c) for c in zip(*found))
    bucket = _bucket(documents, buckets)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    groups = np.split(order, starts[1:])
    yield pa.record_batch(
        [
            pa.array(numbers, pa.int64()),
            *(pa.array([_planes(c[g]) for g in groups], pa.binary()) for c in (documents, keys)),
            *(pa.array([c[g].astype(np.uint8).tobytes() for g in groups], pa.binary()) for c in (first, last)),
        ],
        names=["bucket", "documents", "keys", "first", "last"],
    )


def _by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Consecutive rows of each slice, one at a time."""
    rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
    return groupby(rows, key=lambda row: row["slice"])


def _whole_runs(texts: DataFrame, frequent: np.ndarray, slices: int, buckets: int) -> DataFrame:
    """Runs that repeat as a whole, as ``REPEATS`` rows; rows with bucket -1 - slice hold filter bits in ``keys``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(ids, runs.key, runs.gram) for ids, runs in _scanned(batch)]
            if found:
                ids, keys, grams = (np.concatenate(c) for c in zip(*found))
                places = _places(grams, keys, frequent)
                rows = _distinct(places, keys, ids)
                numbers, starts = _cuts(places[rows], slices)
                parts = [_split(c[rows], starts) for c in (ids, keys, grams)]
                yield pa.record_batch([pa.array(numbers), *parts], names=["slice", "documents", "keys", "grams"])

    def repeated(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            whole = [(d, k, np.zeros(len(k), np.uint8), np.full(len(k), 255, np.uint8)) for k, d, _ in found]
            yield from _repeat_rows(whole, buckets)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in _by_slice(batches):
            family = IndexFamily()
            for row in rows:
                family.add(*(_from_planes(row[c], k) for c, k in (("keys", "<u8"), ("documents", "<i8"), ("grams", "<u4"))))
                yield from repeated(family.take_repeats(HELD_REPEATS))
            keys, _, grams = family.finish()
            yield from repeated(family.take_repeats())
            grams = grams[np.unique(keys, return_index=True)[1]]
            grams, runs = np.unique(grams[_slice_of(grams, slices) == number], return_counts=True)
            several = (grams[runs > 1] >> np.uint32(32 - FILTER_BITS)).astype(np.int64)
            bits = np.zeros(((1 << FILTER_BITS) // slices // 8 + 2) * 8, np.uint8)
            bits[several - _first_bit(number, slices)] = 1
            columns = [[-1 - number], [b""], [np.packbits(bits).tobytes()], [b""], [b""]]
            names = ["bucket", "documents", "keys", "first", "last"]
            yield pa.record_batch([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)], names=names)

    sent = texts.mapInArrow(index, "slice long, documents binary, keys binary, grams binary")
    return sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, REPEATS)


def _first_bit(number: int, slices: int) -> int:
    """The filter bit, at a whole byte, from which a slice's grams are counted."""
    return (-(-(number << 32) // slices) >> (32 - FILTER_BITS)) // 8 * 8


def _gram_filter(runs: DataFrame, frequent: np.ndarray, slices: int) -> np.ndarray:
    """One bit for each range of gram hashes: whether a gram in it is frequent or found in different runs."""
    bits = np.zeros((1 << FILTER_BITS) // 8 + 16, np.uint8)
    for row in runs.where("bucket < 0").select("bucket", "keys").toLocalIterator():
        first = _first_bit(-1 - row[0], slices) // 8
        own = np.frombuffer(row[1], np.uint8)[: len(bits) - first]
        bits[first : first + len(own)] |= own
    places = (frequent >> np.uint32(32 - FILTER_BITS)).astype(np.int64)
    np.bitwise_or.at(bits, places >> 3, (128 >> (places & 7)).astype(np.uint8))
    return bits


def _part_runs(texts: DataFrame, bits: np.ndarray, frequent: np.ndarray, slices: int, buckets: int) -> DataFrame:
    """Repeated windows of the runs that ``bits`` let through, as ``REPEATS`` rows."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    names = ["slice", "hashed", "documents", "keys", "windows", "covered"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, runs in _scanned(batch):
                place = (runs.gram >> np.uint32(32 - FILTER_BITS)).astype(np.int64)
                rows = np.flatnonzero(shared.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
                if not len(rows):
                    continue
                rows = rows[_distinct(runs.gram[rows], runs.key[rows], ids[rows])]
                # Of equal runs, those of later documents are known to repeat as a whole.
                rows = rows[np.concatenate([[True], runs.key[rows[1:]] != runs.key[rows[:-1]]])]
                often = _is_frequent(runs.gram[rows], frequent)
                for part, send_part in ((rows[~often], send_bytes), (rows[often], send_hashes)):
                    if len(part):
                        yield send_part(ids[part], runs.chosen(part))

    def covered_bytes(runs: Runs) -> np.ndarray:
        sizes = runs.windows + WINDOW - 1
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return runs.data[np.repeat(runs.at, sizes) + within]

    def send_bytes(ids: np.ndarray, runs: Runs) -> pa.RecordBatch:
        numbers, starts = _cuts(runs.gram, slices)
        covered, sizes = covered_bytes(runs), runs.windows + WINDOW - 1
        ends = np.append((np.cumsum(sizes) - sizes)[starts], sizes.sum())
        columns = [_split(c, starts) for c in (ids, runs.key, runs.windows.astype(np.uint8))]
        columns.append(pa.array([covered[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()))
        return pa.record_batch([pa.array(numbers), pa.array([False] * len(numbers)), *columns], names=names)

    def send_hashes(ids: np.ndarray, runs: Runs) -> pa.RecordBatch:
        hashes, offset = _windows(covered_bytes(runs), runs.windows)
        order = np.argsort(hashes)
        run = np.repeat(np.arange(len(ids)), runs.windows)[order]
        numbers, starts = _cuts(hashes[order] >> _HALF, slices)
        columns = [_split(c, starts) for c in (ids[run], runs.key[run], offset[order], hashes[order])]
        return pa.record_batch([pa.array(numbers), pa.array([True] * len(numbers)), *columns], names=names)

    def repeated(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            yield from _repeat_rows([(d, k, o, o) for _, d, k, o in found], buckets)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_slice(batches):
            family = IndexFamily()
            for row in rows:
                ids, keys = _from_planes(row["documents"], "<i8"), _from_planes(row["keys"], "<u8")
                if row["hashed"]:
                    hashes, offset = _from_planes(row["covered"], "<u8"), np.frombuffer(row["windows"], np.uint8)
                else:
                    count = np.frombuffer(row["windows"], np.uint8).astype(np.int64)
                    hashes, offset = _windows(np.frombuffer(row["covered"], np.uint8), count)
                    ids, keys = np.repeat(ids, count), np.repeat(keys, count)
                family.add(hashes, ids, keys, offset)
                yield from repeated(family.take_repeats(HELD_REPEATS))
            family.finish()
            yield from repeated(family.take_repeats())

    kinds = "slice long, hashed boolean, documents binary, keys binary, windows binary, covered binary"
    return texts.mapInArrow(send, kinds).repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, REPEATS)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each text, as ``doc_id``, ``n_bytes``, ``kept`` (binary) and ``removed`` spans.

    A byte of the UTF-8 text goes if a 50-byte string that covers it also lies in a
    document with a smaller ``doc_id``; the texts are compared as they came in.
    ``removed`` lists the maximal spans in bytes, ends exclusive. Null text
    counts as empty. Rows with a null id stay whole and remove nothing; rows
    that share an id don't count as earlier than each other. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = buckets = size // SLICE_BYTES + 1
    folder = storage.new_run_folder(spark, "repeats")
    frequent = _frequent_grams(texts)
    _whole_runs(texts, frequent, slices, buckets).write.parquet(f"{folder}/whole")
    whole = spark.read.schema(REPEATS).parquet(f"{folder}/whole")
    _part_runs(texts, _gram_filter(whole, frequent, slices), frequent, slices, buckets).write.parquet(f"{folder}/parts")
    repeats = whole.where("bucket >= 0").unionByName(spark.read.schema(REPEATS).parquet(f"{folder}/parts"))

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        ids = texts.column("doc_id").to_pylist()
        data = [(t or "").encode("utf-8", "replace") for t in texts.column("text").to_pylist()]
        begins = np.concatenate([[0], np.cumsum([len(t) for t in data])]).astype(np.int64)
        change = np.zeros(begins[-1] + 1, np.int32)
        known = np.array([-1 if i is None else i for i in ids], np.int64)
        if len(repeats) and len(data):
            gone = [np.concatenate([_from_planes(b, k) for b in repeats.column(c).to_pylist()])
                    for c, k in (("documents", "<i8"), ("keys", "<u8"), ("first", "u1"), ("last", "u1"))]
            marks = _mark(gone[0], gone[1])
            order = np.argsort(marks)
            marks, first, last = marks[order], gone[2][order].astype(np.int64), gone[3][order].astype(np.int64)
            for runs in find_runs([b"" if i is None else t for i, t in zip(ids, data)]):
                own = _mark(known[runs.text], runs.key)
                low, high = np.searchsorted(marks, own), np.searchsorted(marks, own, "right")
                run = np.repeat(np.arange(len(own)), high - low)
                entry = np.arange(len(run)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[run]
                start = begins[runs.text[run]] + runs.start[run]
                np.add.at(change, start + first[entry], 1)
                np.add.at(change, start + np.minimum(last[entry], runs.windows[run] - 1) + WINDOW, -1)
        removed = np.cumsum(change[:-1]) > 0
        kept, spans = [], []
        for text, begin, end in zip(data, begins, begins[1:]):
            own = removed[begin:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))).reshape(-1, 2)
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if len(edges) else text)
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": pa.array(np.diff(begins)), "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, kinds)})

    dealt = texts.withColumn("bucket", _bucket_of("doc_id", buckets))
    result = "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    return dealt.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(cut, result)


def _mark(documents: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One number for a run of a document."""
    return keys ^ (documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
