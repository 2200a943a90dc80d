"""Near-duplicate texts by SimHash, with candidate pairs from a covering code.

Comparing every fingerprint with every other is quadratic. Instead the two
32-bit halves of a fingerprint are covered by codewords of a Hamming code, the
anchors: every half lies within one bit of an anchor. Two fingerprints within
``d`` bits agree within ``d // 2`` bits on at least one half, so if each is
sent to every anchor within ``1 + d // 2`` bits of its halves, they meet at one
and are compared there. No link is missed and distant texts rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.sources import storage

HASH_SEED = 42
#: Parity checks of the [31, 26] Hamming code: check k covers the positions whose number has bit k.
CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased and words are separated by ASCII white space. A bit is
    set if more than half of the shingles' hashes have it. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def nearest_anchor(halves: np.ndarray) -> np.ndarray:
    """The anchor within one bit of each 32-bit half; the top bit is kept as it is."""
    wrong = np.zeros(halves.shape, np.uint64)
    for k, check in enumerate(CHECKS):
        wrong |= (np.bitwise_count(halves & np.uint64(check)).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
    return halves ^ np.where(wrong > 0, np.uint64(1) << (np.maximum(wrong, 1) - np.uint64(1)), np.uint64(0))


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) of every anchor where a fingerprint has to be compared."""
    flips = [sum(1 << b for b in some) for n in range(max_bits // 2 + 1) for some in combinations(range(32), n)]
    rows, keys = [], []
    for half in range(2):
        own = fingerprints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        near = np.sort(nearest_anchor(own[:, None] ^ np.array(flips, np.uint64)), axis=1)
        new = np.hstack([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]])
        rows.append(np.nonzero(new)[0])
        keys.append(near[new] | np.uint64(half << 32))
    return np.concatenate(rows), np.concatenate(keys)


def star_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints within ``max_bits`` of each other, directly or by steps.

    One link for each fingerprint beyond the first of its group, not all pairs.
    Large inputs are first split by equal parts: with ``max_bits`` + 1 parts,
    two near fingerprints have at least one part in common.
    """
    if len(fingerprints) > 512:
        links, bits = [], 64 / (max_bits + 1)
        for k in range(max_bits + 1):
            low, high = round(k * bits), round((k + 1) * bits)
            part = fingerprints >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)
            order = np.argsort(part, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(group) > 1:
                    links += [(int(group[i]), int(group[j])) for i, j in _grow(fingerprints[group], max_bits)]
        return links
    return _grow(fingerprints, max_bits)


def _grow(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    links, left, place = [], fingerprints, np.arange(len(fingerprints))
    while len(left) > 1:
        root, queue = int(place[0]), [left[0]]
        left, place = left[1:], place[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                queue.extend(left[near])
                links.extend((root, int(i)) for i in place[near])
                left, place = left[~near], place[~near]
    return links


def _fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()), "<u8", len(batch))
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(found.view("<i8"))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges between the documents that stand for ``distinct`` fingerprints."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = anchors(batch.column(0).to_numpy().view("<u8"), max_bits)
            yield pa.record_batch({"anchor": pa.array(keys.astype(np.int64)), **{n: batch.column(n).take(pa.array(rows)) for n in ("fingerprint", "first_id")}})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            yield linked([h[:last] for h in held])
            held = [h[last:] for h in held]
        yield linked(held)

    def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
        anchor, prints, ids = columns[0], columns[1].view("<u8"), columns[2]
        starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(anchor) else np.empty(0, int)
        sizes = np.diff(np.append(starts, len(anchor)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[np.minimum(pairs + 1, len(prints) - 1)]) <= max_bits]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found = np.array(star_links(prints[start : start + size], max_bits), np.int64).reshape(-1, 2) + start
            a.append(ids[found[:, 0]])
            b.append(ids[found[:, 1]])
        return pa.record_batch({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    met = distinct.mapInArrow(spread, "anchor long, fingerprint long, first_id long")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, a
    document's own included. Null text counts as empty, and all empty texts
    link. Rows with a null ``doc_id`` are left out; a repeated row keeps its
    place in the result, and an id that comes with several texts joins their
    groups. Other columns are ignored.
    """
    spark = documents.sparkSession
    prints = storage.cut_lineage(spark, _fingerprints(documents.where(F.col("doc_id").isNotNull()), shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(_links(distinct, max_bits))
    known = distinct.join(groups, distinct.first_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
