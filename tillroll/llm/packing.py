"""Packing documents into training sequences of several context sizes.

Long documents fill whole windows of the longest size. What remains of them,
and every shorter document, is routed to the smallest context size that holds
it. Each size is packed in turn, longest first, and gaps are filled from the
shorter sizes, cutting a document only where nothing fits. Each task packs the
documents it reads, so no token crosses the network, and carries what is not
yet placed from batch to batch; only a task's last few windows can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.tokens import portions, word_encoder

CONTEXT_SIZES = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 16
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context_size int, step_group long"
)


@dataclass
class _Document:
    doc_id: int | None
    ids: bytes
    tokens: int


class Packer:
    """Packs documents fed to it and keeps the finished pieces until taken.

    A piece is a row of ``PIECES``. Sequences of one context size are grouped
    into steps of ``step_tokens`` tokens, so all steps carry the same load.
    """

    def __init__(self, sizes: tuple[int, ...], step_tokens: int, first_sequence: int):
        self.sizes = sorted(sizes, reverse=True)
        self.step_tokens = step_tokens
        self.next_sequence = self.next_step = first_sequence
        self.waiting: dict[int, list[tuple[_Document, int, int]]] = {s: [] for s in self.sizes}
        self.waiting_tokens = 0
        self.steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Take a document's ids (little-endian unsigned 32-bit integers)."""
        document, start, longest = _Document(doc_id, ids, len(ids) // 4), 0, self.sizes[0]
        while document.tokens - start >= longest:
            self._emit([(document, start, longest)], longest)
            start += longest
        self._route(document, start, document.tokens - start)

    def pack(self, reserve: int) -> None:
        """Build full windows until fewer than ``reserve`` tokens wait."""
        for size in self.sizes:
            while self.waiting[size] and self.waiting_tokens >= max(reserve, size):
                window, gap = [], size
                while gap:
                    document, start, length = self._take(size if gap == size else gap)
                    window.append((document, start, min(length, gap)))
                    if length > gap:
                        self._route(document, start + gap, length - gap)
                    gap -= window[-1][2]
                self._emit(window, size)

    def finish(self) -> None:
        """Place everything that waits; the tail fills windows of falling powers of two, so none needs padding."""
        self.pack(0)
        size = self.sizes[0]
        while self.waiting_tokens:
            while size > self.waiting_tokens:
                size //= 2
            window, gap = [], size
            while gap and self.waiting_tokens:
                document, start, length = self._take(gap)
                window.append((document, start, min(length, gap)))
                if length > gap:
                    self._route(document, start + gap, length - gap)
                gap -= window[-1][2]
            self._emit(window, size)

    def _route(self, document: _Document, start: int, length: int) -> None:
        if length:
            self.waiting[min(s for s in self.sizes if s >= length)].append((document, start, length))
            self.waiting_tokens += length

    def _take(self, gap: int) -> tuple[_Document, int, int]:
        """A piece of the largest size that surely fits ``gap``, else of the smallest there is."""
        held = [s for s in self.sizes if self.waiting[s]]
        piece = self.waiting[next((s for s in held if s <= gap), held[-1])].pop()
        self.waiting_tokens -= piece[2]
        return piece

    def _emit(self, window: list[tuple[_Document, int, int]], size: int) -> None:
        step, held = self.steps.get(size, (None, 0))
        if step is None or held + size > self.step_tokens:
            step, held, self.next_step = self.next_step, 0, self.next_step + 1
        self.steps[size] = (step, held + size)
        offset = 0
        for document, start, length in window:
            crc = zlib.crc32(memoryview(document.ids)[4 * start : 4 * (start + length)])
            self.rows.append(
                (document.doc_id, start, length, crc, document.tokens, self.next_sequence, offset, size, step)
            )
            offset += length
        self.next_sequence += 1

    def take_rows(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(schema), schema)], schema=schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    sizes: tuple[int, ...] = CONTEXT_SIZES,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pieces of ``documents`` (``doc_id``, ``text``) and where each lies in its sequence.

    Every token of every text, and ``end_id`` after it, lies in exactly one
    piece: ``length`` tokens from token ``start`` of the document, at
    ``offset`` of ``sequence_id``. Null text counts as empty and still has its
    end token; repeated rows are packed each on its own. Other columns are
    ignored.
    """
    schema = pa.schema([(n, pa.int32() if t == "int" else pa.int64()) for n, t in (c.split() for c in PIECES.split(", "))])
    end = np.array([end_id], "<u4").tobytes()
    reserve = 16 * max(sizes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        packer = Packer(sizes, step_tokens, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in portions(batch):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                    packer.add(doc_id, ids + end)
                packer.pack(reserve)
                yield packer.take_rows(schema)
        packer.finish()
        yield packer.take_rows(schema)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
