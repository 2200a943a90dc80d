"""Canonical, length-limited Huffman codes over token ids, encoded and decoded as whole arrays."""

from __future__ import annotations

import numpy as np

TOKENS_PER_CHECKPOINT = 128


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol's code, at most ``limit``, that minimise the total; 0 where the count is 0.

    Package-merge: at each of ``limit`` levels, pairs of the cheapest items form
    packages that compete with the single symbols at the next level.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(limit):
        costs = np.concatenate([single, packages])
        ranked = np.argsort(costs, kind="stable")
        levels.append(ranked < len(single))
        costs = costs[ranked]
        packages = costs[0 : len(costs) // 2 * 2 : 2] + costs[1::2]
    taken = 2 * len(used) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class HuffmanCode:
    """Encoder and table-driven decoder for the canonical code with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        spans = 1 << (self.width - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (self.width - self.lengths[order])
        self.symbols = np.zeros(1 << self.width, np.uint32)
        self.symbols[: spans.sum()] = np.repeat(order, spans)
        self.steps = np.ones(1 << self.width, np.int64)
        self.steps[: spans.sum()] = np.repeat(self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit stream of ``ids``, and the bit offset (u32) of every 128th token."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words = int(ends[-1]) // 32 + 2 if len(ids) else 0
        shifted = self.codes[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        word = starts >> 5
        # Codes do not overlap, so adding their bits into a word is the same as or-ing them.
        high = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), words)
        low = np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        return (high + low).astype(">u4").tobytes(), starts[::TOKENS_PER_CHECKPOINT].astype("<u4").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a stream; the stretches between checkpoints are decoded side by side."""
        position = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        if not count:
            return np.empty(0, "<u4")
        data = np.concatenate([np.frombuffer(bits, np.uint8), np.zeros(8, np.uint8)]).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        ids = np.empty((TOKENS_PER_CHECKPOINT, len(position)), "<u4")
        mask, last = (1 << self.width) - 1, len(window) - 1
        for row in ids:
            seen = window[np.minimum(position >> 3, last)] >> (32 - self.width - (position & 7)) & mask
            row[:] = self.symbols[seen]
            position += self.steps[seen]
        return ids.T.reshape(-1)[:count]
