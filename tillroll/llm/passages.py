"""Where byte strings of 50 bytes can repeat: suffixes sampled so that equal strings share a sample.

The 27 grams of 24 bytes in a 50-byte window are ranked by hash, and the window
is filed under the lowest. Equal windows pick the same gram, so only
suffixes that start at such a gram need to be indexed, one in fourteen. A run
is a stretch of windows filed under the same gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW, GRAM = 50, 24
PIECE_BYTES = 1 << 22
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
_HIGH, _LOW, _HALF = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF), np.uint64(32)


def _mixed(sums: np.ndarray) -> np.ndarray:
    sums = (sums ^ (sums >> _HALF)) * _ODD[3]
    return sums ^ (sums >> np.uint64(29))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one integer."""
    return np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))


def window_hashes(eights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 50 bytes from each of ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for odd, at in zip(_ODD, (0, 8, 16, 24, 32, 40, WINDOW - 8)):
        total += _mixed(eights[starts + at] + odd) * odd
    return _mixed(total)


@dataclass
class Runs:
    """Runs of windows in a list of texts: text number, first window, windows, key and gram of each.

    A key is a 64-bit hash of every byte the run covers, so runs with equal keys
    have equal windows and the same gram, of which ``gram`` is a 32-bit hash.
    ``at`` is where the first window lies in ``data``.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    gram: np.ndarray
    at: np.ndarray
    data: np.ndarray

    def chosen(self, rows: np.ndarray) -> Runs:
        columns = (self.text, self.start, self.windows, self.key, self.gram, self.at)
        return Runs(*(c[rows] for c in columns), self.data)


def find_runs(texts: list[bytes]) -> Iterator[Runs]:
    """The runs of ``texts``, in order. Long texts are taken in pieces that share all but one byte of a window."""
    pieces, numbers, offsets, held = [], [], [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - WINDOW + 1, 0), PIECE_BYTES):
            pieces.append(text[offset : offset + PIECE_BYTES + WINDOW - 1])
            numbers.append(number)
            offsets.append(offset)
            held += len(pieces[-1])
            if held >= PIECE_BYTES // 2:
                yield _runs(pieces, np.array(numbers), np.array(offsets))
                pieces, numbers, offsets, held = [], [], [], 0
    if pieces:
        yield _runs(pieces, np.array(numbers), np.array(offsets))


def _runs(pieces: list[bytes], numbers: np.ndarray, offsets: np.ndarray) -> Runs:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces], np.int64)
    begins, sizes = np.cumsum(lengths) - lengths, lengths - WINDOW + 1
    eights = eight_bytes(data)
    grams = eights[: len(data) - GRAM + 1] * _ODD[0]
    grams += eights[8 : 8 + len(grams)] * _ODD[1]
    grams += eights[16 : 16 + len(grams)] * _ODD[2]
    grams = _mixed(grams)
    lowest = grams & _HIGH | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8, WINDOW - GRAM + 1 - 16):
        lowest = np.minimum(lowest[:-step], lowest[step:])
    own = np.repeat(np.arange(len(pieces)), sizes)
    window = np.arange(len(own)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    filed = lowest[window]
    first = np.flatnonzero(np.concatenate([[True], (filed[1:] != filed[:-1]) | (own[1:] != own[:-1])]))
    count, at, piece = np.diff(np.append(first, len(own))), window[first], own[first]
    covered = window_hashes(eights, at) + _ODD[4] * window_hashes(eights, at + count - 1) + count.astype(np.uint64)
    # Grams are chosen for small upper halves, so only the lower halves of their hashes spread evenly.
    gram = (grams[(filed[first] & _LOW).astype(np.int64)] & _LOW).astype(np.uint32)
    return Runs(numbers[piece], at - begins[piece] + offsets[piece], count, _mixed(covered), gram, at, data)


class IndexFamily:
    """Suffix indexes of growing size, merged as in a binary counter.

    An entry is a hashed suffix, the document it starts in, and what else is to
    be known of it. A new batch is sorted and scanned against the last level in one
    merge as long as that level isn't larger; so each entry is merged a logarithmic number of times.
    Of equal suffixes the smallest document stays; entries of others have been
    seen before, and go to ``repeats`` until they are taken.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, ...]] = []
        self.repeats: list[tuple[np.ndarray, ...]] = []

    def add(self, suffixes: np.ndarray, documents: np.ndarray, *more: np.ndarray) -> None:
        level = self._merged((suffixes, documents, *more))
        while self.levels and len(self.levels[-1][0]) <= len(level[0]):
            level = self._merged(self.levels.pop(), level)
        self.levels.append(level)

    def take_repeats(self, least: int = 1) -> list[tuple[np.ndarray, ...]]:
        """The repeats found since the last call, or none while they are fewer than ``least``."""
        if sum(len(r[0]) for r in self.repeats) < least:
            return []
        taken, self.repeats = self.repeats, []
        return taken

    def finish(self) -> tuple[np.ndarray, ...]:
        """Merge all levels; the suffixes that remain, each with its first document."""
        while len(self.levels) > 1:
            self.levels.append(self._merged(self.levels.pop(), self.levels.pop()))
        return self.levels[0]

    def _merged(self, *parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        columns = [np.concatenate(c) for c in zip(*parts)]
        order = np.argsort(columns[0], kind="stable")
        columns = [c[order] for c in columns]
        starts = np.flatnonzero(np.concatenate([[True], columns[0][1:] != columns[0][:-1]]))
        if len(starts) < len(order):
            smallest = np.minimum.reduceat(columns[1], starts)
            later = columns[1] > np.repeat(smallest, np.diff(np.append(starts, len(order))))
            if later.any():
                self.repeats.append(tuple(c[later] for c in columns))
                columns = [c[~later] for c in columns]
        return tuple(columns)
