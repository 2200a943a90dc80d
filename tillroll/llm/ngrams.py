"""Hashed character n-grams of a text, computed with whole-array operations."""

from __future__ import annotations

import re

import numpy as np

_BREAKS = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def present_ngrams(text: str | None, lengths: tuple[int, ...], bits: int) -> np.ndarray:
    """Sorted distinct hash buckets (``2**bits`` of them) of the n-grams in ``text``.

    Letters are compared without case; runs of ASCII space and punctuation
    count as one space, and the text starts and ends with one, so n-grams see
    word boundaries. N-grams are taken over UTF-8 bytes, at most eight long.
    Null and empty text have no n-grams.
    """
    words = _BREAKS.sub(b" ", (text or "").lower().encode("utf-8", "replace")).strip()
    if not words:
        return np.empty(0, np.int32)
    data = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint64)
    found = []
    for n in lengths:
        if len(data) < n:
            continue
        packed = np.zeros(len(data) - n + 1, np.uint64)
        for i in range(n):
            packed |= data[i : i + len(packed)] << np.uint64(8 * i)
        packed *= _MULTIPLIER
        found.append((packed >> np.uint64(64 - bits)).astype(np.int32))
    if not found:
        return np.empty(0, np.int32)
    buckets = np.sort(np.concatenate(found))
    return buckets[np.concatenate(([True], buckets[1:] != buckets[:-1]))]
