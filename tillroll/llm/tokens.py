"""Token ids of texts, asking the tokenizer once for each distinct word of a batch.

Running text repeats words, and tokenizers take most of their time to tidy and
split it. So Arrow splits a batch of texts at white space, and the ids of its distinct
pieces are put together again. That holds for tokenizers that drop white space and
never merge across it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Text that is encoded at a time. The more it is, the more often a word repeats in it.
PORTION_BYTES = 1 << 24
PIECES_AT_ONCE = 1 << 14
#: Latin letters, without the one (U+0130) whose lower case is two characters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_WORD = f"^(?P<word>[{_LETTERS}]+)(?P<tail>[.,;:!?]*)$"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens never span white space.

    ``separator`` is a special token of that file. Pieces are encoded in one call
    with it between them, and their ids are told apart by it. Plain words take a
    shorter way if the vocabulary marks the ends of words: without case and
    closing punctuation far fewer of them differ, and they need no tidying.
    """

    def __init__(self, tokenizer_file: str, separator: str = "<|endoftext|>"):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._separator = separator
        self._separator_id = self._tokenizer.token_to_id(separator)
        if self._separator_id is None:
            raise ValueError(f"{tokenizer_file} has no token {separator}")
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._word_tokenizer = Tokenizer(self._tokenizer.model)
        self._word_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._has_short_way = bool(suffix) and self._treats_letters_alike()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = pieces.flatten().dictionary_encode()
        ids, places = self._piece_ids(found.dictionary)
        taken = ids.take(pa.array(places[found.indices.to_numpy()]))
        _, offsets, data = taken.buffers()
        ends = np.frombuffer(offsets, np.int64)[pieces.offsets.to_numpy()].tolist()
        texts_ids = [data[start:end].to_pybytes() for start, end in zip(ends, ends[1:])]
        del pieces, found, ids, taken, offsets, data
        # Arrow keeps freed memory for itself otherwise, beside what the tokenizer needs next.
        pa.default_memory_pool().release_unused()
        return texts_ids

    def _piece_ids(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Ids as binary values, and the place among them of each piece's ids."""
        if not self._has_short_way:
            return self._whole_ids(pieces), np.arange(len(pieces))
        parts = pc.extract_regex(pieces, _WORD)
        is_word = parts.is_valid()
        parts = parts.filter(is_word)
        words = pc.utf8_lower(parts.field("word")).dictionary_encode()
        tails = parts.field("tail").dictionary_encode()
        ids = _ids(self._word_tokenizer, words.dictionary, " ")
        word_ids = _binary(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))
        word_ids = pc.binary_join_element_wise(
            word_ids.take(words.indices), self._whole_ids(tails.dictionary).take(tails.indices), pa.scalar(b"", pa.large_binary())
        )
        mask = is_word.to_numpy(zero_copy_only=False)
        places = np.where(mask, np.cumsum(mask) - 1, len(parts) + np.cumsum(~mask) - 1)
        return pa.concat_arrays([word_ids, self._whole_ids(pieces.filter(pc.invert(is_word)))]), places

    def _whole_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece, whatever it holds."""
        alone = pc.match_substring(pieces, self._separator)
        ids = _ids(self._tokenizer, pc.if_else(alone, "", pieces), self._separator)
        after = ids == self._separator_id
        found = _binary(ids[~after], np.append(0, np.flatnonzero(after) - np.arange(len(pieces))))
        if not pc.any(alone).as_py():
            return found
        apart = [_text_ids(self._tokenizer, piece).tobytes() for piece in pieces.filter(alone).to_pylist()]
        return pc.replace_with_mask(found, alone, pa.array(apart, pa.large_binary()))

    def _treats_letters_alike(self) -> bool:
        """Whether the short way gives the same ids for every letter, alone and within a word."""
        letters = [c for c in map(chr, range(0x250)) if pc.match_substring_regex(pa.array([c]), _WORD)[0].as_py()]
        text = " ".join(letters + [f"St{c}ne" for c in letters])
        short = _text_ids(self._word_tokenizer, pc.utf8_lower(text).as_py())
        return np.array_equal(short, _text_ids(self._tokenizer, text)) and self._ends_word[short].sum() == 2 * len(letters)


def portions(batch: pa.RecordBatch, text_bytes: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of whole rows with about ``text_bytes`` of ``text`` each."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
    starts = np.flatnonzero(np.diff(before // text_bytes, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _text_ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _ids(tokenizer: Tokenizer, pieces: pa.Array, after: str) -> np.ndarray:
    """The ids of all ``pieces``, each followed by ``after``; a tokenizer needs some hundred bytes for each that it gets at once."""
    found = [np.empty(0, "<u4")]
    for start in range(0, len(pieces), PIECES_AT_ONCE):
        some = pieces.slice(start, PIECES_AT_ONCE)
        found.append(_text_ids(tokenizer, pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), after)[0].as_py() + after))
    return np.concatenate(found)


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for the ids between each two of ``ends``."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends.astype(np.int64)), pa.py_buffer(ids)])


@lru_cache(maxsize=4)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker process's encoder for a file, kept from task to task."""
    return WordEncoder(tokenizer_file)
