"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

Cuts fall between words. The places where words end form a set of numbers that
is kept as compressed containers: a chunk of 65,536 places is a sorted array, a
bitmap or a list of runs, whichever is smallest, and the members before each
chunk are counted. To find the k-th word end, the counts give the container
and a selection within it gives the place. One set holds the word ends of many
texts, so both cuts of all of them are looked up at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BITS = 16
#: Texts are cut in groups of about this many bytes, which bounds a worker's memory.
GROUP_BYTES = 1 << 22
#: Marks of the three parts: before the gap, after it, and the text of the gap itself.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
ADDED = ("fim_words", "fim_form", "fim_prefix_chars", "fim_middle_chars", "fim_text")


class BoundarySet:
    """A set of non-negative integers that finds its k-th smallest member quickly.

    ``places`` must be sorted and distinct.
    """

    def __init__(self, places: np.ndarray):
        chunks, starts = np.unique(places >> CHUNK_BITS, return_index=True)
        self._chunk_starts = chunks << CHUNK_BITS
        self._before = np.append(starts, len(places))
        low = (places & ((1 << CHUNK_BITS) - 1)).astype(np.uint16)
        self.containers = [_container(low[a:b]) for a, b in zip(self._before, self._before[1:])]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks, the smallest having rank 0."""
        found = np.empty(len(ranks), np.int64)
        holder = np.searchsorted(self._before, ranks, "right") - 1
        for i in np.unique(holder):
            asked = holder == i
            kind, data = self.containers[i]
            found[asked] = self._chunk_starts[i] + _SELECT[kind](data, ranks[asked] - self._before[i])
        return found


def _container(low: np.ndarray) -> tuple[str, np.ndarray]:
    """The smallest form of one chunk's members: two bytes a member, four a run, or a bit a place."""
    breaks = np.flatnonzero(np.diff(low.astype(np.int32)) != 1) + 1
    bitmap_bytes = 1 << (CHUNK_BITS - 3)
    if 4 * (len(breaks) + 1) < min(2 * len(low), bitmap_bytes):
        starts = np.append(0, breaks)
        return "runs", np.stack([low[starts].astype(np.int64), starts])
    if 2 * len(low) <= bitmap_bytes:
        return "array", low
    bits = np.zeros(1 << CHUNK_BITS, bool)
    bits[low] = True
    return "bitmap", np.packbits(bits, bitorder="little")


def _select_in_bitmap(bitmap: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    before = np.cumsum(np.append(0, np.bitwise_count(bitmap)))
    byte = np.searchsorted(before, ranks, "right") - 1
    seen = np.cumsum(np.unpackbits(bitmap[byte][:, None], axis=1, bitorder="little"), axis=1)
    return 8 * byte + np.argmax(seen > (ranks - before[byte])[:, None], axis=1)


def _select_in_runs(runs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    first, before = runs
    run = np.searchsorted(before, ranks, "right") - 1
    return first[run] + ranks - before[run]


_SELECT = {"array": lambda members, ranks: members[ranks], "bitmap": _select_in_bitmap, "runs": _select_in_runs}


def cut_places(text: np.ndarray, ends: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and the code points before its two cuts.

    ``text`` holds the UTF-8 bytes of all texts, ``ends`` where each ends in
    it. ``draws`` has two numbers for each text; modulo its words plus one
    they tell how many words precede each cut. White space belongs to the
    word after it, or is a word if none follows.
    """
    space = (text == 32) | ((text >= 9) & (text <= 13))
    closes = np.zeros(len(text) + 1, bool)
    closes[1:-1] = ~space[:-1] & space[1:]
    starts = np.append(0, ends[:-1])
    closes[ends[ends > starts]] = True
    places = np.flatnonzero(closes)
    before = np.searchsorted(places, starts, "right")
    words = np.searchsorted(places, ends, "right") - before
    taken = np.sort(draws % (words + 1)[:, None], axis=1)
    cuts = np.repeat(starts[:, None], 2, axis=1)
    inside = taken > 0
    cuts[inside] = BoundarySet(places).select((before[:, None] + taken - 1)[inside])
    points = np.append(0, np.cumsum((text & 0xC0) != 0x80, dtype=np.int64))
    return words, points[cuts] - points[starts][:, None]


def _cut_batch(texts: pa.Array, draws: np.ndarray) -> pa.Array:
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    words, chars, first = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + GROUP_BYTES, "right")) - 1)
        part = data[ends[first] : ends[last]]
        found = cut_places(part, ends[first + 1 : last + 1] - ends[first], draws[first:last])
        words.append(found[0])
        chars.append(found[1])
        first = last
    cuts = np.concatenate(chars)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(words)), pa.array(cuts[:, 0]), pa.array(cuts[:, 1] - cuts[:, 0])],
        ["words", "prefix", "middle"],
    )


def fill_in_middle(documents: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """``documents`` with ``fim_text``, where about ``percent`` of the texts have their middle at the end.

    Their ``fim_form`` is ``psm`` (prefix, suffix, middle) or, for about
    ``suffix_first_percent`` of them, ``spm`` (suffix, prefix, middle). The
    other texts are ``plain`` and stay as they are, as do empty texts and texts
    that hold a mark. Null text counts as empty. ``fim_words`` counts the
    words; ``fim_prefix_chars`` and ``fim_middle_chars`` are null for plain
    texts. All draws come from ``doc_id`` and ``seed``, so a repeated or
    recomputed row gives the same text; null ids draw alike. Existing columns
    of the five new names are replaced.
    """

    @F.arrow_udf("words long, prefix long, middle long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return _cut_batch(texts, np.stack([first.to_numpy(), second.to_numpy()], axis=1))

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("_fim_hash", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = (text == "") | text.rlike(ANY_MARK) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix, middle = F.col("_fim_cut.prefix").cast("int"), F.col("_fim_cut.middle").cast("int")
    parts = {
        PREFIX: F.substring(text, F.lit(1), prefix),
        MIDDLE: F.substring(text, prefix + 1, middle),
        SUFFIX: F.substring(text, prefix + middle + 1, F.length(text)),
    }

    def joined(*marks: str) -> Column:
        return F.concat(*[c for m in marks for c in (F.lit(m), parts[m])])

    moved = F.when(F.col("fim_form") == "plain", text).when(F.col("fim_form") == "psm", joined(PREFIX, SUFFIX, MIDDLE))
    kept = documents.drop(*ADDED)
    cuts = kept.withColumn("_fim_hash", hashed).withColumns({"_fim_cut": cut(text, draws[0], draws[1]), "fim_form": form})
    is_cut = F.col("fim_form") != "plain"
    return cuts.select(
        *kept.columns,
        F.col("_fim_cut.words").alias("fim_words"),
        "fim_form",
        F.when(is_cut, F.col("_fim_cut.prefix")).alias("fim_prefix_chars"),
        F.when(is_cut, F.col("_fim_cut.middle")).alias("fim_middle_chars"),
        moved.otherwise(joined(SUFFIX, PREFIX, MIDDLE)).alias("fim_text"),
    )


def original_text(moved: str = "fim_text", form: str = "fim_form") -> Column:
    """The text that ``fill_in_middle`` started from, rebuilt from its output alone."""
    parts = F.split(moved, ANY_MARK)
    return (
        F.when(F.col(form) == "plain", F.col(moved))
        .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
