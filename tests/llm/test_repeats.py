import random

import numpy as np
import pytest

from tests.llm.conftest import prose
from tillroll.llm import passages, repeats


def slow_removal(rows):
    """(id, kept bytes, spans) of each row by a plain scan of all 50-byte strings."""
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for s in range(len(t) - 49 if i is not None else 0):
            first[t[s : s + 50]] = min(i, first.get(t[s : s + 50], i))
    out = []
    for i, t in data:
        gone = bytearray(len(t) + 1)
        for s in range(len(t) - 49 if i is not None else 0):
            if first[t[s : s + 50]] < i:
                gone[s : s + 50] = b"\1" * 50
        edges = [p for p in range(len(t) + 1) if gone[p] != (gone[p - 1] if p else 0)]
        out.append((i, len(t), bytes(b for b, g in zip(t, gone) if not g), tuple(zip(edges[::2], edges[1::2]))))
    return sorted(out, key=repr)


def shared_passages():
    """Made-up texts that share passages of 45 to 60 bytes, whole texts, and repetitive stretches."""
    draw = random.Random(6)
    base = [prose(1000 + i, 60) for i in range(12)]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            text, at = draw.choice(base), draw.randrange(200)
            parts += [text[at : at + draw.choice([45, 49, 50, 51, 60, 200])], "".join(draw.choice("abcdé ") for _ in range(draw.randrange(40)))]
        rows.append((i, "".join(parts)))
    rows += [(200, "a" * 300), (201, "b" + "a" * 120 + "c"), (202, "ab" * 100), (203, "ba" * 60), (199, base[0]), (204, base[0]), (204, base[0])]
    return rows


@pytest.mark.parametrize("piece_bytes", [1 << 22, 256])
def test_runs_hold_each_window_once(monkeypatch, piece_bytes):
    monkeypatch.setattr(passages, "PIECE_BYTES", piece_bytes)
    texts = [b"short", prose(1, 300).encode(), b"", b"x" * 900, prose(2, 9).encode() * 2]
    found = []
    for runs in passages.find_runs(texts):
        for text, start, windows in zip(runs.text.tolist(), runs.start.tolist(), runs.windows.tolist()):
            found += [(text, start + i) for i in range(windows)]
    assert found == [(i, s) for i, t in enumerate(texts) for s in range(len(t) - 49)]


def test_matches_a_plain_scan(spark, odd_documents):
    rows = shared_passages() + [(r.doc_id, r.text) for r in odd_documents.where("length(text) < 5000 or text is null").collect()]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), tuple((s.start, s.end) for s in r.removed)) for r in repeats.remove_repeats(documents).collect()]
    assert sorted(got, key=repr) == slow_removal(rows)


def test_many_slices_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 4000)
    rows = shared_passages()
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), tuple((s.start, s.end) for s in r.removed)) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=repr) == slow_removal(rows)


#: Invented letters whose hash ranks so low that nearly every window around them is filed under them.
PHRASE = "uttbnqsiekvfqsmdplkkq va"


def around_the_phrase(count):
    """Made-up texts of one window each: the same phrase, each time between other digits."""
    draw = random.Random(2)
    return [f"{draw.getrandbits(52):013x}{PHRASE}{draw.getrandbits(52):013x}" for _ in range(count)]


def test_different_surroundings_of_a_phrase_have_different_keys():
    texts = [t.encode() for t in around_the_phrase(300_000)]
    keys = np.concatenate([runs.key for runs in passages.find_runs(texts)])
    assert len(np.unique(keys)) == len(texts)


def test_a_frequent_phrase_is_dealt_to_many_slices(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE_OF", 1)
    texts = around_the_phrase(2000)
    frequent = repeats._frequent_grams(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    (runs,) = passages.find_runs([t.encode() for t in texts])
    slices = repeats._slice_of(repeats._places(runs.gram, runs.key, frequent), 50)
    assert np.bincount(slices).max() < len(texts) / 10


def test_frequent_phrases_give_the_same(spark, monkeypatch):
    for name, value in {"SLICE_BYTES": 4000, "SAMPLE_OF": 1, "FREQUENT_SEEN": 5, "HELD_REPEATS": 50}.items():
        monkeypatch.setattr(repeats, name, value)
    rows = shared_passages() + [(300 + i, f"{prose(i % 40, 9)} {PHRASE} {prose(i % 30, 9)}") for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert len(repeats._frequent_grams(documents)) > 5
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), tuple((s.start, s.end) for s in r.removed)) for r in repeats.remove_repeats(documents).collect()]
    assert sorted(got, key=repr) == slow_removal(rows)


def test_empty_table(odd_documents):
    assert repeats.remove_repeats(odd_documents.where("false")).count() == 0
