import random

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.conftest import prose
from tillroll.llm import simhash
from tillroll.llm.components import connected_components


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest id of each group, by comparing all pairs; ``prints`` are (id, fingerprint)."""
    group = {i: i for i, _ in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: top(i) for i in group}


def test_matches_all_pairs(odd_documents):
    got = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(odd_documents).collect()}
    prints = [(r.doc_id, slow_fingerprint(r.text)) for r in odd_documents.collect() if r.doc_id is not None]
    groups = slow_groups(prints)
    assert got == {(i, p, groups[i]) for i, p in prints}


def test_repeated_rows_stay_and_empty_table_is_empty(spark, odd_documents):
    assert simhash.near_duplicates(odd_documents).count() == odd_documents.where("doc_id is not null").count()
    assert simhash.near_duplicates(odd_documents.where("false")).count() == 0


def test_no_near_pair_is_missed_at_any_distance_pattern():
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(300)]
    near = [b ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for b in base]
    keys = [set(), set()]
    for side, prints in enumerate((base, near)):
        rows, anchors = simhash.anchors(np.array(prints, np.uint64), 2)
        keys[side] = {(int(r), int(a)) for r, a in zip(rows, anchors)}
    met = {r for r, _ in keys[0] & keys[1]}
    assert met == set(range(300))


def test_large_anchor_links_like_all_pairs():
    draw = random.Random(2)
    centre = draw.getrandbits(64)
    prints = np.unique(np.array([centre ^ sum(1 << b for b in draw.sample(range(64), 4)) for _ in range(1500)], np.uint64))
    links = simhash.star_links(prints, 2)
    group = list(range(len(prints)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in links:
        group[top(i)] = top(j)
    found = {frozenset(i for i in range(len(prints)) if top(i) == t) for t in {top(i) for i in range(len(prints))}}
    slow = slow_groups([(i, int(p)) for i, p in enumerate(prints)])
    assert found == {frozenset(i for i in slow if slow[i] == t) for t in set(slow.values())}


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, None), (1, 2), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {1: 1, 2: 1}


def test_case_and_white_space_do_not_count():
    text = prose(5, 60)
    assert simhash.fingerprint(text.upper().replace(" ", " \n\t"), 3) == simhash.fingerprint(text, 3)
