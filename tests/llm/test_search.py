import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import code_search, exact_search

ODD_VECTORS = [None, [], [0.0] * 12, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.5, -0.25]]


@pytest.fixture(scope="module")
def embeddings(spark):
    """Made-up vectors in a few clusters, with many equal ones and odd rows."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 12))
    rows = [(i, (centres[i % 6] + 0.3 * draw.standard_normal(12)).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    rows += [(2000 + 10 * i, v) for i, v in enumerate(ODD_VECTORS)] + [(5, rows[5][1]), (None, rows[1][1])]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("part", F.lit("x")).repartition(3)


def vectors(embeddings, zero):
    found = {}
    for r in embeddings.collect():
        v = r.embedding
        if r.vec_id is None or not v or any(x is None or not math.isfinite(x) for x in v) or not (zero or any(v)):
            continue
        found[r.vec_id] = np.array(v + [0.0] * (12 - len(v)))
    return found


def test_products_match_a_full_scan(embeddings):
    got = exact_search.top_products(embeddings, F.col("vec_id") % 10 == 0, 10, "floor(1024D * x)").collect()
    data = {i: np.floor(1024 * v).astype(int) for i, v in vectors(embeddings, True).items()}
    want = set()
    for q in (i for i in data if i % 10 == 0):
        best = sorted((-int(data[q] @ v), i) for i, v in data.items() if i != q)[:10]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_cosine_search_finds_nearly_all(embeddings):
    got = code_search.nearest_by_cosine(embeddings, F.col("vec_id") % 10 == 0, 5).collect()
    data = vectors(embeddings, False)
    found = {(r.query_id, r.vec_id): r.score for r in got}
    hits = total = 0
    for q in (i for i in data if i % 10 == 0):
        cosines = {i: data[q] @ v / math.sqrt((data[q] @ data[q]) * (v @ v)) for i, v in data.items() if i != q}
        fifth = sorted(cosines.values())[-5]
        mine = [i for a, i in found if a == q]
        assert len(mine) == 5 and all(abs(found[q, i] - cosines[i]) < 1e-12 for i in mine)
        hits += sum(cosines[i] >= fifth - 1e-12 for i in mine)
        total += 5
    assert hits >= 0.95 * total


def test_copied_queries_are_never_broadcast(embeddings, monkeypatch, capsys):
    monkeypatch.setattr(code_search, "PART_ROWS", 50)
    found = code_search.nearest_by_cosine(embeddings, F.col("vec_id") % 10 == 0, 5)
    assert found.collect()
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan.split("Initial Plan")[0]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("rows", [0, 1, 4])
def test_few_vectors_give_all_there_are(embeddings, rows):
    few = embeddings.where(f"vec_id < {10 * rows} and vec_id % 10 = 0")
    assert exact_search.top_products(few, F.lit(True), 10, "floor(x)").count() == rows * (rows - 1)
    assert code_search.nearest_by_cosine(few, F.lit(True), 5).count() == rows * (rows - 1)
