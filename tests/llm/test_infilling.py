import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillroll.llm import infilling

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_cut(doc_id, text):
    """The form, word count, cut lengths and resulting text, worked out from the words as a list."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    words = WORD.findall(text)
    a, b = sorted(x % (len(words) + 1) for x in h[:2])
    before, middle, after = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(words), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(words), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(words), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_cuts_equal_a_plain_list_of_words(spark, odd_documents):
    draw = random.Random(3)
    signs = ["a", "b ", " ", "\t\n", "é", "😀 ", "<P", ">", "<", "M>", " ", "\x1f"]
    rows = [(i + 1000, "".join(draw.choice(signs) for _ in range(draw.randrange(40))), "s") for i in range(600)]
    rows += [(5000, "x" * 200_000, "s"), (5001, " " * 200_000 + "y", "s"), (5002, "a <S> mark", "s"), (5003, prose(1, 200_000), "s")]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema)).repartition(4)
    moved = infilling.fill_in_middle(documents.withColumn("fim_form", F.lit(1)))
    got = moved.withColumn("original", infilling.original_text()).collect()
    assert moved.columns == ["doc_id", "text", "source", *infilling.ADDED]
    assert len(got) == documents.count()
    for r in got:
        assert tuple(r[3:8]) == plain_cut(r.doc_id, r.text)
        assert r.original == (r.text or "")
    assert {r.fim_form for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(documents.where("false")).count() == 0


@pytest.mark.parametrize("share", [0.0005, 0.3, 1.0])
def test_selection_in_every_kind_of_container(share):
    draw = np.random.default_rng(1)
    places = np.flatnonzero(draw.random(300_000) < share) + 70_000
    held = infilling.BoundarySet(places)
    assert {kind for kind, _ in held.containers} <= {{0.0005: "array", 0.3: "bitmap", 1.0: "runs"}[share], "array"}
    ranks = draw.permutation(len(places))
    assert (held.select(ranks) == places[ranks]).all()
