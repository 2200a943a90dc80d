"""Small made-up documents for the training-data operators, odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the river old stone bridge quiet market winter letter garden slow train window north copper bell".split()


def prose(seed: int, words: int) -> str:
    """Invented text without meaning, made for the tests."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


#: Null, empty and blank texts, other scripts, repeated rows, a null id and one very long text.
ODD_TEXTS = [None, "", "   \n\t ", "x", "one two", "Ünïcode ʼn 東京 mixed İ", "a\x0bb\x0cc\r\nd", "𝔘nusual 😀 text"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + i, prose(i, 40 + 7 * i), None if i % 9 == 0 else f"s{i % 3}") for i in range(60)]
    rows += [(100, prose(0, 40), "s0"), (100, prose(0, 40), "s0"), (None, prose(3, 50), "s1")]
    rows += [(200, prose(200, 30_000), "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
