import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tillroll.llm import pii

SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def slow_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(SLOW.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), order, m.end()))
    return ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


# All addresses and numbers below are made up for the test.
PARTS = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "0001.2.3.4.5", ".", "4111 1111 1111 1111", "4111-1111-1111-1112",
         "4111111111111111", "+1 (555) 010-9999", "+49.30.1234567", "+", "12", " ", " ", "é", "😀", "_", "-", "a@b.co_m@n.op", "%"]


def found_spans(documents, **learning):
    rows, learned = pii.find_spans(documents, **learning)
    return pii.with_learned(rows, learned).select("doc_id", pii.span_text("found").alias("strict"), pii.span_text("spans").alias("all"))


def test_formats_match_a_plain_scan(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", "9" * 50_000, "a" * 200_000 + "@", "1 " * 20_000, "4111111111111111 " * 50]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.strict for r in found_spans(documents).collect()}
    assert got == {i: slow_spans(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def notes(spark):
    """Made-up notes: numbers follow the same words, some without the leading plus sign."""
    rows = [(i, f"note {i} ends. please call +1 555 010 {1000 + i} now") for i in range(30)]
    rows += [(100 + i, f"so please call 555-010-{2000 + i}. thanks") for i in range(4)]
    rows += [(200, "page 555-010-2000 of 12"), (201, "we call 12 people"), (201, "we call 12 people"), (202, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_context_gives_away_other_numbers(notes):
    got = {r.doc_id: r.all for r in found_spans(notes).collect()}
    assert all(got[100 + i] == "phone:15:27" for i in range(4))
    assert got[200] == got[201] == got[202] == ""
    assert all(got[i].startswith("phone:") and "," not in got[i] for i in range(30))


def test_redaction_keeps_the_rest(notes):
    extra = notes.withColumn("spans", F.lit("kept"))
    got = {r.doc_id: (r.text, r.spans) for r in pii.redact(extra).collect()}
    assert got[3][0] == "note 3 ends. please call <phone> now"
    assert got[101][0] == "so please call <phone>. thanks"
    assert got[200] == ("page 555-010-2000 of 12", "kept") and got[202][0] is None
    assert pii.redact(notes).count() == notes.count()
    assert pii.redact(notes.where("false")).count() == 0


def test_long_texts_full_of_identifiers_take_seconds(spark):
    # Numbers and addresses made up for the test.
    text = " ".join(f"id{i:06d} {i}.1.2.3" if i % 4 else f"u{i}@ex.org,9{i}" for i in range(50_000))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = found_spans(documents).first()
    masked = pii.redact(documents).first().text
    assert time.monotonic() - began < 120
    assert found.strict == slow_spans(text)
    spans = [s.split(":") for s in found.all.split(",")]
    want, at = [], 0
    for kind, start, end in spans:
        if int(start) >= at:
            want.append(f"{text[at : int(start)]}<{kind}>")
        at = max(at, int(end))
    assert masked == "".join(want) + text[at:]
