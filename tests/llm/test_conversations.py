import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import conversations, queries


def plain_repair(turns):
    """(cost, edits, repaired turns) by a search over all edits, cheapest and then alphabetically first."""
    seen, marked = set(), []
    for role, text in turns:
        gone = not re.search(r"[^\x20\x09-\x0D]", text) or (role, text) in seen
        seen.add((role, text))
        marked.append((role, text, gone, 0 if gone or text.rstrip("\t\n\v\f\r ")[-1] in ".!?" else 3))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, initials, kept = heapq.heappop(queue)
        if at == len(marked) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, list(kept)
        state = (at, initials[-1:], cost, edits)
        if state in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", at, initials + role[0], (*kept, (role, ""))))
        if at < len(marked):
            role, text, gone, flaw = marked[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, initials, kept))
            if not gone:
                heapq.heappush(queue, (cost + flaw, edits + "K", at + 1, initials + (role or "?")[0], (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + flaw, edits + "R", at + 1, initials + new[0], (*kept, (new, text))))


# Chat turns made up for the test.
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", ""]
TEXTS = ["Hello there.", "Why?", "cut sho", "", " \n", "Done!  ", "ends with é", "Yes."]


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(11)
    return {i: [(draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randrange(1, 8))] for i in range(300)}


def test_repairs_equal_a_plain_search(spark, talks):
    rows = [(i, n, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(7)
    audits = conversations.audit(turns).cache()
    got = {r.conv_id: r for r in audits.collect()}
    repaired = {}
    for r in sorted(conversations.repaired_turns(turns, audits).collect()):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(got) == len(talks)
    for i, talk in talks.items():
        cost, edits, kept = plain_repair(talk)
        assert (got[i].cost, got[i].audit) == (cost, edits), talk
        assert repaired.get(i, []) == kept
    hashed = {r.conv_id: r.repaired_sha256 for r in queries.repaired_conversations(turns).collect()}
    want = {i: "\n".join(f"{r}:{t}" for r, t in repaired.get(i, [])) for i in talks}
    assert hashed == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in want.items()}


def test_faults_of_odd_turns(spark):
    # Made-up turns: missing numbers, roles and texts, a repeated row, and turns without a conversation.
    rows = [(1, 2, "user", "A."), (1, 2, "user", "A."), (1, 6, "assistant", "B"), (1, None, None, None), (1, 9, "user", "A.")]
    rows += [(None, 0, "user", "A."), (2, None, "system", "S."), (2, None, "user", "U.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.find_faults(turns).collect()}
    assert got[1][1:] == (5, 1, 2, 1, 2, "xuxAx")
    assert got[2][1:] == (0, 0, 0, 0, 0, "su")
    assert got[None].signs == "u"
    assert {r.conv_id: r.audit for r in conversations.audit(turns).collect()} == {1: "DKDKD", 2: "KKI", None: "KI"}


def test_a_long_conversation_and_none(spark):
    ids = spark.range(0, 60_000)
    turns = ids.select(
        F.lit(5).cast("long").alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("turn "), F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    audits = conversations.audit(turns)
    assert audits.select("cost", F.length("audit").alias("n")).first() == (0, 60_000)
    assert conversations.repaired_turns(turns, audits).count() == 60_000
    assert queries.repaired_conversations(turns.where("false")).count() == 0
