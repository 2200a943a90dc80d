"""Repairing the role structure of conversations at the least cost.

A trained model expects turns that alternate between user and assistant, after
at most one system turn. Turns that are empty or repeated must go; the others
may be kept, given another role or dropped, and missing turns may be put in.

What is cheapest depends only on each turn's role and fault, one sign for each
turn. Many conversations have the same signs, and even more end in the same
ones. So all different rows of signs form one automaton that is shared from the
end: conversations with a common ending run into the same nodes. Each node holds,
for every state of the role grammar, the least cost from there on and the first
edit of the best way, and is worked out once for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources import storage

WHITE_SPACE = r"[\x20\x09-\x0D]"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4

#: Signs: role initials, in capitals if the text is cut short; ``o`` for other roles; ``x`` for turns that must go.
MUST_GO = "x"
#: States of the grammar ``(s?(ua)+)?``: nothing yet, then after a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user or assistant turn that each state allows next.
NEXT = (USER, USER, ASSISTANT, USER)
NEVER = 1 << 60

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signs string"
REPAIRED = "conv_id long, place long, role string, text string, edit string"


def _fits(state: int, sign: str) -> int | None:
    """The state after a turn of this sign is kept, or None if its role is not allowed there."""
    role = sign.lower()
    if role == "s":
        return SYSTEM if state == NOTHING else None
    return NEXT[state] if role == ("a" if NEXT[state] == ASSISTANT else "u") else None


def _with_inserts(best: list[tuple[int, str]]) -> tuple[tuple[int, str], ...]:
    for _ in range(3):
        best = [min(best[q], (best[NEXT[q]][0] + INSERT_COST, INSERT)) for q in range(4)]
    return tuple(best)


#: The node behind the last turn: only complete exchanges, or nothing at all, may end there.
END = _with_inserts([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


def node_before(sign: str, node: tuple) -> tuple:
    """(cost, first edit) of every grammar state at the node one ``sign`` before ``node``.

    Every edit leads to one state only, so the alphabetically smallest of the
    cheapest edits also starts the smallest of the cheapest rows of edits.
    """
    best = []
    for state in range(4):
        ways = [(node[state][0] + DELETE_COST, DELETE)]
        if sign != MUST_GO:
            flaw = TRUNCATED_COST if sign.isupper() else 0
            ways.append((node[NEXT[state]][0] + REROLE_COST + flaw, REROLE))
            kept = _fits(state, sign)
            if kept is not None:
                ways.append((node[kept][0] + flaw, KEEP))
        best.append(min(ways))
    return _with_inserts(best)


def edits_along(signs: str, nodes: list[tuple]) -> str:
    """The best row of edits; ``nodes`` are those of ``signs`` from the end, the first being ``END``."""
    edits, state, left = [], NOTHING, len(signs)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit == INSERT:
            state = NEXT[state]
            continue
        if edit != DELETE:
            state = NEXT[state] if edit == REROLE else _fits(state, signs[-left])
        left -= 1
    return "".join(edits)


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """``signs``, ``cost`` and ``audit`` (the edits' initials) of every different value of ``signs``.

    Rows are sorted by their ending, so each task only holds the nodes of one
    row of signs and reuses those that the next one shares.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes = "", [END]
        for batch in batches:
            rows = []
            for backwards in batch.column(0).to_pylist():
                shared = 0
                for a, b in zip(last, backwards):
                    if a != b:
                        break
                    shared += 1
                del nodes[shared + 1 :]
                for sign in backwards[shared:]:
                    nodes.append(node_before(sign, nodes[-1]))
                last = backwards
                signs = backwards[::-1]
                rows.append((signs, nodes[-1][NOTHING][0], edits_along(signs, nodes)))
            yield _batch(rows, "signs string, cost long, audit string")

    ending = signatures.select(F.reverse("signs").alias("ending")).distinct()
    return ending.repartitionByRange("ending").sortWithinPartitions("ending").mapInArrow(
        repair, "signs string, cost long, audit string"
    )


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def _in_order(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``turns`` with a digest of their text, and the order of a conversation's turns."""
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("_digest")]
    return turns.select("conv_id", "turn", "role", "text", digest.alias("_digest")), order


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, counted, and ``signs``, one for each turn.

    A turn is ``blank`` without any text, else ``duplicate`` if an earlier turn has its
    role and text, else ``truncated`` if the text doesn't end a sentence.
    ``gaps`` counts numbers missing between the first and last turn, ``illegal``
    neighbours whose roles may not follow one another. Texts don't leave their
    tasks: only a digest of 128 bits does.
    """
    ordered, order = _in_order(turns)
    text = F.coalesce("text", F.lit(""))
    state = (
        F.when(text.rlike(rf"^{WHITE_SPACE}*\z"), "blank")
        .when(~text.rlike(rf"[.!?]{WHITE_SPACE}*\z"), "truncated")
        .otherwise("whole")
    )
    light = ordered.select("conv_id", "turn", "role", "_digest", state.alias("state"))
    # The shuffle by conversation serves the count of earlier copies, too.
    light = light.repartition("conv_id").withColumn("copy", F.expr("""row_number() over (
        partition by conv_id, role, _digest order by turn nulls first)"""))
    light = light.sortWithinPartitions(F.col("conv_id").asc_nulls_first(), *order, "copy")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report = None, None
        for batch in batches:
            done = []
            for conv_id, turn, role, state, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv_id != current:
                    if report:
                        done.append(report.row(current))
                    current, report = conv_id, _Report()
                report.add(turn, (role or "?")[:1], "duplicate" if copy > 1 and state != "blank" else state)
            yield _batch(done, REPORT)
        if report:
            yield _batch([report.row(current)], REPORT)

    return light.select("conv_id", "turn", "role", "state", "copy").mapInArrow(summarise, REPORT)


class _Report:
    """What is known of one conversation after some of its turns."""

    def __init__(self):
        self.gaps, self.illegal, self.turn, self.initial = 0, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "whole": 0}
        self.signs: list[str] = []

    def add(self, turn: int | None, initial: str, state: str) -> None:
        if turn is not None:
            if self.turn is not None and turn != self.turn:
                self.gaps += turn - self.turn - 1
            self.turn = turn
        if self.initial and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.faults[state] += 1
        sign = initial if initial in "sua" else "o"
        self.signs.append(MUST_GO if state in ("blank", "duplicate") else sign.upper() if state == "truncated" else sign)

    def row(self, conv_id: int | None) -> tuple:
        counts = (self.faults[f] for f in ("blank", "duplicate", "truncated"))
        return (conv_id, self.gaps, *counts, self.illegal, "".join(self.signs))


def audit(turns: DataFrame) -> DataFrame:
    """The columns of ``find_faults`` with the ``cost`` and the ``audit`` of each conversation's cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by number, null first, then by role and a
    digest of the text. Null text is blank, a null role is no known one, and
    turns without a conversation form one together.
    """
    reports = storage.cut_lineage(turns.sparkSession, find_faults(turns))
    return reports.join(cheapest_edits(reports), "signs")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every turn after the edits that ``audits`` (``conv_id``, ``audit``) lists for its conversation.

    ``place`` counts a conversation's turns from 0 and ``edit`` tells how each
    came about. Inserted turns have empty text. A conversation's turns follow
    one another in one partition, and tasks hold no more than one turn.
    """
    ordered, order = _in_order(turns)
    heads = audits.select("conv_id", "audit")
    both = heads.unionByName(ordered, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), F.col("audit").isNull(), *order
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = _Repair(None, "")
        for batch in batches:
            done = []
            for conv_id, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if edits is not None:
                    done.extend(conversation.inserted())
                    conversation = _Repair(conv_id, edits)
                else:
                    done.extend(conversation.apply(role, text))
            yield _batch(done, REPAIRED)
        yield _batch(list(conversation.inserted()), REPAIRED)

    return both.select("conv_id", "audit", "role", "text").mapInArrow(repair, REPAIRED)


class _Repair:
    """Applies one conversation's edits to its turns as they come."""

    def __init__(self, conv_id: int | None, edits: str):
        self.conv_id, self.edits, self.at, self.place, self.last = conv_id, edits, 0, 0, ""

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.at : self.at + 1] == INSERT:
            self.at += 1
            yield self._turn(None, "", INSERT)

    def apply(self, role: str | None, text: str | None) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != DELETE:
            yield self._turn(role if edit == KEEP else None, text, edit)

    def _turn(self, role: str | None, text: str | None, edit: str) -> tuple:
        role = role or ("assistant" if self.last[:1] == "u" else "user")
        self.last, self.place = role, self.place + 1
        return self.conv_id, self.place - 1, role, text, edit


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of its ``role:text`` lines; takes what ``repaired_turns`` returns as it is."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, running = None, None
        for batch in batches:
            done = []
            for this, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        done.append((conv_id, running.hexdigest()))
                    conv_id, running = this, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _batch(done, "conv_id long, repaired_sha256 string")
        if running:
            yield _batch([(conv_id, running.hexdigest())], "conv_id long, repaired_sha256 string")

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
