from fractions import Fraction
from itertools import islice

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing


@pytest.mark.parametrize(
    "weights", [{"a": 0.57, "b": 0.2, "c": 0.2, "d": 0.03}, {"third": 9.5} | {f"other {i}": 1.0 for i in range(19)}]
)
def test_no_source_is_a_block_off_its_weight(weights):
    total, placed = sum(map(Fraction, weights.values())), dict.fromkeys(weights, 0)
    for slot, (source, block) in enumerate(islice(mixing.schedule(dict.fromkeys(weights, 40_000), weights), 40_000), 1):
        assert block == placed[source]
        placed[source] += 1
        assert all(abs(n * total - slot * Fraction(weights[s])) < total for s, n in placed.items())


def test_every_block_has_its_own_slot_when_sources_run_out():
    blocks = {"a": 40, "b": 3, None: 11, "empty": 0}
    placed = list(mixing.schedule(blocks, {"a": 1, "b": 1, None: 2, "empty": 1}))
    assert len(placed) == 54
    assert set(placed) == {(source, i) for source, n in blocks.items() for i in range(n)}


def test_interleaving_keeps_all_rows_and_columns(odd_documents):
    documents = odd_documents.withColumn("share", F.lit(1)).withColumn("first", F.lit(2))
    mixed = mixing.interleave(documents, lambda sizes: {s: 1.0 for s in sizes}, block_bytes=500)
    assert mixed.columns == [*documents.columns, "mix_block", "mix_slot"]
    assert sorted(map(str, mixed.select(*documents.columns).collect())) == sorted(map(str, documents.collect()))
    blocks = mixed.groupBy("mix_slot").agg(F.countDistinct("source", "mix_block").alias("n")).where("n > 1")
    assert blocks.count() == 0
    assert mixing.interleave(odd_documents.where("false"), lambda sizes: sizes).count() == 0


def test_blocks_and_groups_grow_with_the_table(odd_documents, monkeypatch):
    """The plan stays bounded, and documents without ids or text don't all fall into one group."""
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 10)
    monkeypatch.setattr(mixing, "GROUP_BYTES", 2000)
    mixed = mixing.interleave(odd_documents.unionByName(odd_documents.withColumn("doc_id", F.lit(None).cast("long"))), lambda sizes: {s: 1.0 for s in sizes}, block_bytes=1)
    assert mixed.count() == 2 * odd_documents.count()
    assert 4 <= mixed.agg(F.max("mix_slot")).first()[0] + 1 <= 10 + 4
