"""Interleaving the documents of several sources at target weights by Pfair scheduling.

Each source's documents form blocks of equal size. A source whose weight is the
part ``w`` of all weights may place its block j no earlier than slot
``floor(j / w)`` and must before ``ceil((j + 1) / w)``. Always taking the allowed
block with the earliest deadline meets every deadline, so after any number of
slots no source is a whole block off its weight. Weights are taken as exact
fractions, so no rounding adds up over a long mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks hold a MiB of text, or more where the plan would otherwise have over ``MOST_BLOCKS`` slots.
BLOCK_BYTES, MOST_BLOCKS = 1 << 20, 1 << 18
#: Documents of a source are ordered in groups of this much text, or more where there would be over ``MOST_GROUPS``.
GROUP_BYTES, MOST_GROUPS = 1 << 18, 1 << 17
#: What a document counts for beside its text, so that many short ones don't fall into one group.
ROW_BYTES = 1 << 8


def schedule(blocks: dict, weights: dict) -> Iterator[tuple]:
    """(source, block) of every slot in turn, given each source's number of blocks.

    When a source has no blocks left, the rest go on from there with their
    weights in the same proportions, so every block is placed.
    """
    done = dict.fromkeys(blocks, 0)
    left = sorted((source for source, n in blocks.items() if n), key=str)
    while left:
        total = sum(Fraction(weights[source]) for source in left)
        apart = [(total / Fraction(weights[source])).as_integer_ratio() for source in left]
        placed, slot, ready = [0] * len(left), 0, []
        releases = [(0, i) for i in range(len(left))]
        while True:
            while releases and releases[0][0] <= slot:
                _, i = heapq.heappop(releases)
                slots, per = apart[i]
                heapq.heappush(ready, (-(-(placed[i] + 1) * slots // per), i))
            _, i = heapq.heappop(ready)
            yield left[i], done[left[i]]
            done[left[i]] += 1
            placed[i] += 1
            slot += 1
            if done[left[i]] == blocks[left[i]]:
                break
            slots, per = apart[i]
            heapq.heappush(releases, (placed[i] * slots // per, i))
        del left[i]


def interleave(documents: DataFrame, weigh: Callable[[dict], dict], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with ``mix_block`` and ``mix_slot``: sorting by the slot gives the mix.

    ``weigh`` gets the bytes of text of each source and returns its positive
    target weight. Within a source documents go in an order drawn by their id.
    All rows stay, each once: a source that runs out early leaves its share to
    the others. A null source is a source of its own; null and empty texts take
    no room and go with the block they fall in. Existing columns of the two new
    names are replaced. The driver gets one total for each source and
    plans one slot for each block; blocks grow with very large tables, so the plan doesn't.
    """
    spark = documents.sparkSession
    documents = documents.drop("mix_block", "mix_slot")
    # Documents without an id are told apart by their text.
    draw = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    sized = documents.withColumns({"_mix_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "_mix_draw": draw})
    found = sized.groupBy("source").agg(F.sum("_mix_bytes"), F.count("*")).collect()
    totals = {source: size for source, size, _ in found}
    block_bytes = max(block_bytes, sum(totals.values()) // MOST_BLOCKS)
    work = {source: size + ROW_BYTES * rows for source, size, rows in found}
    group_bytes = max(GROUP_BYTES, sum(work.values()) // MOST_GROUPS)
    groups = spark.createDataFrame(
        [(source, size // group_bytes + 1) for source, size in work.items()], "_mix_from string, _mix_groups long"
    )
    sized = sized.join(F.broadcast(groups), F.col("source").eqNullSafe(F.col("_mix_from")))
    sized = sized.withColumn("_mix_group", F.pmod("_mix_draw", "_mix_groups"))
    # Running totals in two steps, so a source's documents are spread over many tasks.
    before = sized.groupBy("source", "_mix_group").agg(F.sum("_mix_bytes").alias("in_group"))
    earlier = Window.partitionBy("source").orderBy("_mix_group").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select(
        F.col("source").alias("_mix_of_source"),
        F.col("_mix_group").alias("_mix_of_group"),
        F.coalesce(F.sum("in_group").over(earlier), F.lit(0)).alias("_mix_before"),
    )
    within = Window.partitionBy("source", "_mix_group").orderBy("_mix_draw", "doc_id", "_mix_bytes")
    running = F.coalesce(F.sum("_mix_bytes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    same_group = F.col("source").eqNullSafe(F.col("_mix_of_source")) & (F.col("_mix_group") == F.col("_mix_of_group"))
    # Groups and blocks are bounded in number, so both tables are small enough to broadcast.
    placed = (
        sized.withColumn("_mix_within", running)
        .join(F.broadcast(before), same_group)
        .withColumn("mix_block", F.floor((F.col("_mix_before") + F.col("_mix_within")) / block_bytes))
    )
    blocks = {source: size // block_bytes + 1 for source, size in totals.items()}
    plan = spark.createDataFrame(
        [(*block, slot) for slot, block in enumerate(schedule(blocks, weigh(totals)))] if totals else [],
        "_mix_source string, _mix_number long, mix_slot long",
    )
    same_block = F.col("source").eqNullSafe(F.col("_mix_source")) & (F.col("mix_block") == F.col("_mix_number"))
    return placed.join(F.broadcast(plan), same_block).select(*documents.columns, "mix_block", "mix_slot")


def tempered(power: float) -> Callable[[dict], dict]:
    """Weights that grow as the source's size to ``power``: below 1, small sources gain."""
    return lambda sizes: {source: max(size, 1) ** power for source, size in sizes.items()}
