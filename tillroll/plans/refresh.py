"""Loading landing batches into the lake: safe reruns, late orders, backfills.

``load_batches`` is the one routine behind the daily refresh, backfills and
reprocessing. For a set of landing batches it:

1. lists the (day, batch) fact partitions those batches wrote before,
2. overwrites the batches' current fact partitions (dynamic overwrite),
3. recomputes the four daily marts for every day touched before or now,
   from all loaded batches, leaving out partitions the batches no longer
   produce, exports their CSV snapshots, and empties mart days without sales,
4. rebuilds the weekly mart and the calendar from the one-row-per-day overall mart,
5. empties the snapshots of days without sales,
6. empties the stale fact partitions last, so a retry after a failure still
   finds them in step 1.

Marts are recomputed from the fact for whole days, so loading batches one by
one, all at once, twice, or in any order gives the same lake. Only the
touched days are read (partition pruning) and rewritten.

The fact keeps every delivered row. ``SalesRules`` decide which of them the marts
count; use the same rules for every load of a lake.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import key_date
from tillroll.operators import dimensions, facts, marts, quality
from tillroll.sources import lake as lk
from tillroll.sources import rawfiles, snapshots, storage


@dataclass(frozen=True)
class SalesRules:
    """Which fact rows the marts count: by default all of them.

    ``deduplicate`` counts an order's product once a day, however often and in
    however many batches it was delivered. ``conforming`` leaves out rows whose
    product or store isn't in the catalogue.
    """

    deduplicate: bool = False
    conforming: bool = False

    def counted(self, fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
        """The counted rows of ``fact``, which must hold whole days."""
        if self.conforming:
            fact = quality.conforming(fact, products, stores)
        return quality.deduplicate(fact) if self.deduplicate else fact


ALL_ROWS = SalesRules()


def write_summaries(spark: SparkSession, lake: lk.Lake) -> None:
    """Rebuild the weekly mart and the calendar from the overall mart in the lake."""
    overall = overall_in_lake(spark, lake)
    lk.write_whole(marts.weekly_sales(overall), lake.mart("weekly_sales"))
    day = key_date("date_id")
    lk.write_whole(dimensions.calendar_between(overall.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))), lake.calendar)


def _stale_filter(stale: set[tuple[int | None, int]]):
    keys = [f"{-1 if d is None else d}:{b}" for d, b in sorted(stale, key=lambda p: (p[1], p[0] or -1))]
    pair = F.concat_ws(":", F.coalesce(F.col("date_id"), F.lit(-1)).cast("string"), F.col("batch_id").cast("string"))
    return ~pair.isin(keys)


def refresh_days(
    spark: SparkSession,
    lake: lk.Lake,
    days: Iterable[int],
    products: DataFrame,
    stores: DataFrame,
    exclude: set[tuple[int | None, int]] = frozenset(),
    rules: SalesRules = ALL_ROWS,
) -> set[int]:
    """Recompute the daily marts, weekly mart, calendar and snapshots of ``days``; returns days left with sales."""
    days = sorted(set(days))
    if not days:
        return set()
    fact = lk.read_fact(spark, lake.fact).where(F.col("date_id").isin(days))
    if exclude:
        fact = fact.where(_stale_filter(set(exclude)))
    base = marts.store_product_day(rules.counted(fact, products, stores))
    sales = marts.merged_sales(base, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {r.date_id for r in sales.select("date_id").distinct().collect()}
        daily = marts.daily_marts(sales, products, stores)
        writes = [partial(lk.write_daily_mart, mart, lake.mart(name)) for name, mart in daily.items()]
        if present:
            writes += [partial(snapshots.export_mart, daily[name], name, lake.snapshots) for name in snapshots.SNAPSHOT_LAYOUT]
        storage.run_together(writes)
    finally:
        sales.unpersist()
    emptied = set(days) - present
    storage.empty_folders(spark, [f"{lake.mart(name)}/date_id={day}" for name in schemas.DAILY_MARTS for day in emptied])
    write_summaries(spark, lake)
    storage.empty_folders(spark, [f"{lake.snapshots}/dt={day}" for day in emptied])
    return present


def load_batches(
    spark: SparkSession,
    lake: lk.Lake,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    rules: SalesRules = ALL_ROWS,
) -> set[int]:
    """Load the landing batches present in ``orders`` (feed rows); returns the days refreshed."""
    batches = sorted(r.batch_id for r in orders.select("batch_id").distinct().collect())
    return load_batches_of(spark, lake, orders, batches, products, stores, rules)


def load_batches_of(
    spark: SparkSession,
    lake: lk.Lake,
    orders: DataFrame,
    batches: list[int],
    products: DataFrame,
    stores: DataFrame,
    rules: SalesRules = ALL_ROWS,
) -> set[int]:
    """Load exactly ``batches`` from ``orders``; a batch with no rows left empties its partitions."""
    orders = orders.where(F.col("batch_id").isin(list(batches)))
    fact = facts.build_fact(orders)
    before = lk.partition_pairs(spark, lake.fact, batches)
    now = set()
    if not fact.isEmpty():
        fact, written = lk.note_partitions(fact)
        lk.write_fact(fact, lake.fact)
        now = written()
    stale = before - now
    days = {d for d, _ in before | now if d is not None}
    refresh_days(spark, lake, days, products, stores, exclude=stale, rules=rules)
    if stale:
        lk.empty_fact_partitions(spark, lake.fact, stale)
    return days


def load_day_files(
    spark: SparkSession,
    lake: lk.Lake,
    landings: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    rules: SalesRules = ALL_ROWS,
) -> set[int]:
    """Take newly landed raw day files through to marts and snapshots; returns the days refreshed.

    The files are kept as they landed. Of each file name the latest landing
    counts, and it replaces all that earlier ones gave, also when it is empty
    or rejected. A file name belongs to one landing batch. ``file_status``
    tells which files were rejected and why.
    """
    batches = feed_batches(landings)
    if not batches:
        return set()
    rawfiles.land_files(spark, landings, lake.bronze)
    held = rawfiles.read_bronze(spark, lake.bronze).where(F.col("batch_id").isin(batches))
    parsed = rawfiles.parse_files(held)
    lk.write_file_status(parsed.select("file_name", "landed_at", "status", "reason", "batch_id"), lake.file_status)
    return load_batches_of(spark, lake, rawfiles.accepted_orders(parsed), batches, products, stores, rules)


def batch_waves(batches: list[int], waves: int) -> list[list[int]]:
    """Split sorted batch ids into ``waves`` consecutive groups, in batch order."""
    batches = sorted(batches)
    size = max(1, -(-len(batches) // max(1, waves)))
    return [batches[i : i + size] for i in range(0, len(batches), size)]


def feed_batches(feed: DataFrame) -> list[int]:
    """The landing batch ids of a feed (one value per landing day)."""
    return sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())


def load_in_waves(spark, lake, feed, products, stores, waves: int, reverse: bool = False, batches: list[int] | None = None) -> None:
    """Load the feed batch range by batch range, in batch order (or reversed).

    ``batches`` are all batches of the feed; they are looked up if not given.
    """
    groups = batch_waves(feed_batches(feed) if batches is None else batches, waves)
    if reverse:
        groups = groups[::-1]
    for group in groups:
        load_batches_of(spark, lake, feed, group, products, stores)


def overall_in_lake(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    return lk.read_mart(spark, lake.mart("daily_overall_sales"), "daily_overall_sales")
