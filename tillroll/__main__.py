"""Command line for the scheduled jobs, for use with spark-submit.

    spark-submit --py-files tillroll.zip tillroll/__main__.py refresh \
        --feed /landing --catalogue /dims --lake /lake --batch 20260125
    spark-submit --py-files tillroll.zip tillroll/__main__.py backfill \
        --feed /landing --catalogue /dims --lake /lake --first 20251220 --last 20260110

    spark-submit --py-files tillroll.zip tillroll/__main__.py dayfiles \
        --files '/landing/orders_20260125_*.json' --catalogue /dims --lake /lake

(``python -m tillroll ...`` does the same with a locally created session.)

``--feed`` and ``--catalogue`` are folders holding ``order_feed.parquet`` and
``products.parquet`` / ``stores.parquet``. A refresh loads one landing batch;
a backfill loads every batch of a range in one run. ``dayfiles`` starts from raw
JSON day files instead, with their landing day in their names. All are safe to rerun.
``--deduplicate`` and ``--conforming`` choose which sales the marts count; use the
same choice for every run on a lake.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tillroll.plans import refresh
from tillroll.sources import lake, rawfiles, tables


def landing_days(first: int, last: int) -> list[int]:
    """The ``yyyyMMdd`` keys of all days from ``first`` to ``last``."""
    start, end = (datetime.strptime(str(day), "%Y%m%d") for day in (first, last))
    return [int((start + timedelta(n)).strftime("%Y%m%d")) for n in range((end - start).days + 1)]


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "backfill", "dayfiles"):
        p = sub.add_parser(name)
        p.add_argument("--files" if name == "dayfiles" else "--feed", required=True)
        p.add_argument("--catalogue", required=True)
        p.add_argument("--lake", required=True)
        p.add_argument("--deduplicate", action="store_true", help="marts count repeated deliveries once")
        p.add_argument("--conforming", action="store_true", help="marts leave out unknown products and stores")
        if name == "refresh":
            p.add_argument("--batch", type=int, required=True)
        elif name == "backfill":
            p.add_argument("--first", type=int, required=True)
            p.add_argument("--last", type=int, required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    store = lake.Lake(args.lake)
    products, stores = tables.products(spark, args.catalogue), tables.stores(spark, args.catalogue)
    rules = refresh.SalesRules(args.deduplicate, args.conforming)
    if args.command == "dayfiles":
        days = refresh.load_day_files(spark, store, rawfiles.read_day_files(spark, args.files), products, stores, rules)
        print(f"refreshed {len(days)} order days")
        return
    feed = tables.order_feed(spark, args.feed)
    first, last = (args.batch, args.batch) if args.command == "refresh" else (args.first, args.last)
    # Every landing day asked for is loaded, so a batch that now has no rows is emptied.
    days = refresh.load_batches_of(spark, store, feed, landing_days(first, last), products, stores, rules)
    print(f"refreshed {len(days)} order days")


if __name__ == "__main__":
    main()
