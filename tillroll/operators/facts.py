"""From nested orders to order lines and the validated line-level sales fact.

All of this is narrow: no shuffle, one pipelined stage that runs right after
the scan, so it scales with the number of input splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, order_date, order_day_key, order_time
from tillroll.functions.lines import bad_line_reason, line_amount, valid_price, valid_quantity
from tillroll.schemas import ORDER_LINE_COLUMNS

HEADER_COLUMNS = ["order_id", "store_id", "order_timestamp", "batch_id", "source_file"]


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per element of ``items`` with the order header beside it.

    Null or empty ``items`` give no row; values stay exactly as stored.
    ``inline`` unnests the array and lifts the struct fields in one generator.
    """
    header = [c for c in HEADER_COLUMNS if c in orders.columns]
    lines = orders.select(*header, F.inline("items"))
    return lines.select(*[c for c in ORDER_LINE_COLUMNS if c in lines.columns])


def with_order_day(df: DataFrame, text: str = "order_timestamp") -> DataFrame:
    """Add ``order_ts``, ``order_date`` and ``date_id`` parsed from the order time text."""
    return (
        df.withColumn("order_ts", order_time(text))
        .withColumn("order_date", order_date("order_ts"))
        .withColumn("date_id", date_key("order_date"))
    )


def order_dates(orders: DataFrame) -> DataFrame:
    """One row per order with its parsed time, date and day key."""
    return with_order_day(orders.select("order_id", "batch_id", "order_timestamp")).select(
        "order_id", "batch_id", "order_timestamp", "order_ts", "order_date", "date_id"
    )


def keep_valid_quantity(lines: DataFrame) -> DataFrame:
    return lines.where(valid_quantity("quantity"))


def keep_valid_price(lines: DataFrame) -> DataFrame:
    return lines.where(valid_price("unit_price"))


def valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where(valid_quantity("quantity") & valid_price("unit_price"))


def build_fact(orders: DataFrame) -> DataFrame:
    """The whole raw-orders-to-fact transform.

    The order time is parsed once per order, before ``items`` is unnested,
    so a bulk order of 200 lines costs one parse, not 200.
    """
    dated = orders.select(
        "order_id",
        "store_id",
        "batch_id",
        "items",
        order_day_key("order_timestamp").alias("date_id"),
    )
    return (
        dated.select("order_id", "store_id", "date_id", "batch_id", F.inline("items"))
        .where(valid_quantity("quantity") & valid_price("unit_price"))
        .select(
            "order_id",
            "store_id",
            "product_id",
            "date_id",
            "batch_id",
            "quantity",
            line_amount("quantity", "unit_price").alias("order_amount"),
        )
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The lines the fact drops, each with the reason it was rejected."""
    return lines.withColumn("reason", bad_line_reason("quantity", "unit_price")).where(
        F.col("reason").isNotNull()
    )


def dated_fact(fact: DataFrame) -> DataFrame:
    """Fact rows whose order day is known; the marts only see these."""
    return fact.where(F.col("date_id").isNotNull())
