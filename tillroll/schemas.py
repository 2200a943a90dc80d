"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: inference costs an extra pass over the input and lets a
single odd value change a column's type from one day to the next.
"""

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.LongType()),
    ]
)

ITEMS = T.ArrayType(ITEM)

# One order as delivered in a daily batch.
ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("order_timestamp", T.StringType()),
        T.StructField("items", ITEMS),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# One landing of a raw day file; the body is a JSON array of orders.
ORDER_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# One landing of a raw catalogue file; the body is CSV text with a header line.
CATALOGUE_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("catalogue", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# An order object inside a raw day file.
RAW_ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("order_timestamp", T.StringType()),
        T.StructField("items", ITEMS),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("unit_price", T.LongType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]
)

# The line-level sales fact, partitioned by date_id and batch_id.
FACT = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_amount", T.LongType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT.fields]

ORDER_LINE_COLUMNS = [
    "order_id",
    "store_id",
    "order_timestamp",
    "batch_id",
    "source_file",
    "product_id",
    "quantity",
    "unit_price",
]

TABLES = {
    "order_feed": ORDER_FEED,
    "order_files": ORDER_FILES,
    "catalogue_files": CATALOGUE_FILES,
    "products": PRODUCTS,
    "stores": STORES,
    "categories": CATEGORIES,
}

# Marts, in their column order.
DAILY_STORE_REVENUE = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("daily_store_revenue", T.LongType()),
    ]
)

DAILY_TOP_PRODUCTS = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

DAILY_CATEGORY_SALES = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("daily_category_sales", T.LongType()),
    ]
)

DAILY_OVERALL_SALES = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
    ]
)

WEEKLY_SALES = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("is_weekend", T.StringType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
    ]
)

DAILY_MARTS = {
    "daily_store_revenue": DAILY_STORE_REVENUE,
    "daily_top_products": DAILY_TOP_PRODUCTS,
    "daily_category_sales": DAILY_CATEGORY_SALES,
    "daily_overall_sales": DAILY_OVERALL_SALES,
}

# The money column of each mart, used for reconciliation and reports.
MART_MONEY = {
    "daily_store_revenue": "daily_store_revenue",
    "daily_top_products": "total_sales",
    "daily_category_sales": "daily_category_sales",
    "daily_overall_sales": "total_sales",
    "weekly_sales": "total_sales",
}
