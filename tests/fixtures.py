"""Small made-up order feeds and catalogues for unit tests."""

from __future__ import annotations

from tillroll import schemas


def item(product, quantity, price):
    return {"product_id": product, "quantity": quantity, "unit_price": price}


def feed(spark, rows):
    """rows: (order_id, store_id, order_timestamp, items, batch_id, source_file)."""
    return spark.createDataFrame(rows, schemas.ORDER_FEED)


def products(spark, rows=None):
    rows = rows or [
        ("P1", "Apple", "C1", 10),
        ("P2", "Bread", "C1", 20),
        ("P3", "Cheese", "C2", 30),
        ("P4", "Dates", "C2", 40),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def stores(spark, rows=None):
    rows = rows or [("S1", "Avon"), ("S2", "Bree")]
    return spark.createDataFrame(rows, schemas.STORES)
