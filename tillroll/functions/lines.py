"""Validity rules and amounts of single order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_QUANTITY = "bad_quantity"
BAD_PRICE = "bad_price"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_quantity(quantity="quantity") -> Column:
    """True only for a non-null quantity above zero (never null itself)."""
    q = _col(quantity)
    return q.isNotNull() & (q > 0)


def valid_price(price="unit_price") -> Column:
    """True only for a non-null unit price above zero (never null itself)."""
    p = _col(price)
    return p.isNotNull() & (p > 0)


def bad_line_reason(quantity="quantity", price="unit_price") -> Column:
    """Why the fact drops a line: quantity is checked before price; null when valid."""
    return F.when(~valid_quantity(quantity), F.lit(BAD_QUANTITY)).when(
        ~valid_price(price), F.lit(BAD_PRICE)
    )


def line_amount(quantity="quantity", price="unit_price") -> Column:
    """Amount of one line: its quantity times its own unit price."""
    return _col(quantity) * _col(price)


def length(array: Column) -> Column:
    """Elements of an array; 0 for null, whether or not the session runs in ANSI mode."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))
