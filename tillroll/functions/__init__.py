"""Column functions: built-in Spark expressions only, so they stay in codegen."""

from tillroll.functions.dates import (
    date_key,
    days_between_keys,
    key_date,
    order_date,
    order_time,
    quarter_label,
    sunday_week,
    weekend_label,
)
from tillroll.functions.lines import bad_line_reason, line_amount, valid_price, valid_quantity

__all__ = [
    "bad_line_reason",
    "date_key",
    "days_between_keys",
    "key_date",
    "line_amount",
    "order_date",
    "order_time",
    "quarter_label",
    "sunday_week",
    "valid_price",
    "valid_quantity",
    "weekend_label",
]
