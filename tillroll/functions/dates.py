"""Order-time parsing and calendar attributes as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order time text: date, 'T' or one space, time, optional 1-6 fraction digits.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_time(text) -> Column:
    """Zoneless order time text to ``timestamp_ntz``; null when not a real time.

    The shape is checked first so that spellings the cast would otherwise
    accept (single-digit fields, day-first, padding) are rejected; the cast
    then rejects impossible dates and times such as 30 February or hour 25.
    A ``timestamp_ntz`` never shifts with the session time zone.
    """
    text = _col(text)
    return F.when(
        text.rlike(ORDER_TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def order_date(ts) -> Column:
    """Calendar day of an order time."""
    return F.to_date(_col(ts))


def date_key(d) -> Column:
    """``yyyyMMdd`` integer day key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def order_day_key(text) -> Column:
    """``yyyyMMdd`` day key of an order time text; null when it is not a real time.

    The same as the ``date_key`` of its ``order_date``, but the text is checked
    and parsed once, not once each for the year, the month and the day.
    """
    text = _col(text)
    digits = F.replace(F.substring(text, 1, 10), F.lit("-"), F.lit(""))
    return F.when(order_time(text).isNotNull(), digits.try_cast("int"))


def key_date(key) -> Column:
    """Date of a ``yyyyMMdd`` integer day key."""
    return F.try_to_date(_col(key).cast("string"), "yyyyMMdd")


def days_between_keys(later, earlier) -> Column:
    """Calendar days from the day key ``earlier`` to the day key ``later``."""
    return F.datediff(key_date(later), key_date(earlier))


def sunday_week(d) -> Column:
    """Sunday-based week of the year, 0-53; days before the first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def quarter_label(d) -> Column:
    """``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def weekend_label(d) -> Column:
    """``Yes`` on Saturday and Sunday, otherwise ``No``."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit("Yes")).otherwise(F.lit("No"))


def week_start(d) -> Column:
    """The Sunday that starts the Sunday-to-Saturday week holding ``d``."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)
