"""Comparing whole rows by a digest, so that shuffles don't carry their contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(*columns: str) -> Column:
    """A 128-bit digest of the columns' values; nulls equal nulls, and arrays keep their order."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))
