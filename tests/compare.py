"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, canon(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "item"):
        return canon(value.item())
    return value


def spark_rows(df):
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(canon(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(left, right, context=""):
    lc, rc = Counter(left), Counter(right)
    if lc == rc:
        return
    only_left = [str(r)[:300] for r in list((lc - rc).elements())[:5]]
    only_right = [str(r)[:300] for r in list((rc - lc).elements())[:5]]
    raise AssertionError(
        f"{context}: {len(left)} vs {len(right)} rows differ\n"
        f"  only in Spark: {only_left}\n  only in expected: {only_right}"
    )
