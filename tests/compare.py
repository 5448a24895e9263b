"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canon(value, places: int = 6):
    """A comparable form of one value: numbers rounded, NULL and NaN as None."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (int, float, decimal.Decimal)):
        x = round(float(value), places)
        return 0.0 if x == 0 else x
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "to_pydatetime"):
        return canon(value.to_pydatetime(), places)
    return str(value)


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(canon(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    columns = columns or names
    idx = [names.index(c) for c in columns]
    return [tuple(canon(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same_rows(got, want, context=""):
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"{context}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
