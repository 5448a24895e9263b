"""Shared pieces of the master analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import paid

DELIVERED = "delivered"


def delivered_rows(m: DataFrame) -> DataFrame:
    """Master rows whose normalised order status is ``delivered``."""
    return m.where(F.col("order_status") == F.lit(DELIVERED))


def paid_sum(alias: str = "paid") -> Column:
    """Sum of payments with NULL as 0; exact decimal."""
    return F.sum(paid()).alias(alias)


def distinct_count(df: DataFrame, keys: list[str], counted: str, alias: str, non_null: bool = False) -> DataFrame:
    """Exact ``count(DISTINCT counted)`` per ``keys`` as two grouped aggregations.

    De-duplicating (keys, counted) first lets the map side collapse repeats,
    so a hot key (a heavy buyer, a large seller) never sends all of its raw
    rows to one task.
    """
    pairs = df.select(*keys, counted)
    if non_null:
        pairs = pairs.where(F.col(counted).isNotNull())
    pairs = pairs.distinct()
    return pairs.groupBy(*keys).agg(F.count(F.col(counted)).alias(alias))


def asc_nulls_first(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()
