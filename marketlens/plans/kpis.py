"""Dashboard figures: revenue, order volume and mean score of delivered rows.

Revenue is paid value (NULL as 0), volume is distinct orders and the score is
the mean over scored rows, all over delivered master rows.  Rows are first
reduced to one row per (grouping keys, order), which carries the order's
paid total and score sums; the per-group figures then come from plain sums
and a row count, so no distinct aggregate has to hold a hot group.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import exact_ratio, paid
from marketlens.plans.common import delivered_rows

# Levels of the two drill-down hierarchies.
HIERARCHIES = {
    "customer": ("customer_state", "customer_city"),
    "seller": ("seller_state", "seller_id"),
}


def _per_order(d: DataFrame, keys: list[str]) -> DataFrame:
    return d.groupBy(*keys, "order_id").agg(
        F.sum(paid()).alias("_paid"), F.sum("review_score").alias("_ss"), F.count("review_score").alias("_sn")
    )


def _figures(nested: bool = False) -> list[Column]:
    # Per-order rows are distinct per group, except at rollup subtotals where an
    # order may sit under several lower-level keys; there orders are counted
    # as distinct ids.
    orders = F.count_distinct("order_id") if nested else F.count(F.lit(1))
    return [
        F.round(F.coalesce(F.sum("_paid"), F.lit(0)), 2).cast("decimal(22,2)").alias("revenue"),
        orders.cast("bigint").alias("orders"),
        exact_ratio(F.sum("_ss"), F.sum("_sn")).alias("avg_review_score"),
    ]


def kpi_slice(
    m: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    states: list[str] | None = None,
    categories: list[str] | None = None,
) -> DataFrame:
    """KPIs of delivered rows under optional purchase-date, state and category filters.

    An absent filter filters nothing; a given date bound drops rows without a
    purchase time.  Filters on stored columns reach the Parquet scan.
    """
    d = delivered_rows(m)
    day = F.to_date("order_purchase_timestamp")
    if date_from is not None:
        d = d.where(day >= F.lit(date_from).cast("date"))
    if date_to is not None:
        d = d.where(day <= F.lit(date_to).cast("date"))
    if states is not None:
        d = d.where(F.col("customer_state").isin(list(states)))
    if categories is not None:
        d = d.where(F.col("product_category_name_english").isin(list(categories)))
    return _per_order(d, []).agg(*_figures())


def kpi_drilldown(m: DataFrame) -> DataFrame:
    """KPIs down the customer region and the seller hierarchies with subtotals.

    ``rollup`` gives each hierarchy its (level 1, level 2), level-1 and grand
    total rows; ``grouping_id`` tells a NULL key from a subtotal.
    """
    d = delivered_rows(m)
    parts = []
    for name, (l1, l2) in HIERARCHIES.items():
        per = _per_order(d, [l1, l2])
        rolled = per.rollup(l1, l2).agg(*_figures(nested=True), F.grouping_id(l1, l2).alias("_gid"))
        parts.append(
            rolled.select(
                F.lit(name).alias("hierarchy"),
                (F.lit(2) - F.bit_count(F.col("_gid"))).cast("int").alias("depth"),
                F.col(l1).cast("string").alias("level_1"),
                F.col(l2).cast("string").alias("level_2"),
                "revenue",
                "orders",
                "avg_review_score",
            )
        )
    return reduce(DataFrame.unionByName, parts).orderBy("hierarchy", "depth", "level_1", "level_2")


def kpi_by_punctuality(m: DataFrame) -> DataFrame:
    """KPIs of delivered rows, on time (0) against delayed (1)."""
    per = _per_order(delivered_rows(m), ["late_delivery_flag"])
    return per.groupBy("late_delivery_flag").agg(*_figures()).orderBy("late_delivery_flag")


def month_bounds(date_from: dt.date | str | None, date_to: dt.date | str | None) -> Column | None:
    """A filter on ``purchase_month`` implied by a purchase-date range, for partition pruning."""
    cond = None
    if date_from is not None:
        cond = F.col("purchase_month") >= F.lit(str(date_from)[:7])
    if date_to is not None:
        upper = F.col("purchase_month") <= F.lit(str(date_to)[:7])
        cond = upper if cond is None else cond & upper
    return cond


def kpi_slice_by_month(
    m_by_month: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    states: list[str] | None = None,
    categories: list[str] | None = None,
) -> DataFrame:
    """:func:`kpi_slice` over a master stored by purchase month, reading only the months in range."""
    bounds = month_bounds(date_from, date_to)
    pruned = m_by_month.where(bounds) if bounds is not None else m_by_month
    return kpi_slice(pruned, date_from, date_to, states, categories)


def review_answer_lag(m: DataFrame) -> DataFrame:
    """Per review score: distinct reviews and the mean floored days from creation to answer.

    Each review counts once, however many item and payment rows the master
    repeats it on.
    """
    from marketlens.functions.timestamps import floor_days

    reviews = (
        m.where(F.col("review_id").isNotNull())
        .select("order_id", "review_id", "review_score", "review_creation_date", "review_answer_timestamp")
        .distinct()
    )
    lag = floor_days("review_creation_date", "review_answer_timestamp")
    return (
        reviews.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(lag).alias("avg_answer_days"))
        .orderBy(F.col("review_score").asc_nulls_first())
    )
