"""Category and seller performance over master rows.

Categories are the cleaned English names (untranslated or missing ones read
``unknown``); a NULL category, possible only on uncleaned input, is left out.
Sellers keep a NULL group for orders without items.  Revenue is paid value
over delivered rows, each item row credited the order's whole payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import exact_ratio, paid, round_money
from marketlens.functions.timestamps import calendar_days
from marketlens.plans.common import delivered_rows

CATEGORY = "product_category_name_english"
SELLER = "seller_id"


def _with_key(m: DataFrame, key: str) -> DataFrame:
    return m.where(F.col(key).isNotNull()) if key == CATEGORY else m


def revenue_by(m: DataFrame, key: str) -> DataFrame:
    """Paid per ``key`` over delivered rows, largest first."""
    return (
        _with_key(delivered_rows(m), key)
        .groupBy(key)
        .agg(F.sum(paid()).alias("_rev"))
        .select(key, round_money("_rev").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col(key).asc_nulls_first())
    )


def volume_by(m: DataFrame, key: str) -> DataFrame:
    """Distinct delivered orders, paid total and paid per order per ``key``."""
    per_order = _with_key(delivered_rows(m), key).groupBy(key, "order_id").agg(F.sum(paid()).alias("_paid"))
    return (
        per_order.groupBy(key)
        .agg(F.count(F.lit(1)).alias("order_volume"), F.sum("_paid").alias("_rev"))
        .select(
            key,
            F.col("order_volume").cast("bigint"),
            round_money("_rev").alias("revenue"),
            exact_ratio("_rev", "order_volume", num_scale=2).alias("avg_order_value"),
        )
        .orderBy(F.col("order_volume").desc(), F.col(key).asc_nulls_first())
    )


def cancellation_rate_by(m: DataFrame, key: str) -> DataFrame:
    """Percent of rows (any status) that are canceled, per ``key``."""
    return (
        _with_key(m, key)
        .groupBy(key)
        .agg(F.count_if(F.col("order_status") == "canceled").alias("_c"), F.count(F.lit(1)).alias("_n"))
        .select(key, exact_ratio("_c", "_n", factor=100).alias("cancellation_rate_pct"))
        .orderBy(F.col("cancellation_rate_pct").desc(), F.col(key).asc_nulls_first())
    )


def delivery_time_by(m: DataFrame, key: str) -> DataFrame:
    """Mean calendar days from purchase to delivery over delivered rows, per ``key``."""
    days = calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
    return (
        _with_key(delivered_rows(m), key)
        .groupBy(key)
        .agg(F.sum(days).alias("_s"), F.count(days).alias("_n"))
        .select(key, exact_ratio("_s", "_n").alias("avg_delivery_days"))
        .orderBy(F.col("avg_delivery_days").desc_nulls_last(), F.col(key).asc_nulls_first())
    )


def rating_by(m: DataFrame, key: str) -> DataFrame:
    """Mean review score over all rows per ``key``, lowest first."""
    return (
        _with_key(m, key)
        .groupBy(key)
        .agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
        .select(key, exact_ratio("_s", "_n").alias("avg_rating"))
        .orderBy(F.col("avg_rating").asc_nulls_first(), F.col(key).asc_nulls_first())
    )


def category_revenue(m: DataFrame) -> DataFrame:
    return revenue_by(m, CATEGORY)


def category_volume(m: DataFrame) -> DataFrame:
    return volume_by(m, CATEGORY)


def category_cancellations(m: DataFrame) -> DataFrame:
    return cancellation_rate_by(m, CATEGORY)


def category_delivery_time(m: DataFrame) -> DataFrame:
    return delivery_time_by(m, CATEGORY)


def category_rating(m: DataFrame) -> DataFrame:
    return rating_by(m, CATEGORY)


def seller_revenue(m: DataFrame) -> DataFrame:
    return revenue_by(m, SELLER)


def seller_cancellations(m: DataFrame) -> DataFrame:
    return cancellation_rate_by(m, SELLER)


def seller_delivery_time(m: DataFrame) -> DataFrame:
    return delivery_time_by(m, SELLER)


def seller_rating(m: DataFrame) -> DataFrame:
    return rating_by(m, SELLER)


def top_seller_share(m: DataFrame, ranks: int = 20) -> DataFrame:
    """Share of paid revenue held by sellers within the top ``ranks`` dense ranks.

    The ``ranks`` largest distinct seller totals are found with a distributed
    top-k; that table has at most ``ranks`` rows and is broadcast to flag the
    sellers holding them.
    """
    per = delivered_rows(m).groupBy(SELLER).agg(F.sum(paid()).alias("_total"))
    top = per.select("_total").distinct().orderBy(F.col("_total").desc()).limit(ranks).withColumn("_top", F.lit(1))
    flagged = per.join(F.broadcast(top), "_total", "left")
    return flagged.agg(
        F.sum(F.when(F.col("_top") == 1, F.col("_total"))).alias("_t"), F.sum("_total").alias("_all")
    ).select(
        exact_ratio(F.coalesce("_t", F.lit(0)), "_all", factor=100, num_scale=2, den_scale=2).alias(
            "top20_sellers_revenue_pct"
        )
    )
