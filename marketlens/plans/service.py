"""Delivery and review questions over master rows.

Delivery times here are calendar-date differences (bought 23:00, delivered
01:00 the next day is one day).  Lateness compares full timestamps, so a row
delivered at 10:00 on its estimate's day is late yet has a delay of 0 days.
A delivered-status row without a delivery time stays in the late-share
denominator and counts as on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import exact_ratio
from marketlens.functions.timestamps import calendar_days
from marketlens.plans.common import delivered_rows
from marketlens.plans.customers import PERSON, orders_per_person

DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"


def _days():
    return calendar_days("order_purchase_timestamp", DELIVERED_AT)


def delivery_time(m: DataFrame) -> DataFrame:
    """Mean calendar days from purchase to delivery over delivered rows."""
    return delivered_rows(m).agg(F.sum(_days()).alias("_s"), F.count(_days()).alias("_n")).select(
        exact_ratio("_s", "_n").alias("avg_delivery_days")
    )


def late_share(m: DataFrame) -> DataFrame:
    """Percent of delivered rows that arrived after the estimate."""
    late = F.col(DELIVERED_AT) > F.col(ESTIMATED_AT)
    return delivered_rows(m).agg(F.count_if(late).alias("_l"), F.count(F.lit(1)).alias("_n")).select(
        exact_ratio("_l", "_n", factor=100).alias("late_delivery_pct")
    )


def state_delay(m: DataFrame) -> DataFrame:
    """Mean signed days from estimate to delivery per customer state."""
    delay = calendar_days(ESTIMATED_AT, DELIVERED_AT)
    return (
        delivered_rows(m)
        .groupBy("customer_state")
        .agg(F.sum(delay).alias("_s"), F.count(delay).alias("_n"))
        .select("customer_state", exact_ratio("_s", "_n").alias("avg_delay_days"))
        .orderBy(F.col("avg_delay_days").desc_nulls_last(), F.col("customer_state").asc_nulls_first())
    )


def rating_by_delay(m: DataFrame) -> DataFrame:
    """Mean score of delayed against on-time delivered rows."""
    status = F.when(F.col(DELIVERED_AT) > F.col(ESTIMATED_AT), "Delayed").otherwise("On Time")
    return (
        delivered_rows(m)
        .groupBy(status.alias("delivery_status"))
        .agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
        .select("delivery_status", exact_ratio("_s", "_n").alias("avg_rating"))
        .orderBy("delivery_status")
    )


def freight_and_delivery(m: DataFrame) -> DataFrame:
    """Mean freight and mean delivery days over delivered rows."""
    return delivered_rows(m).agg(
        F.sum("freight_value").alias("_f"),
        F.count("freight_value").alias("_fn"),
        F.sum(_days()).alias("_d"),
        F.count(_days()).alias("_dn"),
    ).select(
        exact_ratio("_f", "_fn", num_scale=2).alias("avg_freight"),
        exact_ratio("_d", "_dn").alias("avg_delivery_days"),
    )


def average_score(m: DataFrame) -> DataFrame:
    """Mean review score over all rows."""
    return m.agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n")).select(
        exact_ratio("_s", "_n").alias("avg_review_score")
    )


def five_star_share(m: DataFrame) -> DataFrame:
    """Percent of all rows, unreviewed included, that carry five stars."""
    return m.agg(F.count_if(F.col("review_score") == 5).alias("_f"), F.count(F.lit(1)).alias("_n")).select(
        exact_ratio("_f", "_n", factor=100).alias("five_star_pct")
    )


def state_rating(m: DataFrame) -> DataFrame:
    """Mean review score per customer state over all rows, lowest first."""
    return (
        m.groupBy("customer_state")
        .agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
        .select("customer_state", exact_ratio("_s", "_n").alias("avg_rating"))
        .orderBy(F.col("avg_rating").asc_nulls_first(), F.col("customer_state").asc_nulls_first())
    )


def repeat_vs_new_rating(m: DataFrame) -> DataFrame:
    """Mean score of repeat and one-time persons; classed on delivered orders, scored on all rows.

    Both sides are reduced to one row per person before they meet, so the
    join is one-to-one and a heavy buyer adds a single row to it.
    """
    kind = (
        orders_per_person(delivered_rows(m).where(F.col(PERSON).isNotNull()))
        .select(PERSON, F.when(F.col("order_count") > 1, "Repeat").otherwise("New").alias("customer_type"))
    )
    scores = m.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.sum("review_score").alias("_s"), F.count("review_score").alias("_n")
    )
    return (
        kind.join(scores, PERSON, "inner")
        .groupBy("customer_type")
        .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
        .select("customer_type", exact_ratio("_s", "_n").alias("avg_rating"))
        .orderBy("customer_type")
    )


def spend_by_score(m: DataFrame) -> DataFrame:
    """Mean payment value per review score over delivered rows."""
    return (
        delivered_rows(m)
        .groupBy("review_score")
        .agg(F.sum("payment_value").alias("_s"), F.count("payment_value").alias("_n"))
        .select("review_score", exact_ratio("_s", "_n", num_scale=2).alias("avg_spend"))
        .orderBy(F.col("review_score").asc_nulls_first())
    )
