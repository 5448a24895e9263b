"""Approximate aggregates for very large masters.

Sketches keep a fixed-size state per group, so their cost does not grow with
the number of distinct values: HyperLogLog for distinct buyers and
Greenwald-Khanna summaries for payment quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import normalize_label
from marketlens.functions.timestamps import year_month
from marketlens.plans.common import delivered_rows

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_monthly_unique_buyers(m: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct persons per purchase month and customer state.

    Each sketch has 2 ** ``precision`` registers; it counts small groups exactly
    and large ones with a relative error of about 0.8% at 14.
    """
    d = delivered_rows(m).where(F.col("order_purchase_timestamp").isNotNull())
    return (
        d.groupBy(year_month("order_purchase_timestamp").alias("purchase_month"), "customer_state")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", F.lit(precision))), F.lit(0)).cast("bigint").alias("buyers"))
        .orderBy("purchase_month", "customer_state")
    )


def active_buyers(orders: DataFrame, customers: DataFrame, days: int = 28, precision: int = 14) -> DataFrame:
    """(day, active_buyers): estimated distinct persons with a delivered order in the last ``days`` days.

    One row for each calendar day from the first to the last purchase; a day
    counts itself and the ``days`` - 1 before it. Each day's buyers become one
    sketch, and every sketch is merged into the days that it counts for, so
    buyers are read once however long the span is. The relative error is about
    0.8% at a precision of 14, and small numbers are exact.
    """
    people = customers.where("customer_unique_id is not null").select("customer_id", "customer_unique_id").distinct()
    bought = orders.where((normalize_label("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull())
    bought = bought.select("customer_id", F.to_date("order_purchase_timestamp").alias("day")).join(people, "customer_id")
    daily = bought.groupBy("day").agg(F.hll_sketch_agg("customer_unique_id", F.lit(precision)).alias("sketch"))
    counts_for = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    recent = daily.select(counts_for.alias("day"), "sketch").groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    every = bought.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    every = every.select(F.explode(F.sequence("first", "last")).alias("day"))
    return every.join(recent, "day", "left").select("day", F.coalesce("buyers", F.lit(0)).cast("long").alias("active_buyers")).orderBy("day")


def approx_payment_quantiles(m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of payment value per method; exact counts.

    With ``accuracy`` a, each reported value's rank is within n / a of the target.
    """
    names = ["p10", "p25", "p50", "p75", "p90"]
    per = (
        m.where(F.col("payment_type").isNotNull() & F.col("payment_value").isNotNull())
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx("payment_value", QUANTILES, accuracy).alias("_q"),
        )
    )
    return per.select(
        "payment_type", "n", *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(names)]
    ).orderBy("payment_type")
