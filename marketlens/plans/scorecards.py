"""Sellers month by month: cancellations, delivery time, reviews, and who stays weak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import normalize_label
from marketlens.functions.timestamps import calendar_days, year_month

SUMS = ["days", "deliveries", "points", "scores"]


def sales(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """(seller_id, month, canceled, SUMS) of each seller's part in each order with a purchase time.

    ``days`` and ``points`` are the sums of delivery days and review scores,
    ``deliveries`` and ``scores`` how many there are. Repeated rows count once.
    """
    sold = items.where("order_id is not null and seller_id is not null").select("order_id", "seller_id").distinct()
    days = calendar_days("order_purchase_timestamp", "order_delivered_customer_date")
    status = normalize_label("order_status")
    facts = F.struct(
        F.col("order_purchase_timestamp").alias("at"),
        F.coalesce(status == "canceled", F.lit(False)).cast("long").alias("canceled"),
        F.when(status == "delivered", days).alias("days"),
    )
    orders = orders.where("order_purchase_timestamp is not null").groupBy("order_id").agg(F.min(facts).alias("o"))
    scores = reviews.groupBy("order_id", "review_id").agg(F.min("review_score").alias("score"))
    scores = scores.groupBy("order_id").agg(F.sum("score").alias("points"), F.count("score").alias("scores"))
    return sold.join(orders, "order_id").join(scores, "order_id", "left").select(
        "seller_id", year_month("o.at").alias("month"), "o.canceled", "o.days", F.col("o.days").isNotNull().cast("long").alias("deliveries"), "points", "scores"
    )


def scorecards(sales: DataFrame) -> DataFrame:
    """(seller_id, month, orders, canceled_pct, avg_delivery_days, avg_review_score, weak_months).

    A month is weak when the seller delivers slower and is rated lower than all
    sellers together in that month. ``weak_months`` counts the weak months in a
    row up to this one; months without sales are passed over. Sales are summed
    by seller and month first, so a seller with very many of them crowds no task.
    """
    cards = sales.groupBy("seller_id", "month").agg(F.count("*").alias("orders"), F.sum("canceled").alias("canceled"), *[F.sum(c).alias(c) for c in SUMS])
    mean = lambda total, n: F.try_divide(total, n)
    market = cards.groupBy("month").agg(*[F.sum(c).alias(c) for c in SUMS])
    market = market.select("month", mean("days", "deliveries").alias("usual_days"), mean("points", "scores").alias("usual_score"))
    cards = cards.withColumns({"avg_delivery_days": mean("days", "deliveries"), "avg_review_score": mean("points", "scores")})
    weak = F.expr("coalesce(avg_delivery_days > usual_days and avg_review_score < usual_score, false)")
    in_order = Window.partitionBy("seller_id").orderBy("month")
    cards = cards.join(F.broadcast(market), "month")  # one row per month
    cards = cards.withColumn("nth", F.row_number().over(in_order)).withColumn("last_good", F.max(F.when(~weak, F.col("nth"))).over(in_order))
    return cards.select(
        "seller_id",
        "month",
        "orders",
        (F.col("canceled") * 100 / F.col("orders")).alias("canceled_pct"),
        "avg_delivery_days",
        "avg_review_score",
        (F.col("nth") - F.coalesce("last_good", F.lit(0))).cast("long").alias("weak_months"),
    )
