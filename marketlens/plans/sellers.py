"""What buyers could know about a seller when they bought.

Both figures are per order and seller, over the seller's other reviews and
orders at the time of purchase. Nothing that happened later changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.timeline import with_earlier


def _purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, seller_id, at, until): each seller of each order with a purchase time, and when it was handed over."""
    sold = items.where("order_id is not null and seller_id is not null").select("order_id", "seller_id").distinct()
    times = orders.where("order_purchase_timestamp is not null").groupBy("order_id")
    times = times.agg(F.min(F.struct(F.col("order_purchase_timestamp").alias("at"), F.col("order_delivered_carrier_date").alias("until"))).alias("t"))
    return sold.join(times.select("order_id", "t.*"), "order_id")


def score_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """(order_id, seller_id, known_reviews, known_score): the seller's reviews when the order came in.

    Known are reviews created before the purchase. A review belongs to each
    seller of its order. Repeated rows count once.
    """
    sold = items.where("seller_id is not null").select("order_id", "seller_id").distinct()
    reviews = reviews.where("review_creation_date is not null").dropDuplicates(["review_id", "order_id"])
    scores = reviews.join(sold, "order_id").groupBy("seller_id", F.col("review_creation_date").alias("at"))
    scores = scores.agg(F.count("*").alias("n"), F.sum("review_score").alias("score"), F.count("review_score").alias("scored"))
    none = F.lit(0).cast("long")
    purchases = _purchases(orders, items).select("order_id", "seller_id", "at", none.alias("n"), none.alias("score"), none.alias("scored"), F.lit(0).alias("rank"))
    events = purchases.unionByName(scores.withColumns({"order_id": F.lit(None).cast("string"), "rank": F.lit(1)}))
    known = with_earlier(events, ["seller_id"], "at", "rank", totals={"known_reviews": "n", "points": "score", "known_scores": "scored"})
    return known.where("rank = 0").select("order_id", "seller_id", "known_reviews", F.try_divide("points", "known_scores").alias("known_score"))


def backlog_at_purchase(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, seller_id, waiting_orders, waiting_since): what the seller had yet to hand over when the order came in.

    An order waits from its purchase until the carrier has it, both ends
    excluded. Those that were waiting are the orders begun before less the
    orders ended by then, so no two orders are ever paired. The earliest of
    them is the earliest begun of all orders that ended later, unless that one
    began later too. Orders without a valid time of handover never wait.
    """
    purchases = _purchases(orders, items)
    waits = purchases.where("until > at")
    number = lambda n: F.lit(n).cast("long").alias("n")
    nothing = F.lit(None).cast("timestamp_ntz").alias("begun")
    # At equal times, orders end first and begin last, so the purchase between them sees neither.
    events = purchases.select("order_id", "seller_id", "at", number(0), nothing, F.lit(1).alias("rank"))
    ends = waits.select(F.lit(None).cast("string").alias("order_id"), "seller_id", F.col("until").alias("at"), number(-1), F.col("at").alias("begun"), F.lit(0).alias("rank"))
    begins = waits.select(F.lit(None).cast("string").alias("order_id"), "seller_id", "at", number(1), nothing, F.lit(2).alias("rank"))
    events = with_earlier(events.union(ends).union(begins), ["seller_id"], "at", "rank", totals={"waiting_orders": "n"})
    events = with_earlier(events, ["seller_id"], "at", "rank", least={"since": "begun"}, backwards=True)
    return events.where("rank = 1").select("order_id", "seller_id", "waiting_orders", F.when(F.col("waiting_orders") > 0, F.col("since")).alias("waiting_since"))
