"""Accounting figures, which count every item and every payment once.

The master repeats an order's payments for each of its items, so these figures
come from the raw inputs instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """(order_id, items_total, paid_total, difference) of every order id in any of the three inputs.

    Rows that repeat an item or a payment of an order are copies and count
    once. The inputs are stacked rather than joined, so items never multiply
    payments and one shuffle adds them all up.
    """
    none = F.lit(0).cast("decimal(13,2)")
    items = items.dropDuplicates(["order_id", "order_item_id"])
    payments = payments.dropDuplicates(["order_id", "payment_sequential"])
    amounts = (
        orders.select("order_id", none.alias("cost"), none.alias("paid"))
        .unionByName(items.select("order_id", (F.col("price") + F.col("freight_value")).cast("decimal(13,2)").alias("cost"), none.alias("paid")))
        .unionByName(payments.select("order_id", none.alias("cost"), F.col("payment_value").cast("decimal(13,2)").alias("paid")))
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")
    totals = amounts.groupBy("order_id").agg(total("cost").alias("items_total"), total("paid").alias("paid_total"))
    return totals.withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(22,2)"))
