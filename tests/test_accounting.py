"""Order reconciliation on hand-computed rows and on real inputs."""

from __future__ import annotations

from decimal import Decimal as D

from marketlens import jobs
from marketlens.plans.accounting import order_payment_reconciliation


def test_items_and_payments_count_once(spark):
    orders = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "order_id string")
    items = spark.createDataFrame(
        [("a", 1, D("10.00"), D("1.50")), ("a", 2, D("5.00"), D("0.00")), ("a", 2, D("5.00"), D("0.00")), ("d", 1, D("3.00"), D("0.10"))],
        "order_id string, order_item_id int, price decimal(12,2), freight_value decimal(12,2)",
    )
    payments = spark.createDataFrame(
        [("a", 1, D("10.00")), ("a", 2, D("6.50")), ("a", 1, D("10.00")), ("b", 1, D("7.00"))],
        "order_id string, payment_sequential int, payment_value decimal(12,2)",
    )
    got = {r.order_id: tuple(r)[1:] for r in order_payment_reconciliation(orders, items, payments).collect()}
    assert got == {
        "a": (D("16.50"), D("16.50"), D("0.00")),
        "b": (D("0.00"), D("7.00"), D("7.00")),
        "c": (D("0.00"), D("0.00"), D("0.00")),
        "d": (D("3.10"), D("0.00"), D("-3.10")),
    }


def test_paid_total_is_the_money_paid(spark, small_dir, duck):
    got = jobs.order_payment_reconciliation(spark, small_dir)
    assert dict(got.dtypes)["difference"] == "decimal(22,2)"
    paid = duck.execute("select sum(payment_value) from (select distinct order_id, payment_sequential, payment_value from payments)").fetchall()[0][0]
    assert got.groupBy().sum("paid_total").first()[0] == paid
