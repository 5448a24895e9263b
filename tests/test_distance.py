"""Delivery by distance, on hand-computed rows and against the shipments of real inputs."""

from __future__ import annotations

from datetime import datetime

import pytest

from marketlens import jobs
from marketlens.plans.distance import delivery_by_distance


def test_shipments_of_hand_made_rows(spark):
    day = lambda d, h=0: datetime(2022, 3, d, h)
    orders = spark.createDataFrame(
        [
            ("a", "1", day(1, 12), day(4, 11), day(3)),  # 2 full days, late
            ("a", "1", day(1, 12), day(4, 11), day(3)),
            ("b", "2", day(1), day(5), None),  # 4 days, no estimate
            ("c", "9", day(1), day(2), day(3)),  # unknown buyer
            ("d", "1", day(1), None, day(3)),  # not delivered
        ],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    customers = spark.createDataFrame([("1", "N", "x"), ("1", "N", "x"), ("2", "N", "x")], "customer_id string, customer_state string, customer_city string")
    items = spark.createDataFrame([("a", "s"), ("a", "s"), ("a", "t"), ("b", "s"), ("c", "s"), ("d", "s"), ("b", None)], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("s", "N", "y"), ("t", "N", "x"), ("s", "N", "y")], "seller_id string, seller_state string, seller_city string")
    places = spark.createDataFrame(
        [("N", "x", 0.0, 0.0), ("N", "y", 0.0, 2.0), ("N", "y", 0.0, 4.0)],  # 3 degrees along the equator: 333.6 km
        "geolocation_state string, geolocation_city string, geolocation_lat double, geolocation_lng double",
    )
    got = {r.distance_km: tuple(r)[1:] for r in delivery_by_distance(orders, customers, items, sellers, places).collect()}
    assert got == {300: (2, 3.0, 50.0), 0: (1, 2.0, 100.0), None: (2, 2.5, 0.0)}


def test_every_shipment_of_real_inputs_is_counted(spark, small_dir, duck):
    got = jobs.delivery_by_distance(spark, small_dir).collect()
    time = lambda c: f"try_strptime({c}, '%Y-%m-%d %H:%M:%S')"
    number, days = duck.execute(
        "select count(*), avg(floor(epoch(delivered - purchased) / 86400)) from (select distinct order_id, seller_id from order_items) "
        f"join (select distinct order_id, {time('order_purchase_timestamp')} purchased, {time('order_delivered_customer_date')} delivered from market_orders) "
        "using (order_id) where purchased is not null and delivered is not null"
    ).fetchall()[0]
    assert sum(r.shipments for r in got) == number
    assert sum(r.shipments * r.avg_delivery_days for r in got) / number == pytest.approx(days)
    assert len(got) > 5
