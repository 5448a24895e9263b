"""What was known at a purchase, and active buyers: against plain SQL and by hand."""

from __future__ import annotations

from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.timeline import with_earlier
from marketlens.plans.approximate import active_buyers
from marketlens.plans.reference_sql import with_typed_times
from marketlens.plans.sellers import backlog_at_purchase, score_at_purchase
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def tables(folder, *names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", ["seller_score_at_purchase", "seller_backlog_at_purchase"])
def test_sellers_at_purchase(spark, folder, name):
    got = getattr(jobs, name)(spark, folder)
    want = rows_of_duck(tables(folder, "market_orders", "order_items", "reviews"), with_typed_times(name), got.columns)
    assert_same_rows(rows_of_spark(got), want, name)


T = lambda d, h=12: datetime(2022, 3, d, h)
ORDER = "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz"


def test_equal_times_do_not_count(spark):
    orders = [("a", T(1), T(5)), ("b", T(5), T(6)), ("c", T(5, 13), T(5, 13)), ("d", T(1), T(9)), ("e", T(5), None), ("f", None, T(9)), ("g", T(7), T(2))]
    items = spark.createDataFrame([(o[0], "s") for o in orders for _ in range(2)] + [("b", "t"), ("x", "s")], "order_id string, seller_id string")
    orders = spark.createDataFrame(orders + orders[:1], ORDER)
    got = {(r.order_id, r.seller_id): (r.waiting_orders, r.waiting_since) for r in backlog_at_purchase(orders, items).collect()}
    want = {"a": (0, None), "b": (1, T(1)), "c": (2, T(1)), "d": (0, None), "e": (1, T(1)), "g": (1, T(1))}
    assert got == {**{(k, "s"): v for k, v in want.items()}, ("b", "t"): (0, None)}


def test_later_reviews_change_nothing(spark):
    orders = spark.createDataFrame([("a", T(1), None), ("b", T(5), None), ("c", T(5, 13), None)], ORDER)
    items = spark.createDataFrame([("a", "s"), ("b", "s"), ("c", "s"), ("c", "t")], "order_id string, seller_id string")
    reviews = [("1", "a", 5, T(2)), ("1", "a", 5, T(2)), ("2", "a", 2, T(5)), ("3", "b", 1, None)]
    schema = "review_id string, order_id string, review_score int, review_creation_date timestamp_ntz"
    want = {("a", "s", 0, None), ("b", "s", 1, 5.0), ("c", "s", 2, 3.5), ("c", "t", 0, None)}
    for later in ([], [("4", "b", 1, T(6)), ("5", "c", 1, T(5, 13))]):
        assert {tuple(r) for r in score_at_purchase(orders, items, spark.createDataFrame(reviews + later, schema)).collect()} == want


def test_figures_over_earlier_events(spark):
    events = spark.range(400).select((F.col("id") % 3).alias("key"), (F.timestamp_seconds(F.col("id") * 7919 % 400 * 9000)).alias("at"), F.col("id").alias("value"), F.lit(0).alias("rank"))
    rows = events.collect()
    for backwards in (False, True):
        got = with_earlier(events, ["key"], "at", "rank", {"total": "value"}, {"least": "value"}, backwards)
        for r in got.collect():
            before = [x.value for x in rows if x.key == r.key and (x.at > r.at if backwards else x.at < r.at)]
            assert (r.total, r.least) == (sum(before), min(before, default=None))


def test_active_buyers_of_real_inputs(spark, folder):
    exact = tables(folder, "market_orders", "market_customers", "reviews").sql(with_typed_times("active_buyers_28_days")).fetchall()
    got = {r.day: r.active_buyers for r in jobs.active_buyers_28_days(spark, folder).collect()}
    assert set(got) == {day for day, _ in exact}
    assert [(day, n, got[day]) for day, n in exact if abs(got[day] - n) > 0.05 * n] == []


def test_active_buyers_over_a_gap(spark):
    orders = [("1", "delivered", T(1)), ("2", " DELIVERED ", T(3)), ("3", "canceled", T(4)), ("4", "delivered", None), ("9", "delivered", T(1)), ("3", "delivered", datetime(2022, 5, 1))]
    orders = spark.createDataFrame(orders, "customer_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    people = spark.createDataFrame([("1", "p"), ("1", "p"), ("2", "p"), ("3", "q"), ("4", "r")], "customer_id string, customer_unique_id string")
    got = {r.day: r.active_buyers for r in active_buyers(orders, people).collect()}
    assert len(got) == 62
    assert {d for d, n in got.items() if n} == {date(2022, 3, d) for d in range(1, 31)} | {date(2022, 5, 1)} and set(got.values()) == {0, 1}
    assert active_buyers(orders.limit(0), people).collect() == []
