"""Hand-computed cases on tiny made-up inputs, one behaviour each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.profiling import pearson
from tests.builder import customer, item, order, payment, product, review, seller, write_inputs


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_fan_out_weights_payments_per_item(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1")],
        market_customers=[customer()],
        order_items=[item("o1", order_item_id=1), item("o1", order_item_id=2)],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1", payment_sequential=1, payment_value="70.00"), payment("o1", payment_sequential=2, payment_value="30.00")],
        reviews=[review("o1")],
    )
    assert jobs.build_master(spark, d).count() == 4
    assert one(jobs.total_revenue(spark, d)).total_revenue == 200.0
    assert one(jobs.average_order_value(spark, d)).average_order_value == 200.0
    assert one(jobs.purchase_gap(spark, d)).avg_days_between_repeat_purchases == 0.0


def test_floored_and_calendar_days(spark):
    d = write_inputs(
        spark,
        market_orders=[
            order(
                "o1",
                order_purchase_timestamp="2022-01-10 23:00:00",
                order_delivered_customer_date="2022-01-11 01:00:00",
                order_delivered_carrier_date="2022-01-12 09:00:00",
            )
        ],
        market_customers=[customer()],
        order_items=[item("o1", shipping_limit_date="2022-01-12 10:00:00")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1")],
        reviews=[review("o1")],
    )
    m = one(jobs.build_master(spark, d))
    assert m.delivery_days == 0 and m.shipping_delay_days == -1
    assert one(jobs.delivery_time(spark, d)).avg_delivery_days == 1.0


def test_status_normalised_and_null_city_kept(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1", order_status="\t Delivered ")],
        market_customers=[customer()],
        order_items=[item("o1")],
        products=[product()],
        sellers=[seller(seller_city=None)],
        payments=[payment("o1")],
        reviews=[review("o1")],
    )
    m = one(jobs.build_master(spark, d))
    assert m.order_status == "delivered" and m.seller_city is None


def test_itemless_canceled_order(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1", order_status="canceled", order_delivered_customer_date=None)],
        market_customers=[customer()],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1")],
        reviews=[review("o1")],
    )
    rates = jobs.seller_cancellations(spark, d).collect()
    assert [(r.seller_id, r.cancellation_rate_pct) for r in rates] == [(None, 100.0)]
    assert jobs.seller_item_revenue(spark, d).count() == 0
    assert float(one(jobs.order_rollup(spark, d)).price_sum) == 0.0


def test_scores_with_a_missing_review(spark):
    orders = [order(f"o{i}", customer_id=f"c{i}") for i in range(3)]
    d = write_inputs(
        spark,
        market_orders=orders,
        market_customers=[customer(f"c{i}", customer_unique_id=f"u{i}") for i in range(3)],
        order_items=[item(f"o{i}") for i in range(3)],
        products=[product()],
        sellers=[seller()],
        payments=[payment(f"o{i}") for i in range(3)],
        reviews=[review("o0", review_score=5), review("o1", review_score=3)],
    )
    assert one(jobs.average_score(spark, d)).avg_review_score == 4.0
    assert one(jobs.five_star_share(spark, d)).five_star_pct == 33.33


def test_untranslated_category_is_unknown(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1")],
        market_customers=[customer()],
        order_items=[item("o1")],
        products=[product(product_category_name="sem_traducao")],
        sellers=[seller()],
        payments=[payment("o1")],
        reviews=[review("o1")],
        category_translation=[{"product_category_name": "cama", "product_category_name_english": " sports-leisure "}],
    )
    cats = [r[0] for r in jobs.category_revenue(spark, d).collect()]
    assert cats == ["unknown"]


def test_two_buyer_records_of_one_person(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2", order_purchase_timestamp="2022-02-01 10:00:00")],
        market_customers=[customer("c1", customer_unique_id="u1"), customer("c2", customer_unique_id="u1")],
        order_items=[item("o1"), item("o2")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1", payment_value="90.00"), payment("o2", payment_value="10.00")],
        reviews=[review("o1"), review("o2")],
    )
    assert one(jobs.top_decile_share(spark, d)).top_10_pct_revenue_share == 90.0
    assert one(jobs.unique_customers(spark, d)).unique_customers == 1
    assert one(jobs.repeat_rate(spark, d)).repeat_customer_pct == 100.0
    # Consecutive purchases 22 days apart.
    assert one(jobs.purchase_gap(spark, d)).avg_days_between_repeat_purchases == 22.0


def test_mean_order_value_rounds_half_up(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2")],
        market_customers=[customer("c1"), customer("c2")],
        order_items=[item("o1"), item("o2")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1", payment_value="1.00"), payment("o2", payment_value="1.01")],
        reviews=[review("o1"), review("o2")],
    )
    assert one(jobs.average_order_value(spark, d)).average_order_value == 1.01


def test_top_twenty_ranks_admit_tied_sellers(spark):
    n = 21
    values = [100 + i for i in range(n - 1)] + [100]  # the two lowest are tied
    d = write_inputs(
        spark,
        market_orders=[order(f"o{i}", customer_id=f"c{i}") for i in range(n)],
        market_customers=[customer(f"c{i}") for i in range(n)],
        order_items=[item(f"o{i}", seller_id=f"s{i}") for i in range(n)],
        products=[product()],
        sellers=[seller(f"s{i}") for i in range(n)],
        payments=[payment(f"o{i}", payment_value=f"{v}.00") for i, v in enumerate(values)],
        reviews=[review(f"o{i}") for i in range(n)],
    )
    assert one(jobs.top_seller_share(spark, d)).top20_sellers_revenue_pct == 100.0


def test_growth_uses_previous_month_with_data(spark):
    months = [("o1", "2022-01-05 10:00:00", "100.00"), ("o2", "2022-03-05 10:00:00", "80.00"),
              ("o3", "2022-04-05 10:00:00", "0.00"), ("o4", "2022-05-05 10:00:00", "50.00")]
    d = write_inputs(
        spark,
        market_orders=[order(o, customer_id=f"c{o}", order_purchase_timestamp=t) for o, t, _ in months],
        market_customers=[customer(f"c{o}") for o, _, _ in months],
        order_items=[item(o) for o, _, _ in months],
        products=[product()],
        sellers=[seller()],
        payments=[payment(o, payment_value=v) for o, _, v in months],
        reviews=[review(o) for o, _, _ in months],
    )
    growth = [r.mom_growth_pct for r in jobs.monthly_growth(spark, d).collect()]
    assert growth == [None, -20.0, -100.0, None]
    assert [r.year_month for r in jobs.revenue_drops(spark, d).collect()] == ["2022-04"]


def test_median_and_mode_fills(spark):
    weights = [1.0, 2.0, 3.0, 4.0, None]
    installments = [3, 3, 1, 1, None]
    d = write_inputs(
        spark,
        market_orders=[order(f"o{i}", customer_id=f"c{i}") for i in range(5)],
        market_customers=[customer(f"c{i}") for i in range(5)],
        order_items=[item(f"o{i}", product_id=f"p{i}") for i in range(5)],
        products=[product(f"p{i}", product_weight_g=w) for i, w in enumerate(weights)],
        sellers=[seller()],
        payments=[payment(f"o{i}", payment_installments=k) for i, k in enumerate(installments)],
        reviews=[review(f"o{i}") for i in range(5)],
    )
    m = jobs.build_master(spark, d).where(F.col("order_id") == "o4")
    row = one(m)
    assert row.product_weight_g == 2.5 and row.payment_installments == 1


def test_stray_city_misses_geolocation_yet_is_metro(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1")],
        market_customers=[customer(customer_city=" Sao Paulo ", customer_state="SP")],
        order_items=[item("o1")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1")],
        reviews=[review("o1")],
        geolocation=[{"geolocation_zip_code_prefix": 1000, "geolocation_lat": -23.5, "geolocation_lng": -46.6,
                      "geolocation_city": "sao paulo", "geolocation_state": "SP"}],
    )
    m = one(jobs.build_master(spark, d))
    assert (m.geolocation_lat, m.geolocation_lng, m.geolocation_city) == (0.0, 0.0, "Unknown")
    assert [r.area_type for r in jobs.metro_vs_rural(spark, d).collect()] == ["Metro"]


def test_pearson_skips_null_pairs_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 6.0, 7.0), (None, 50.0, 7.0)], "x double, y double, k double")
    row = df.agg(pearson(F.col("x"), F.col("y")).alias("r"), pearson(F.col("x"), F.col("k")).alias("c")).collect()[0]
    assert row.r == pytest.approx(1.0) and row.c is None


def test_late_on_estimate_day_and_missing_delivery(spark):
    d = write_inputs(
        spark,
        market_orders=[
            order("o1", customer_id="c1", order_estimated_delivery_date="2022-01-20 00:00:00", order_delivered_customer_date="2022-01-20 10:00:00"),
            order("o2", customer_id="c2", order_delivered_customer_date=None),
        ],
        market_customers=[customer("c1"), customer("c2")],
        order_items=[item("o1"), item("o2")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1"), payment("o2")],
        reviews=[review("o1"), review("o2")],
    )
    assert one(jobs.late_share(spark, d)).late_delivery_pct == 50.0
    assert one(jobs.late_share_of_delivered(spark, d)).late_pct == 100.0
    delays = {r.customer_state: r.avg_delay_days for r in jobs.state_delay(spark, d).collect()}
    assert delays == {"sp": 0.0}


def test_single_month_is_highest(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1")],
        market_customers=[customer()],
        order_items=[item("o1")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1")],
        reviews=[review("o1")],
    )
    assert [r.category for r in jobs.extreme_months(spark, d).collect()] == ["Highest Month"]


def test_repeat_class_from_delivered_scores_from_all(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2", order_status="canceled")],
        market_customers=[customer("c1", customer_unique_id="u1"), customer("c2", customer_unique_id="u1")],
        order_items=[item("o1"), item("o2")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1"), payment("o2")],
        reviews=[review("o1", review_score=5), review("o2", review_score=1)],
    )
    assert [(r.customer_type, r.avg_rating) for r in jobs.repeat_vs_new_rating(spark, d).collect()] == [("New", 3.0)]


def test_nothing_delivered(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1", order_status="shipped")],
        market_customers=[customer()],
        order_items=[item("o1")],
        products=[product()],
        sellers=[seller()],
        payments=[payment("o1")],
        reviews=[review("o1")],
    )
    assert jobs.total_revenue(spark, d).count() == 0
    assert one(jobs.repeat_rate(spark, d)).repeat_customer_pct is None
    assert one(jobs.top_decile_share(spark, d)).top_10_pct_revenue_share is None


def test_cohort_retention_by_hand(spark):
    # Made-up buyers: u1 buys in Dec 2021, twice in Jan 2022 and in Mar 2022;
    # u2 buys in Jan 2022 only; u3's only order is canceled; o6 has a bad date.
    def placed(order_id, customer_id, when, status="delivered"):
        return order(order_id, customer_id=customer_id, order_status=status, order_purchase_timestamp=when)

    d = write_inputs(
        spark,
        market_orders=[
            placed("o1", "c1", "2021-12-05 10:00:00"),
            placed("o2", "c2", "2022-01-03 10:00:00"),
            placed("o3", "c3", "2022-01-20 10:00:00"),
            placed("o4", "c4", "2022-03-01 00:00:00"),
            placed("o5", "c5", "2022-01-15 10:00:00"),
            placed("o6", "c6", "2022-13-01 10:00:00"),
            placed("o7", "c7", "2022-01-15 10:00:00", status="canceled"),
        ],
        market_customers=[
            customer("c1", customer_unique_id="u1"), customer("c2", customer_unique_id="u1"),
            customer("c3", customer_unique_id="u1"), customer("c4", customer_unique_id="u1"),
            customer("c5", customer_unique_id="u2"), customer("c6", customer_unique_id="u2"),
            customer("c7", customer_unique_id="u3"),
        ],
        order_items=[item(f"o{i}") for i in range(1, 8)],
        products=[product()],
        sellers=[seller()],
        payments=[payment(f"o{i}") for i in range(1, 8)],
        reviews=[review(f"o{i}") for i in range(1, 8)],
    )
    got = [tuple(r) for r in jobs.cohort_retention(spark, d).collect()]
    assert got == [
        ("2021-12", 0, 1, 1, 100.0),
        ("2021-12", 1, 1, 1, 100.0),
        ("2021-12", 3, 1, 1, 100.0),
        ("2022-01", 0, 1, 1, 100.0),
    ]


def test_shipping_corridors_by_hand(spark):
    # Made-up orders: o1 (two items, one payment) SP->RJ on time; o2 SP->RJ
    # late; o3 not delivered (no delivery time); o4 from a seller without a state.
    d = write_inputs(
        spark,
        market_orders=[
            order("o1", customer_id="c1"),
            order("o2", customer_id="c1", order_delivered_customer_date="2022-01-25 10:00:00"),
            order("o3", customer_id="c1", order_status="shipped", order_delivered_customer_date=None),
            order("o4", customer_id="c1"),
        ],
        market_customers=[customer("c1", customer_state="RJ")],
        order_items=[
            item("o1", freight_value="2.00"), item("o1", order_item_id=2, freight_value="4.00"),
            item("o2", freight_value="3.00"), item("o3"), item("o4", seller_id="s2"),
        ],
        products=[product()],
        sellers=[seller("s1", seller_state="SP"), seller("s2", seller_state=None)],
        payments=[payment(f"o{i}") for i in range(1, 5)],
        reviews=[review(f"o{i}") for i in range(1, 5)],
    )
    got = [tuple(r) for r in jobs.shipping_corridors(spark, d).collect()]
    assert len(got) == 1
    seller_state, customer_state, orders, rows, avg_freight, avg_days, late_pct = got[0]
    assert (seller_state, customer_state, orders, rows) == ("sp", "rj", 2, 3)
    assert avg_freight == pytest.approx(3.0)
    assert avg_days == pytest.approx((5 + 5 + 15) / 3)
    assert late_pct == pytest.approx(100 / 3)
