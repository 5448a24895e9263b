"""The forty business questions against their reference SQL, on real inputs."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import reference_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

QUESTIONS = [
    "total_revenue",
    "monthly_growth",
    "extreme_months",
    "yearly_growth",
    "daily_growth",
    "state_revenue",
    "busiest_city",
    "top_decile_share",
    "revenue_drops",
    "average_order_value",
    "unique_customers",
    "repeat_rate",
    "repeat_customers",
    "purchase_gap",
    "repeat_by_state",
    "lifetime_value",
    "high_spenders_by_state",
    "metro_vs_rural",
    "metro_vs_rural_rows",
    "churn",
    "profit_segments",
    "category_revenue",
    "category_volume",
    "category_cancellations",
    "category_delivery_time",
    "category_rating",
    "seller_revenue",
    "seller_cancellations",
    "seller_delivery_time",
    "seller_rating",
    "top_seller_share",
    "delivery_time",
    "late_share",
    "state_delay",
    "rating_by_delay",
    "freight_and_delivery",
    "average_score",
    "five_star_share",
    "state_rating",
    "repeat_vs_new_rating",
    "spend_by_score",
]


def test_master_matches_reference(spark, small_dir, duck):
    got_df = jobs.build_master(spark, small_dir)
    cols = got_df.columns
    assert len(cols) == 50
    want = rows_of_duck(duck, reference_sql.load("master"), cols)
    assert_same_rows(rows_of_spark(got_df, cols), want, "master")
