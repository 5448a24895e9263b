"""Plan shapes: filters and column pruning reach the scan, no Python in the plans."""

from __future__ import annotations

import re

import pytest

from marketlens import jobs
from marketlens.plans.master import merge_inputs
from marketlens.sources.inputs import read_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivered_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.spend_by_score(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "EqualTo(order_status,delivered)" in line
        schema = line.split("ReadSchema: struct<")[1]
        assert set(re.findall(r"(\w+):", schema)) == {"order_status", "review_score", "payment_value"}


def test_catalogue_sides_of_the_merge_are_broadcast(spark, small_dir):
    logical = merge_inputs(read_inputs(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("strategy=broadcast") >= 4


@pytest.mark.parametrize(
    "name",
    [
        "total_revenue", "monthly_growth", "top_decile_share", "purchase_gap", "high_spenders_by_state",
        "profit_segments", "repeat_vs_new_rating", "kpi_drilldown", "describe_numeric", "density_curves",
        "correlation_matrix", "grouped_box_stats", "cohort_retention", "shipping_corridors", "value_counts",
    ],
)
def test_no_python_evaluation_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_order_joins_share_one_partitioning(spark, small_dir):
    # With automatic broadcasts off (as for large inputs), the order side is
    # hash-partitioned on order_id once for the three order joins, and each
    # of items, payments and reviews once.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = _plan(merge_inputs(read_inputs(spark, small_dir)))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, ", plan)) == 4
    assert plan.count("SortMergeJoin [order_id") == 3
    assert plan.count("BroadcastHashJoin") == 4


def test_exchanges_of_the_merge_carry_no_town_centroids(spark, small_dir):
    plan = merge_inputs(read_inputs(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    last = [i for i, line in enumerate(joins) if "geolocation_state" in line or "product_category_name" in line]
    assert len(joins) == 8 and last == [0, 1]
