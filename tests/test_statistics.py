"""Statistics without a SQL statement of their own, against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.profiling import integer_columns


def _pandas_master(spark, small_dir):
    return jobs.build_master(spark, small_dir).toPandas()


def test_correlation_matrix_brute_force(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    cols = integer_columns(m)
    pdf = m.select(*cols).toPandas().astype("float64")
    got = {(r.a, r.b): r.r for r in jobs.correlation_matrix(spark, small_dir).collect()}
    assert len(got) == len(cols) ** 2
    for a in cols:
        for b in cols:
            pair = pdf[[a, b]].dropna() if a != b else pdf[[a]].dropna().assign(**{"_b": pdf[a].dropna()})
            x = pair.iloc[:, 0].to_numpy()
            y = pair.iloc[:, 1].to_numpy()
            if len(x) < 2 or np.std(x) == 0 or np.std(y) == 0:
                assert got[(a, b)] is None, (a, b)
            else:
                assert got[(a, b)] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9), (a, b)
            assert got[(a, b)] == got[(b, a)] or (got[(a, b)] is None and got[(b, a)] is None)


def test_approximate_buyers_within_five_percent(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    exact = (
        m.where((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"), "customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    )
    got = jobs.approx_monthly_unique_buyers(spark, small_dir)
    joined = got.join(exact, got["purchase_month"].eqNullSafe(exact["purchase_month"]) & got["customer_state"].eqNullSafe(exact["customer_state"]), "full")
    for r in joined.collect():
        assert r.buyers is not None and r.exact is not None
        assert abs(r.buyers - r.exact) <= 0.05 * r.exact


def test_approximate_payment_quantiles_rank_bound(spark, small_dir):
    pdf = _pandas_master(spark, small_dir)
    got = jobs.approx_payment_quantiles(spark, small_dir).collect()
    names = {0.1: "p10", 0.25: "p25", 0.5: "p50", 0.75: "p75", 0.9: "p90"}
    for r in got:
        values = np.sort(pdf.loc[pdf.payment_type == r.payment_type, "payment_value"].dropna().astype(float).to_numpy())
        n = len(values)
        assert r.n == n
        for f, col in names.items():
            v = float(r[col])
            target = math.ceil(f * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9
        assert r.p10 <= r.p25 <= r.p50 <= r.p75 <= r.p90


def test_grouped_box_stats_brute_force(spark, small_dir):
    pdf = _pandas_master(spark, small_dir)
    got = {(r.grouping, r.group_1, r.group_2): r for r in jobs.grouped_box_stats(spark, small_dir).collect()}
    sub = pdf.dropna(subset=["payment_type", "payment_value"])
    for ptype, g in sub.groupby("payment_type"):
        v = g.payment_value.astype(float).to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[("payment_value_by_type", ptype, None)]
        assert r.n == len(v)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.lower_whisker == pytest.approx(v[v >= lo].min())
        assert r.upper_whisker == pytest.approx(v[v <= hi].max())
        assert r.outliers == int(((v < lo) | (v > hi)).sum())


def _brute_density(x, points=200):
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), points)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return grid, want


@pytest.mark.parametrize(
    "measure",
    ["price", "freight_value", "payment_value", "payment_installments", "delivery_days", "product_weight_g",
     "product_length_cm", "product_height_cm", "product_width_cm"],
)
def test_density_curve_brute_force(spark, small_dir, measure):
    pdf = _pandas_master(spark, small_dir)
    grid, want = _brute_density(pdf[measure].dropna().astype(float).to_numpy())
    rows = jobs.density_curves(spark, small_dir).where(F.col("column_name") == measure).orderBy("point").collect()
    assert [r.point for r in rows] == list(range(1, 201))
    assert np.allclose([r.x for r in rows], grid)
    assert np.allclose([r.density for r in rows], want, rtol=1e-9, atol=0)


def test_density_curve_with_far_outlier_and_gaps(spark):
    from marketlens.operators.distributions import density_curves

    # Made-up values: a tight cluster with repeats and one value far away, so
    # the bandwidth is small against the range and most grid points lie
    # beyond every kernel's reach (density 0).
    rng = np.random.default_rng(7)
    values = [float(v) for v in np.round(rng.normal(0.0, 1.0, 10000), 2)] + [1e4, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    x = np.array([v for v in values if v is not None])
    grid, want = _brute_density(x)
    rows = density_curves(df, ["v"]).orderBy("point").collect()
    assert [r.point for r in rows] == list(range(1, 201))
    assert np.allclose([r.x for r in rows], grid)
    assert np.allclose([r.density for r in rows], want, rtol=1e-9, atol=0)
    assert all(r.density >= 0 for r in rows)
    assert sum(r.density == 0 for r in rows) > 150


def test_means_with_intervals_brute_force(spark, small_dir):
    pdf = _pandas_master(spark, small_dir)
    got = {(r.chart, r.group_1, r.group_2): r for r in jobs.means_with_intervals(spark, small_dir).collect()}
    counts = pdf.dropna(subset=["customer_state"]).groupby("customer_state").size().reset_index(name="n")
    top = counts.sort_values(["n", "customer_state"], ascending=[False, True]).head(10).customer_state
    for state in top:
        v = pdf.loc[pdf.customer_state == state, "delivery_days"].dropna().astype(float)
        r = got[("state_delivery", state, None)]
        assert r.n == len(v) and r.mean == pytest.approx(v.mean())
        half = 1.96 * v.std(ddof=1) / math.sqrt(len(v))
        assert r.lower == pytest.approx(v.mean() - half) and r.upper == pytest.approx(v.mean() + half)
    assert len([k for k in got if k[0] == "state_delivery"]) == len(top)


def test_null_patterns_and_counts_brute_force(spark, small_dir):
    from marketlens.plans import store

    raw = store.raw_merge(spark, small_dir).toPandas()
    isnull = raw.isna()
    patterns = isnull.apply(lambda row: ",".join(sorted(c for c in raw.columns if row[c])), axis=1)
    want = patterns.value_counts().to_dict()
    got = {r.pattern: r.rows for r in jobs.null_patterns(spark, small_dir).collect()}
    assert got == want
    counts = {(r.stage, r.column_name): r.nulls for r in jobs.master_null_counts(spark, small_dir).collect()}
    for c in raw.columns:
        assert counts[("raw", c)] == int(isnull[c].sum())
    assert counts[("clean", "product_weight_g")] == 0 and counts[("clean", "payment_type")] == 0


def test_schema_profile(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    rows = jobs.schema_profile(spark, small_dir).collect()
    assert [r.column_name for r in rows] == m.columns
    assert {r.rows for r in rows} == {m.count()}
    types = dict(m.dtypes)
    for r in rows:
        assert r.data_type == types[r.column_name]
        assert r.non_null == m.where(F.col(r.column_name).isNotNull()).count()
    assert pd.Series([r.position for r in rows]).tolist() == list(range(1, 51))
