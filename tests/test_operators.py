"""Distributed ranks, tiles and quantiles against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.distributions import box_stats, grouped_box_stats
from marketlens.operators.profiling import as_text, duplicate_count
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.ranking import global_row_number, ntile, tile_of_rank


def _values(n, seed, nulls=True):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        v = rng.choice([None, 0, 1, 1, 2, 3, 3, 3, 7.5, rng.randint(-50, 50)]) if nulls else rng.randint(-5, 5)
        out.append((i, f"k{rng.randint(0, 4)}", None if v is None else float(v)))
    return out


def test_global_row_number_matches_row_number(spark):
    rows = _values(500, 1)
    df = spark.createDataFrame(rows, "id int, g string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = global_row_number(df, order, "rank", bands=7)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("id", "rank").collect()) == sorted(want.select("id", "rank").collect())
    assert got.select("_n").distinct().collect()[0][0] == 500


@pytest.mark.parametrize("n,k", [(23, 10), (3, 10), (10, 10), (101, 3), (1, 3)])
def test_tile_sizes_match_ntile(spark, n, k):
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(n)], "id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = ntile(df, order, k, "tile", bands=4).select("id", "tile")
    want = df.withColumn("tile", F.ntile(k).over(Window.orderBy(*order))).select("id", "tile")
    assert sorted(got.collect()) == sorted(want.collect())


def test_twenty_three_rows_in_ten_tiles(spark):
    df = spark.range(23).select(F.col("id").cast("int").alias("id"))
    sizes = ntile(df, [F.col("id")], 10, "tile").groupBy("tile").count().orderBy("tile")
    assert [r["count"] for r in sizes.collect()] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_tile_of_rank_formula(spark):
    df = spark.range(1, 24).select(F.col("id").alias("r"), F.lit(23).alias("n"))
    tiles = [r[0] for r in df.select(tile_of_rank(F.col("r"), F.col("n"), 10)).collect()]
    assert tiles == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 8, 9, 9, 10, 10]


def test_exact_quantiles_match_numpy(spark):
    rows = _values(400, 2)
    df = spark.createDataFrame(rows, "id int, g string, v double")
    fr = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", fr, by=["g"], bands=5).collect()}
    for g in {r[1] for r in rows}:
        vals = np.array([r[2] for r in rows if r[1] == g and r[2] is not None], dtype=float)
        assert got[g]["n"] == len(vals)
        for i, f in enumerate(fr):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, f), abs=1e-9)


def test_exact_quantiles_hot_value_and_single_value(spark):
    # One value holding most rows, plus a group with a single value.
    rows = [("a", 5.0)] * 300 + [("a", float(i)) for i in range(20)] + [("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.5, 0.1], by=["g"]).collect()}
    vals = np.array([v for g, v in rows if g == "a"])
    assert got["a"]["q0"] == pytest.approx(np.quantile(vals, 0.5))
    assert got["a"]["q1"] == pytest.approx(np.quantile(vals, 0.1))
    assert got["b"]["q0"] == 2.0 and got["b"]["n"] == 1


def test_median_of_one_to_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = exact_quantiles(df, "v", [0.5]).collect()[0]
    assert row["q0"] == 2.5 and row["n"] == 4


def test_crosstab_zero_fills(spark):
    from marketlens.operators import profiling

    rows = [("a", 1), ("a", 1), ("b", 2), (None, 1), ("c", None)]
    df = spark.createDataFrame(rows, "r string, c int")
    got = sorted(tuple(x) for x in profiling.crosstab(df, "r", "c", "t").select("row_value", "col_value", "rows").collect())
    assert got == [("a", "1", 2), ("a", "2", 0), ("b", "1", 0), ("b", "2", 1)]


def test_crosstab_keeps_every_column_value(spark):
    from marketlens.operators import profiling

    values = ["r", "c", "a`b", "", *map(str, range(1200))]
    df = spark.createDataFrame([("x", v) for v in values] + [("y", "r")], "r string, c string")
    got = {(x.row_value, x.col_value): x.rows for x in profiling.crosstab(df, "r", "c", "t").collect()}
    assert got == {("x", v): 1 for v in values} | {("y", v): int(v == "r") for v in values}


def _is_broadcast_hint(df):
    return "broadcast" in df._jdf.queryExecution().logical().toString()


def test_broadcast_only_under_row_and_byte_bounds(spark):
    from marketlens.operators.joins import broadcast_if_small, row_width

    df = spark.createDataFrame([(i, f"k{i}") for i in range(10)], "id int, k string")
    assert row_width(df) == 4 + 20
    assert _is_broadcast_hint(broadcast_if_small(df))
    assert _is_broadcast_hint(broadcast_if_small(df, max_rows=10))
    assert not _is_broadcast_hint(broadcast_if_small(df, max_rows=9))
    assert _is_broadcast_hint(broadcast_if_small(df, max_bytes=10 * 24))
    assert not _is_broadcast_hint(broadcast_if_small(df, max_bytes=10 * 24 - 1))


def test_only_rows_with_repeated_hashes_are_compared_in_full(spark):
    # Hashes skip NULLs, so the first two rows share one without being equal.
    rows = [("1", "a", None), ("1", None, "a"), ("1", "a", None), ("2", "b", "c"), (None, None, None), (None, None, None)]
    counts = duplicate_count(spark.createDataFrame(rows, "order_id string, x string, y string"))
    assert "LeftSemi" in counts._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [(6, 3, 2)]


def test_box_figures_read_the_rows_once(spark):
    df = spark.range(100).selectExpr("id % 10 as v", "id % 2 as g")
    for box in (box_stats(df, ["v"]), grouped_box_stats(df, [("by_g", ["g"], "v")], as_text)):
        assert "Range (" not in box._jdf.queryExecution().optimizedPlan().toString()
        assert sum(r.n for r in box.collect()) == 100
