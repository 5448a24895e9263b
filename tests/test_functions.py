"""Column functions: strict timestamp parsing, stripping, day arithmetic, exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import calendar_days, exact_ratio, floor_days, normalize_label, parse_timestamp


def test_parse_timestamp_rejects_junk(spark):
    texts = [
        "2022-03-01 10:15:00",
        "",
        "NaT",
        "0000-00-00 00:00:00",
        "2022-02-30 10:15:00",
        "31/12/2022 23:59",
        "not available",
        " 2022-03-01 10:15:00",
        "2022-03-01",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2022, 3, 1, 10, 15)
    assert got[1:] == [None] * (len(texts) - 1)


def test_normalize_label_strips_unicode_space(spark):
    values = ["\t Delivered ", " delivered", "DELIVERED", "delivered\t", " São Paulo ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_label("v")).collect()]
    assert got == ["delivered", "delivered", "delivered", "delivered", "são paulo", None]


def test_day_differences_differ_on_purpose(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2022, 1, 1, 23, 0), dt.datetime(2022, 1, 2, 1, 0)),
            (dt.datetime(2022, 1, 1, 12, 0), dt.datetime(2022, 1, 1, 11, 0)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(floor_days("a", "b").alias("f"), calendar_days("a", "b").alias("c")).collect()
    assert [(r.f, r.c) for r in rows] == [(0, 1), (-1, 0)]


@pytest.mark.parametrize(
    "num,den,factor,ns,expected",
    [
        (1, 3, 100, 0, 33.33),
        (2, 3, 100, 0, 66.67),
        (Decimal("2.01"), 2, 1, 2, 1.01),
        (Decimal("1.005"), 1, 1, 3, 1.01),
        (Decimal("-1.005"), 1, 1, 3, -1.01),
        (7, 0, 1, 0, None),
        (None, 3, 1, 0, None),
    ],
)
def test_exact_ratio_rounds_half_away_from_zero(spark, num, den, factor, ns, expected):
    value = Decimal(num) if isinstance(num, int) else num
    df = spark.createDataFrame([(value, den)], f"n decimal(20,{ns}), d bigint")
    assert df.select(exact_ratio("n", "d", factor=factor, num_scale=ns)).collect()[0][0] == expected


def test_cleaning_steps(spark):
    from marketlens.plans.master import coerce_numeric, coerce_timestamps, recode_categories, tidy_columns

    # Made-up dirty values.
    df = spark.createDataFrame(
        [(" fashon_bags ", "12.50", "2022-01-01 10:00:00"), ("sports-leisure", "abc", "2022-02-30 10:15:00")],
        "product_category_name_english string, price string, ts string",
    )
    out = coerce_timestamps(coerce_numeric(recode_categories(df, {"fashon_bags": "fashion_bags", "sports-leisure": "sports_leisure"}), {"price": "decimal(12,2)"}), ["ts"])
    rows = out.collect()
    assert [r[0] for r in rows] == ["fashion_bags", "sports_leisure"]
    assert [r[1] for r in rows] == [Decimal("12.50"), None]
    assert rows[0][2] == dt.datetime(2022, 1, 1, 10, 0) and rows[1][2] is None
    messy = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF(" a", "b ", "a")
    assert tidy_columns(messy).columns == ["a", "b"]
    assert tidy_columns(messy).collect()[0] == (1, 2)


def test_top_values(spark):
    from marketlens.operators.profiling import top_values

    df = spark.createDataFrame([(v,) for v in ["x", "y", "y", "z", "z", None]], "v string")
    assert [tuple(r) for r in top_values(df, "v", 2).collect()] == [("y", 2), ("z", 2)]
    assert [r[0] for r in top_values(df, "v", by="value").collect()] == ["x", "y", "z"]


def test_timestamp_text_with_a_line_break_is_invalid(spark):
    from marketlens.functions.timestamps import parse_timestamp

    rows = [("2022-03-01 10:15:00" + end,) for end in ("", "\n", "\r", "\r\n", "\u0085")]
    got = spark.createDataFrame(rows, "t string").select(parse_timestamp("t").alias("p")).collect()
    assert [r.p is not None for r in got] == [True, False, False, False, False]


def test_sketch_counts_small_groups_exactly(spark):
    from marketlens.plans.approximate import approx_monthly_unique_buyers

    sizes = {f"s{i}": 5 + i % 15 for i in range(600)}
    rows = [(s, f"{s}-{k}") for s, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "customer_state string, customer_unique_id string").selectExpr(
        "*", "'delivered' as order_status", "timestamp_ntz '2022-03-01 00:00:00' as order_purchase_timestamp"
    )
    assert {r.customer_state: r.buyers for r in approx_monthly_unique_buyers(df).collect()} == sizes


def test_csv_keeps_text_that_looks_like_null(spark, tmp_path):
    from marketlens.sources import csv

    rows = [("\\N", 1), ("\\", 2), ("\\\\N", 3), (None, 4), ("", 5), ("NA", 6), ('a"\n,b', 7)]
    df = spark.createDataFrame(rows, "t string, n int")
    assert sorted(map(tuple, csv.round_trip(df, str(tmp_path / "csv")).collect()), key=lambda r: r[1]) == rows
