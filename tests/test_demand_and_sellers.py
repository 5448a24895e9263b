"""Demand forecasts, seller scorecards and review words: against plain SQL, simple forecasts and by hand."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import demand, scorecards
from marketlens.plans.reference_sql import with_typed_times
from marketlens.plans.review_texts import review_words
from tests.builder import item, order, product, write_inputs
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["seller_scorecards", "review_words"])
def test_same_as_sql(spark, small_dir, duck, name):
    got = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, with_typed_times(name), got.columns), name)


def test_weak_months_in_a_row(spark):
    """s sells nothing in February, and is the slower and worse rated one in all months but May."""
    rows = [(m, "s", *((9, 1) if m in (1, 3, 4, 6) else (1, 5))) for m in (1, 3, 4, 5, 6)] + [(m, "t", 3, 4) for m in range(1, 7)]
    rows = [(s, f"2022-0{m}", 0, days, 1, score, 1) for m, s, days, score in rows] + [("u", "2022-01", 1, None, 0, None, None)]
    cards = scorecards.scorecards(spark.createDataFrame(rows, "seller_id string, month string, canceled long, days long, deliveries long, points long, scores long"))
    got = {(r.seller_id, int(r.month[-1])): r for r in cards.collect()}
    assert [got["s", m].weak_months for m in (1, 3, 4, 5, 6)] == [1, 2, 3, 0, 1]
    assert [got["t", m].weak_months for m in range(1, 7)] == [0, 0, 0, 0, 1, 0]
    alone = got["u", 1]
    assert (alone.orders, alone.canceled_pct, alone.avg_delivery_days, alone.avg_review_score, alone.weak_months) == (1, 100.0, None, None, 0)


def test_words(spark):
    """Made-up reviews: letters with marks, repeated rows, words cut by apostrophes and digits."""
    rows = [
        ("1", "a", 1, "Má entrega", "MÁ, má! d'água 2x"),
        ("1", "a", 1, "Má entrega", "MÁ, má! d'água 2x"),
        ("1", "b", 5, None, "má\U0001f600entrega"),
        ("2", "c", None, "ma", ""),
        ("3", "d", 5, None, None),
        ("4", "e", 5, "", "12 ́"),
    ]
    table = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    got = {r.word: tuple(r)[1:] for r in review_words(table).collect()}
    one = (1, 1, 0, 1.0)
    assert got == {"má": (2, 1, 1, 3.0), "entrega": (2, 1, 1, 3.0), "d": one, "água": one, "x": one, "ma": (1, 0, 0, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_simple_ones(spark, scale):
    folder = data_dir(scale)
    rows = jobs.category_demand_forecast(spark, folder).collect()
    monthly = demand.monthly_items(*jobs._typed(spark, folder, "market_orders", "order_items", "products", "category_translation"))
    sold = {(r.category, f"{r.month:%Y-%m}"): r["items"] for r in monthly.collect()}
    categories = {category for category, month in sold if month < "2023-07"}
    assert sorted((r.category, r.month) for r in rows) == sorted((c, f"2023-{m:02}") for c in categories for m in range(7, 13))
    assert all(r["items"] == sold.get((r.category, r.month), 0) and r.forecast >= 0 for r in rows)
    error = lambda guess: sum(abs(guess(r) - r["items"]) for r in rows)
    ours = error(lambda r: r.forecast)
    assert ours < error(lambda r: sold.get((r.category, "2023-06"), 0))
    assert ours < error(lambda r: sold.get((r.category, r.month.replace("2023", "2022")), 0))


def test_monthly_items_count_once(spark, small_dir):
    con = duckdb.connect()
    for name in ("market_orders", "order_items"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    valid = "try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    want = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items JOIN market_orders USING (order_id) WHERE {valid})").fetchall()[0][0]
    monthly = demand.monthly_items(*jobs._typed(spark, small_dir, "market_orders", "order_items", "products", "category_translation"))
    assert monthly.agg(F.sum("items")).collect()[0][0] == want


def test_later_purchases_change_no_forecast(spark):
    day = lambda m: {"order_purchase_timestamp": f"2023-{m:02}-05 10:00:00"}
    early = [order(f"o{m}-{i}", **day(m)) for m in range(1, 7) for i in range(m)]
    late = [order(f"late{i}", **day(8)) for i in range(20)]
    found = []
    for orders in (early, early + late, early + early):
        folder = write_inputs(spark, market_orders=orders, order_items=[item(o["order_id"]) for o in orders], products=[product()])
        found.append({r.month: (r.category, r.forecast, r["items"]) for r in jobs.category_demand_forecast(spark, folder).collect()})
    assert found[0] == found[2] and len(found[0]) == 6
    assert {m: r[:2] for m, r in found[0].items()} == {m: r[:2] for m, r in found[1].items()}
    assert found[1]["2023-08"][2] == 20 and found[0]["2023-08"][2] == 0


def test_outlook_without_history():
    assert demand.outlook({}, date(2023, 7, 1), 3) == [0.0] * 3
    assert demand.outlook({date(2023, 6, 1): 5}, date(2023, 7, 1), 2) == pytest.approx([5.0, 5.0])
