"""Round trips, publishing, ingest reports, upserts and type narrowing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import maintenance, store
from marketlens.schemas import INPUTS
from marketlens.sources import csv
from marketlens.sources.catalog import publish_table
from tests.builder import customer, item, order, payment, product, review, seller, write_inputs
from tests.compare import assert_same_rows, rows_of_spark


def test_csv_round_trip_keeps_rows_and_types(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    back = jobs.master_csv_round_trip(spark, small_dir)
    assert back.schema == m.schema
    assert_same_rows(rows_of_spark(back, m.columns), rows_of_spark(m, m.columns), "csv round trip")


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up review texts with separators, quotes, line breaks and emoji.
    texts = ['said "ok",\nthen left', "line one\r\nline two", "\ttabbed, spaced ", "", None, "NA", "nan", "ação 😀"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, review_comment_message string")
    folder = tempfile.mkdtemp(prefix="marketlens-csv-")
    back = csv.round_trip(df, folder + "/out")
    assert sorted(back.collect()) == sorted(df.collect())
    again = csv.round_trip(df, folder + "/out")
    assert again.count() == len(texts)


def test_publish_replaces_table(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    first = jobs.publish_master_table(spark, small_dir).collect()
    second = jobs.publish_master_table(spark, small_dir).collect()
    assert first == second
    assert second[0]["row_count"] == m.count()
    published = spark.table("marketlens.master")
    assert published.where(F.col("delivery_days").isNull()).count() == 0


def test_publish_into_new_database(spark):
    df = spark.range(3).withColumnRenamed("id", "k")
    where = tempfile.mkdtemp(prefix="marketlens-db-")
    out = publish_table(df, "scratch_db", "t", where + "/scratch_db.db").collect()
    assert [(r.table_name, r.row_count) for r in out] == [("scratch_db.t", 3)]


def test_ingest_report_law_and_invalid_timestamps(spark, small_dir):
    report = jobs.ingest_raw_inputs(spark, small_dir)
    rows = report.collect()
    assert len(rows) == sum(len(cols) for cols in INPUTS.values())
    for r in rows:
        assert r.null_values + r.invalid_values <= r.total_rows
    bad = {(r.table_name, r.column_name): r.invalid_values for r in rows}
    assert bad[("market_orders", "order_approved_at")] >= 1
    assert bad[("order_items", "price")] == 0


def test_preview_is_first_rows_by_keys(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    got = jobs.master_preview(spark, small_dir).collect()
    keys = ["order_id", "order_item_id", "payment_sequential", "review_id"]
    want = m.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(5).select(*keys).collect()
    assert [tuple(r[k] for k in keys) for r in got] == [tuple(r) for r in want]


def test_upsert_master_replaces_changed_orders(spark):
    from marketlens.sources.inputs import read_raw
    from marketlens.schemas import INPUT_NAMES

    # Made-up orders: o2 changes its payment and gains an item, o3 is new.
    common = dict(
        market_customers=[customer("c1"), customer("c2"), customer("c3")],
        products=[product("p1"), product("p2")],
        sellers=[seller()],
    )
    before = write_inputs(
        spark,
        market_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2")],
        order_items=[item("o1", product_id="p1"), item("o2", product_id="p1")],
        payments=[payment("o1"), payment("o2", payment_value="10.00")],
        reviews=[review("o1"), review("o2")],
        **common,
    )
    after = write_inputs(
        spark,
        market_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2"), order("o3", customer_id="c3")],
        order_items=[
            item("o1", product_id="p1"), item("o2", product_id="p1"), item("o2", order_item_id=2, product_id="p2"),
            item("o3", product_id="p2"),
        ],
        payments=[payment("o1"), payment("o2", payment_value="25.50"), payment("o3")],
        reviews=[review("o1"), review("o2"), review("o3")],
        **common,
    )
    stored = store.raw_merge(spark, before)
    raw = {n: read_raw(spark, after, n) for n in INPUT_NAMES}
    batch_orders = raw["market_orders"].where(F.col("order_id").isin("o2", "o3"))
    once = jobs.upsert_master(spark, stored, raw, batch_orders)
    full = jobs.build_master(spark, after)
    assert_same_rows(rows_of_spark(once, full.columns), rows_of_spark(full, full.columns), "upsert")
    assert once.where(F.col("order_id") == "o2").count() == 2


def test_upsert_is_idempotent(spark, small_dir):
    merged = store.raw_merge(spark, small_dir)
    batch = merged.where(F.col("order_id") < "4")
    once = maintenance.upsert_orders(merged, batch)
    twice = maintenance.upsert_orders(once, batch)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(merged), "upsert twice")


def test_narrowing_report(spark, small_dir):
    report = {r.column_name: r for r in jobs.narrow_master_types(spark, small_dir).collect()}
    assert report["order_item_id"].data_type == "tinyint"
    assert report["review_score"].data_type == "tinyint"
    assert report["price"].data_type == "float"
    assert report["price"].changed_values > 0
    assert report["payment_installments"].changed_values == 0


def test_narrowing_keeps_fractional_columns(spark):
    d = write_inputs(
        spark,
        market_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2")],
        market_customers=[customer("c1"), customer("c2")],
        order_items=[item("o1", product_id="p1"), item("o2", product_id="p2")],
        products=[product("p1", product_photos_qty=1), product("p2", product_photos_qty=2)],
        sellers=[seller()],
        payments=[payment("o1"), payment("o2")],
        reviews=[review("o1"), review("o2")],
    )
    narrowed, report = maintenance.narrow_types(jobs.build_master(spark, d))
    types = {r.column_name: r.data_type for r in report.collect()}
    assert types["product_photos_qty"] == "tinyint"
    assert types["price"] == "decimal(12,2)"
    assert dict(narrowed.dtypes)["product_photos_qty"] == "tinyint"


def test_month_partitioned_master_prunes_and_agrees(spark, small_dir):
    from marketlens.plans import kpis

    m = jobs.build_master(spark, small_dir)
    months = jobs.master_by_purchase_month(spark, small_dir).collect()
    assert sum(r.rows for r in months) == m.count()
    by_month = store.master_by_month(spark, small_dir)
    sliced = kpis.kpi_slice_by_month(by_month, "2022-01-01", "2022-12-31", states=["sp", "rj", "mg"])
    plain = kpis.kpi_slice(m, "2022-01-01", "2022-12-31", states=["sp", "rj", "mg"])
    assert sliced.collect() == plain.collect()
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


def test_review_answer_lag_counts_each_review_once(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    rows = jobs.review_answer_lag(spark, small_dir).collect()
    distinct = m.where(F.col("review_id").isNotNull()).select("order_id", "review_id", "review_score", "review_creation_date", "review_answer_timestamp").distinct().count()
    assert sum(r.reviews for r in rows) == distinct
