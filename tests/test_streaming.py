"""Streaming jobs: restarts neither lose nor repeat rows, late rows correct old days."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from marketlens.functions import normalize_label, parse_timestamp
from marketlens.streaming import feeds


def _landing(spark, small_dir, name, parts):
    """Split an input into ``parts`` files landing one after another (made-up arrival order)."""
    df = spark.read.parquet(f"{small_dir}/{name}.parquet")
    folder = tempfile.mkdtemp(prefix="marketlens-landing-")
    with_part = df.withColumn("_p", F.abs(F.hash("order_id")) % parts)
    for p in range(parts):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/batch={p}")
    return folder, df


def test_orders_table_survives_restart(spark, small_dir):
    folder, df = _landing(spark, small_dir, "market_orders", 3)
    work = tempfile.mkdtemp(prefix="marketlens-stream-")
    source = f"{folder}/batch=*"
    first = feeds.orders_to_table(spark, f"{folder}/batch=0", work + "/table", work + "/ckpt-0")
    assert first.count() > 0
    table, ckpt = work + "/orders", work + "/ckpt"
    feeds.orders_to_table(spark, source, table, ckpt, files_per_batch=1)
    again = feeds.orders_to_table(spark, source, table, ckpt, files_per_batch=1)
    assert again.count() == df.count()
    assert again.select("order_id").distinct().count() == df.count()
    row = again.where(F.col("order_status") != F.lower(F.col("order_status"))).count()
    assert row == 0


def test_daily_status_counts_late_rows_once(spark, small_dir):
    folder, df = _landing(spark, small_dir, "market_orders", 2)
    work = tempfile.mkdtemp(prefix="marketlens-stream-")
    feeds.daily_order_status(spark, f"{folder}/batch=0", work + "/out", work + "/ckpt")
    # The second file arrives later; the restarted job corrects the earlier days.
    for i, path in enumerate(glob.glob(f"{folder}/batch=1/*.parquet")):
        shutil.copy(path, f"{folder}/batch=0/late-{i}.parquet")
    got = feeds.daily_order_status(spark, f"{folder}/batch=0", work + "/out", work + "/ckpt")
    want = df.groupBy(
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"),
        normalize_label("order_status").alias("order_status"),
    ).agg(F.count(F.lit(1)).alias("orders"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.agg(F.sum("orders")).collect()[0][0] == df.count()


def test_daily_review_scores_match_batch(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/reviews.parquet")
    work = tempfile.mkdtemp(prefix="marketlens-stream-")
    got = feeds.daily_review_scores(spark, f"{small_dir}/reviews.parque[t]", work + "/out", work + "/ckpt")
    assert got.agg(F.sum("reviews")).collect()[0][0] == df.count()
    want = df.groupBy(F.to_date(parse_timestamp("review_creation_date")).alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score_sum")
    )
    assert sorted((r.review_date, r.reviews, r.score_sum) for r in got.collect()) == sorted(
        (r.review_date, r.reviews, r.score_sum) for r in want.collect()
    )
