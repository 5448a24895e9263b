"""Streams that keep figures current: any order of arrival and restarts give the same result."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.reference_sql import load, with_typed_times
from marketlens.streaming import live
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


def land(spark, folder, name, target, parts=3):
    """A table as files in a made-up order of arrival: rows are dealt at random, and some come twice."""
    rows = spark.read.parquet(f"{folder}/{name}.parquet").withColumn("part", F.floor(F.rand(5) * parts))
    again = rows.where(F.rand(6) < 0.1).withColumn("part", F.lit(parts - 1))
    rows = rows.union(again)
    for part in range(parts):
        rows.where(rows.part == part).drop("part").coalesce(1).write.mode("append").parquet(f"{target}/waiting/{name}/{part}")


def arrive(target, name, part):
    """The files of one part land where the stream looks."""
    (target / name).mkdir(exist_ok=True)
    for file in (target / "waiting" / name / str(part)).glob("*.parquet"):
        (target / name / f"{part}.parquet").hardlink_to(file)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def views(folder, *names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_kpis_from_shuffled_rows_and_restarts(spark, folder, tmp_path):
    names = ("market_orders", "payments", "reviews")
    for name in names:
        land(spark, folder, name, tmp_path)
    run = lambda: live.stream_kpis(spark, {n: str(tmp_path / n) for n in names}, str(tmp_path / "kpis"), str(tmp_path / "progress"), files_per_batch=1)
    for step in range(3):  # payments come long before their orders, and reviews last
        arrive(tmp_path, "market_orders", 2 - step)
        arrive(tmp_path, "payments", step)
        (tmp_path / "reviews").mkdir(exist_ok=True)
        if step:
            arrive(tmp_path, "reviews", step)
        if step == 2:
            arrive(tmp_path, "reviews", 0)
        got = run()
    want = rows_of_duck(views(folder, *names), with_typed_times("stream_live_kpis"), got.columns)
    assert_same_rows(rows_of_spark(got), want, "kpis")
    assert_same_rows(rows_of_spark(run()), want, "kpis after a restart without new files")


def test_no_task_sums_all_partitions_of_a_batch(spark):
    parts = spark.range(100).selectExpr("date_from_unix_date(int(id % 7)) as purchase_date", "1L as orders", "cast(id as decimal(22,2)) as revenue", "id as points", "1L as scores")
    sums = live.daily_sums(parts)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and plan.index("Exchange SinglePartition") < plan.index("HashAggregate")
    assert sorted(tuple(r)[1:] for r in sums.collect())[0] == (14, 665, 665, 14) and sums.rdd.getNumPartitions() == 1


def test_kpis_of_an_input_folder(spark):
    folder = data_dir("sf0.01")
    got = jobs.stream_live_kpis(spark, folder)
    assert dict(got.dtypes) == {"purchase_date": "date", "orders": "bigint", "revenue": "decimal(22,2)", "avg_review_score": "double"}
    assert_same_rows(rows_of_spark(got), rows_of_duck(views(folder, "market_orders", "payments", "reviews"), with_typed_times("stream_live_kpis"), got.columns))


def test_visits_from_shuffled_rows_and_restarts(spark, folder, tmp_path):
    land(spark, folder, "events", tmp_path)
    for step in (2, 0, 1):
        arrive(tmp_path, "events", step)
        got = live.stream_visits(spark, str(tmp_path / "events"), str(tmp_path / "visits"), str(tmp_path / "progress"), files_per_batch=1)
    want = rows_of_duck(views(folder, "events"), load("stream_user_visits"), got.columns)
    assert len(want) > 50
    assert_same_rows(rows_of_spark(got), want, "visits")
    assert_same_rows(rows_of_spark(jobs.stream_user_visits(spark, folder)), want, "visits of an input folder")


def test_a_late_event_joins_two_visits(spark, tmp_path):
    event = lambda i, minute, kind="view": (i, minute, 7, kind)

    def write(rows):
        df = spark.createDataFrame(rows, "event_id long, minute int, user_id long, event_type string")
        df = df.withColumn("ts", F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, minute)")).drop("minute")
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
        visits = live.stream_visits(spark, str(tmp_path / "events"), str(tmp_path / "visits"), str(tmp_path / "progress"))
        return sorted((r.visit_start.minute + 60 * r.visit_start.hour, r.visit_end.minute + 60 * r.visit_end.hour, r.events, r.purchases) for r in visits.collect())

    assert write([event(1, 0), event(2, 30, "purchase"), event(3, 61), event(3, 61)]) == [(0, 30, 2, 1), (61, 61, 1, 0)]
    assert write([event(4, 45), event(1, 300)]) == [(0, 61, 4, 1), (300, 300, 1, 0)]
