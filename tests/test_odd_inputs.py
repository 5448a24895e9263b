"""Every job on inputs with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import reference_sql
from marketlens.schemas import INPUT_NAMES
from marketlens.sources.inputs import read_raw
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark



def odd_dir() -> str:
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    return os.path.join(root, "odd")


def _jobs():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in {"on_master", "published_copy"}:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "input_dir"]:
            names.append(name)
    return sorted(names)


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    for name in INPUT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir()}/{name}.parquet')")
    return con


def test_master_on_odd_inputs(spark, odd_duck):
    m = jobs.build_master(spark, odd_dir())
    want = rows_of_duck(odd_duck, reference_sql.load("master"), m.columns)
    assert_same_rows(rows_of_spark(m), want, "odd master")


@pytest.mark.parametrize("name", ["total_revenue", "high_spenders_by_state", "profit_segments", "top_decile_share",
                                  "describe_numeric", "value_counts", "kpi_drilldown", "duplicate_count",
                                  "shipping_corridors", "cohort_retention",
                                  "freight_share_by_category", "category_monthly_revenue"])
def test_questions_on_odd_inputs(spark, odd_duck, name):
    got = getattr(jobs, name)(spark, odd_dir())
    want = rows_of_duck(odd_duck, reference_sql.with_master(name), got.columns)
    assert_same_rows(rows_of_spark(got), want, name)


@pytest.fixture(scope="module")
def odd_csv_dir(spark, tmp_path_factory):
    """The same inputs as headered CSV files, for the job that reads those."""
    folder = tmp_path_factory.mktemp("odd-csv")
    for name in INPUT_NAMES:
        rows = read_raw(spark, odd_dir(), name)
        rows = rows.select(*[F.col(c).cast("string") for c in rows.columns])
        rows.write.csv(f"{folder}/{name}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return str(folder)


@pytest.mark.parametrize("name", _jobs())
def test_every_job_runs_on_odd_inputs(spark, odd_csv_dir, name):
    df = getattr(jobs, name)(spark, odd_csv_dir if name == "master_from_csv_files" else odd_dir())
    df.collect()
