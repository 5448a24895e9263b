"""Materialising the typed inputs, the merge and the master once per run.

Every analysis reads the master, and the master's imputation step reads the
merge twice (statistics, then filling), so both are written once as Parquet
under the run's folder (see :mod:`marketlens.session`) and read back.  Reading
a written table cuts the lineage: a lost executor re-reads files instead of
re-running eight joins.  Within one application the tables are reused by
every job given the same input folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.master import finish, imputation_values, merge_inputs
from marketlens.schemas import INPUT_NAMES
from marketlens.session import new_path
from marketlens.sources.inputs import read_inputs

_TABLES: dict[tuple, DataFrame] = {}
_VALUES: dict[tuple, dict] = {}


def _key(spark: SparkSession, input_dir: str, what: str, fmt: str = "parquet") -> tuple:
    return (spark.sparkContext.applicationId, input_dir.rstrip("/"), fmt, what)


def _slug(input_dir: str) -> str:
    return hashlib.sha1(input_dir.encode()).hexdigest()[:10]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a fresh ``path`` and return the stored copy.

    Identifiers fill most of the tables, and of the codecs only those with
    entropy coding, such as zstd, make them smaller.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def typed_inputs(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The nine inputs with declared types and parsed timestamps, stored once."""
    out = {}
    for name in INPUT_NAMES:
        key = _key(spark, input_dir, f"input:{name}", fmt)
        if key not in _TABLES:
            df = read_inputs(spark, input_dir, fmt)[name]
            _TABLES[key] = write_table(df, new_path(spark, f"{name}-{_slug(input_dir)}"))
        out[name] = _TABLES[key]
    return out


def raw_merge(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> DataFrame:
    """The 44-column merge before cleaning, stored once."""
    key = _key(spark, input_dir, "merge", fmt)
    if key not in _TABLES:
        merged = merge_inputs(read_inputs(spark, input_dir, fmt))
        _TABLES[key] = write_table(merged, new_path(spark, f"merge-{_slug(input_dir)}"))
    return _TABLES[key]


def imputation(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> dict:
    key = _key(spark, input_dir, "values", fmt)
    if key not in _VALUES:
        _VALUES[key] = imputation_values(raw_merge(spark, input_dir, fmt))
    return _VALUES[key]


def master(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> DataFrame:
    """The cleaned 50-column master, built and stored once per run and input folder."""
    key = _key(spark, input_dir, "master", fmt)
    if key not in _TABLES:
        raw = raw_merge(spark, input_dir, fmt)
        built = finish(raw, imputation(spark, input_dir, fmt))
        _TABLES[key] = write_table(built, new_path(spark, f"master-{_slug(input_dir)}"))
    return _TABLES[key]


def forget(spark: SparkSession, input_dir: str) -> None:
    """Drop this run's cached handles for ``input_dir`` (the files stay)."""
    prefix = (spark.sparkContext.applicationId, input_dir.rstrip("/"))
    for cache in (_TABLES, _VALUES):
        for k in [k for k in cache if k[:2] == prefix]:
            del cache[k]


def master_by_month(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> DataFrame:
    """The master stored partitioned by purchase month (``purchase_month``, yyyy-MM).

    Readers that bound the purchase date then scan only the matching month
    folders; orders without a valid purchase time sit in the NULL partition.
    Rows are rebalanced by month before the write: adaptive execution splits
    a busy month over as many tasks as its size needs and puts small months
    together, so the number of tasks and files follows the data.
    """
    key = _key(spark, input_dir, "master-by-month", fmt)
    if key not in _TABLES:
        from pyspark.sql import functions as F

        from marketlens.functions.timestamps import year_month

        m = master(spark, input_dir, fmt).withColumn("purchase_month", year_month("order_purchase_timestamp"))
        path = new_path(spark, f"master-by-month-{_slug(input_dir)}")
        m.hint("rebalance", "purchase_month").write.mode("overwrite").partitionBy("purchase_month").parquet(path)
        schema = m.schema
        _TABLES[key] = spark.read.schema(schema).parquet(path).select(*[F.col(c) for c in m.columns])
    return _TABLES[key]
