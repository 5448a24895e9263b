"""Reading the nine raw inputs with declared schemas.

Each input is read by column name (extra columns are ignored, column order in
the file does not matter) and cast to its declared type with ``try_cast``, so
a value the type cannot hold becomes NULL instead of failing the job.  Text
timestamps are parsed strictly (see :mod:`marketlens.functions.timestamps`).

Inputs may be Parquet (one file or folder per input, named ``<input>.parquet``)
or headered CSV (``<input>.csv``, see :func:`marketlens.sources.csv.read_files`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

from marketlens.functions.timestamps import parse_timestamp
from marketlens.schemas import INPUT_NAMES, INPUTS, TIMESTAMP_COLUMNS
from marketlens.sources import csv


def input_path(input_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{input_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, input_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input as stored, without casting."""
    path = input_path(input_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return csv.read_files(spark, path)
    raise ValueError(f"unsupported input format: {fmt}")


def _cast(raw: DataFrame, name: str, dtype: DataType) -> Column:
    """Column ``name`` as ``dtype``; NULL where the type cannot hold the value.

    Text such as ``40.0`` is a whole number too: exports write it where a
    column of whole numbers has gaps.
    """
    c = F.col(name)
    if isinstance(dtype, IntegerType) and isinstance(raw.schema[name].dataType, StringType):
        number = c.try_cast("decimal(38,9)")
        c = F.when(number == F.floor(number), number)
    return c.try_cast(dtype)


def type_input(raw: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and cast them; timestamps are parsed."""
    ts = set(TIMESTAMP_COLUMNS.get(name, []))
    cols = []
    for col_name, dtype in INPUTS[name]:
        c = parse_timestamp(col_name) if col_name in ts else _cast(raw, col_name, dtype)
        cols.append(c.alias(col_name))
    return raw.select(*cols)


def read_inputs(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All nine inputs, typed, as lazy DataFrames."""
    return {n: type_input(read_raw(spark, input_dir, n, fmt), n) for n in INPUT_NAMES}


def ingest_report(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per input column: rows, values missing as read, values the type cannot hold.

    One aggregate pass per input.  A non-null value is invalid when the
    declared type cannot hold it; a text timestamp is valid only in strict
    ``yyyy-MM-dd HH:mm:ss`` form naming a real time.  Columns stored already
    in their declared type have no invalid values.
    """
    parts = []
    for name in INPUT_NAMES:
        raw = read_raw(spark, input_dir, name, fmt)
        stored = {f.name: f.dataType for f in raw.schema.fields}
        ts = set(TIMESTAMP_COLUMNS.get(name, []))
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, (col_name, dtype) in enumerate(INPUTS[name]):
            c = F.col(col_name)
            missing = c.isNull()
            aggs.append(F.count_if(missing).alias(f"n{i}"))
            if col_name in ts:
                bad = ~missing & parse_timestamp(c).isNull()
            elif isinstance(stored[col_name], StringType) and not isinstance(dtype, StringType):
                bad = ~missing & _cast(raw, col_name, dtype).isNull()
            else:
                bad = F.lit(False)
            aggs.append(F.count_if(bad).alias(f"b{i}"))
        counts = raw.agg(*aggs)
        stack = ", ".join(
            f"'{col_name}', n{i}, b{i}" for i, (col_name, _) in enumerate(INPUTS[name])
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("__rows").alias("total_rows"),
                F.expr(f"stack({len(INPUTS[name])}, {stack}) as (column_name, null_values, invalid_values)"),
            ).select(
                "table_name",
                "column_name",
                F.col("total_rows").cast("bigint"),
                F.col("null_values").cast("bigint"),
                F.col("invalid_values").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def feed_path(input_dir: str, name: str) -> str:
    """A glob naming input ``name``'s file or folder, usable as a stream source.

    A streaming file source needs a folder or a pattern; the bracketed last
    letter turns the input's own path into a pattern that matches only it.
    """
    path = input_path(input_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
