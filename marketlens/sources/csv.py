"""Headered CSV files: export and re-import of a typed table, and files from elsewhere.

:func:`read_files` takes files as other systems write them, each by its own
header. :func:`round_trip` is for tables that this module wrote itself: written text keeps its outer white space, quotes are doubled, and fields with
commas, quotes, tabs or line breaks are quoted, so free-text review comments
come back unchanged and in one row.  NULL is written as ``\\N`` so that it
stays distinct from empty text (text that starts with a backslash gets one
more, which reading takes off again), and no NULL ever becomes ``nan`` or ``NA``.
Reading uses ``multiLine`` (quoted line breaks), which reads each file in one
task; export therefore writes many files for a large table.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.plans.master import tidy_columns

NULL_TOKEN = "\\N"

# Stands for a field with nothing in it while files are read; a code point that no text uses.
_NOTHING = "\uffff"

_COMMON = {"header": "true", "escape": '"', "nullValue": NULL_TOKEN}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder at ``path``, replacing what is there."""
    marked = lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)
    (
        _on_text(df, marked).write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with a declared schema."""
    stored = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return _on_text(stored, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    return df.select(*(change(df[f"`{f.name}`"]).alias(f.name) if isinstance(f.dataType, StringType) else df[f"`{f.name}`"] for f in df.schema))


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` to ``path`` and read it back with ``df``'s own schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The different first lines of the files at ``path``, with the files that begin with each.

    Brings one line for each different header to the driver, and the names of
    the files.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"), "value"
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return {r.header: r.files for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the headered CSV files at ``path``, every column as text.

    Each file's columns are matched by its own header, so files may have them
    in different orders; a column that a file lacks is NULL there. Column
    names are stripped, and of columns with the same name the first counts.
    A field with nothing in it is NULL, a quoted empty one is empty text, and
    texts such as ``NA`` or ``null`` are texts. Quotes in a quoted field are
    doubled, and it may hold line breaks, so each file is read by one task.
    """
    headers = _headers(spark, path)
    parts = []
    for header, files in headers.items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        schema = StructType([StructField(f"column{i}", StringType()) for i in range(len(names))])
        rows = spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"', nullValue=_NOTHING, emptyValue="")
        if len(headers) > 1:
            rows = rows.where(F.col("_metadata.file_path").isin(files))
        parts.append(tidy_columns(rows.toDF(*names)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
