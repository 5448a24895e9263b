"""Profiling operators that accept any DataFrame.

Each operator is one or two grouped aggregations: statistics of many
columns are computed in a single pass (one ``agg`` with an expression per
column) and turned into long form with ``stack``/``inline``, never in one
Spark job per column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from marketlens.operators.joins import broadcast_if_small
from marketlens.session import checkpoint_dir


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both are non-null.

    NULL when fewer than two such rows or when either side is constant;
    clamped to [-1, 1] against rounding.
    """
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # greatest/least skip NULLs, so the clamp must not see a NULL r.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type, non-null count and row count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").cast("bigint").alias("rows"))


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Per column: NULL values and the row count, in one pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("nulls"))
        for i, f in enumerate(fields)
    ]
    out = counts.select(F.inline(F.array(*entries)), F.col("_rows").cast("bigint").alias("rows"))
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "column_name", "nulls", "rows")
    return out


def null_patterns(df: DataFrame) -> DataFrame:
    """Rows per set of columns that are NULL together.

    The pattern lists the NULL columns' names sorted by code point and joined
    with commas (empty text when nothing is NULL).
    """
    names = sorted(df.columns)
    listed = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]))
    return (
        df.select(F.array_join(listed, ",").alias("pattern"), F.size(listed).alias("null_columns"))
        .groupBy("pattern", "null_columns")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("pattern", F.col("null_columns").cast("int"), "rows")
        .orderBy(F.col("rows").desc(), "pattern")
    )


def describe_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value and its count.

    Values are counted per (column, value) with map-side combining; the most
    frequent value is chosen by an aggregate (ties go to the smallest value),
    so no column's values are ever sorted in one task.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])).alias("e")
    ).select(F.col("e.c").alias("column_name"), F.col("e.v").alias("value"))
    per = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    summary = per.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("n")).otherwise(0)).cast("bigint").alias("count"),
        F.count("value").cast("bigint").alias("unique_values"),
        F.min_by(F.col("value"), F.when(present, F.struct((-F.col("n")).alias("k"), F.col("value").alias("v")))).alias(
            "top"
        ),
        F.max(F.when(present, F.col("n"))).cast("bigint").alias("freq"),
    )
    return summary.orderBy("column_name")


def duplicate_count(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows, rows repeating an already seen ``key``, and rows copying another whole row.

    Equal rows have equal hashes, so only rows whose hash repeats are compared
    in full (NULL equals NULL in grouping). All others move as a hash alone.
    """
    checkpoint_dir(df.sparkSession)
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    suspects = hashed.join(broadcast_if_small(repeated), "_hash", "left_semi").select(*df.columns)
    copies = (
        suspects.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("exact_row_duplicates"))
    )
    keys = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("bigint").alias("order_key_duplicates"),
        )
    )
    return keys.crossJoin(copies)


def as_text(c: Column, dtype) -> Column:
    """A value as text; whole doubles without a fractional part (3, 2.5)."""
    if isinstance(dtype, (DoubleType, FloatType)):
        whole = c == F.floor(c)
        return F.when(whole & (F.abs(c) < 1e15), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and non-null value: rows and a 1-based rank by frequency.

    The rank window is partitioned by column and runs over distinct values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), as_text(F.col(c), types[c]).alias("v")) for c in columns])
        ).alias("e")
    ).select(F.col("e.c").alias("column_name"), F.col("e.v").alias("value"))
    per = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("column_name", "rank")


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value and their percentage of all such rows."""
    per = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    # The total is a scalar subquery, evaluated once and used as a constant,
    # so the per-value rows stay spread over their partitions.
    total = per.agg(F.sum("rows")).scalar()
    return per.select(column, "rows", (F.col("rows") * 100.0 / total).alias("pct")).orderBy(F.col("rows").desc())


def crosstab(df: DataFrame, row: str, col: str, name: str) -> DataFrame:
    """Zero-filled counts for every observed row value and column value, as text in long form.

    The result has one row per combination of the two columns' distinct
    values, so only those are paired; the data rows are counted first.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = (
        df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(as_text(F.col(row), types[row]).alias("row_value"), as_text(F.col(col), types[col]).alias("col_value"))
        .agg(F.count(F.lit(1)).alias("found"))
    )
    every = counts.select("row_value").distinct().crossJoin(counts.select("col_value").distinct())
    return every.join(counts, ["row_value", "col_value"], "left").select(
        F.lit(name).alias("table_name"), "row_value", "col_value", F.coalesce("found", F.lit(0)).cast("bigint").alias("rows")
    )


def pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows per observed (a, b) value pair, NULLs dropped, values as text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(as_text(F.col(a), types[a]).alias("a_value"), as_text(F.col(b), types[b]).alias("b_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(a).alias("a_column"), F.lit(b).alias("b_column"), "a_value", "b_value", "rows")
    )


def correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Row count and Pearson r for each (x, y) pair, all in one aggregation."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        aggs.append(F.count(F.when(xc.isNotNull() & yc.isNotNull(), 1)).alias(f"_n{i}"))
        aggs.append(pearson(xc, yc).alias(f"_r{i}"))
    entries = [
        F.struct(
            F.lit(x).alias("x_column"),
            F.lit(y).alias("y_column"),
            F.col(f"_n{i}").cast("bigint").alias("n"),
            F.col(f"_r{i}").alias("r"),
        )
        for i, (x, y) in enumerate(pairs)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of columns of a batch, six sums over the rows where both have a value."""
    for batch in batches:
        known = np.array([c.is_valid() for c in batch.columns], dtype="float64")
        values = np.array([c.fill_null(0) for c in batch.columns], dtype="float64")
        i, j = np.triu_indices(len(known))
        total, squares = values @ known.T, values**2 @ known.T
        sums = [known @ known.T, total, total.T, squares, squares.T, values @ values.T]
        yield pa.record_batch([pa.array(x) for x in (i, j, *(s[i, j] for s in sums))], ["i", "j", "n", "x", "y", "xx", "yy", "xy"])


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of whole-number columns (diagonal included), pairwise complete.

    Each Arrow batch of rows becomes one row of sums per pair, by a few matrix
    products, so what is grouped grows with the batches and not with the rows.
    The sums are whole numbers and are added exactly. NULL when fewer than two
    rows have both values or either side is constant there.
    """
    columns = columns or integer_columns(df)
    sums = df.select(*columns).mapInArrow(_pair_sums, "i long, j long, n double, x double, y double, xx double, yy double, xy double")
    whole = [F.sum(F.col(c).cast("decimal(28,0)")).cast("decimal(38,0)").alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")]
    spread = lambda a, b, ab: F.expr(f"cast(n * {ab} - {a} * {b} as double)")
    half = sums.groupBy("i", "j").agg(*whole).select("i", "j", spread("x", "x", "xx").alias("vx"), spread("y", "y", "yy").alias("vy"), spread("x", "y", "xy").alias("c"))
    r = F.try_divide("c", F.sqrt(F.col("vx") * F.col("vy")))
    names = F.array(*[F.lit(c) for c in columns])
    # greatest/least skip NULLs, so the clamp must not see a NULL r.
    half = half.select(names[F.col("i")].alias("a"), names[F.col("j")].alias("b"), F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))
    mirrored = half.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    return half.unionByName(mirrored)


def keep_frequent(df: DataFrame, column: str, k: int, rarest: bool = False) -> DataFrame:
    """Rows whose ``column`` value is among the ``k`` most (or least) frequent.

    The frequent values (at most ``k`` rows) are broadcast into a semi join.
    """
    per = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col("_n").asc() if rarest else F.col("_n").desc()
    chosen = per.orderBy(order, F.col(column).asc()).limit(k).select(column)
    return df.join(F.broadcast(chosen), column, "left_semi")


def top_values(df: DataFrame, column: str, k: int | None = None, by: str = "count") -> DataFrame:
    """Frequencies of ``column``'s non-null values: all, or the ``k`` most frequent.

    ``by="count"`` orders by frequency (ties by value), ``by="value"`` by the
    value itself.  With ``k`` the ordered limit keeps ``k`` rows per task
    before merging.
    """
    per = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(column).asc()] if by == "count" else [F.col(column).asc()]
    per = per.orderBy(*order)
    return per.limit(k) if k else per
