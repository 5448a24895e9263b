"""Distribution tables: summaries, box plots, histograms, densities, 2-D bins.

Measures are stacked into long form ``(column_name, value)`` so that one
grouped aggregation serves every measure.  Per-measure statistics (a few rows
per measure, a bounded size) are broadcast back onto the values when a second
pass needs them (fences, bin edges, grid points).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.quantiles import exact_quantiles, quantiles_of_counts, value_counts_by
from marketlens.session import checkpoint_dir


def _stacked(df: DataFrame, measures: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in measures]
    return df.select(F.explode(F.array(*entries)).alias("_m")).select("_m.column_name", "_m.value")


def describe_numeric(df: DataFrame, measures: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per measure.

    Quartiles are exact, at position ``f * (count - 1)`` with linear
    interpolation.  A measure with no values has a row of NULLs (count 0).
    """
    stacked = _stacked(df, measures)
    moments = stacked.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(stacked, "value", [0.25, 0.5, 0.75], by=["column_name"], names=["p25", "p50", "p75"])
    return (
        moments.join(F.broadcast(quarts.drop("n")), "column_name", "left")
        .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
        .orderBy("column_name")
    )


def _stored_counts(values: DataFrame, by: list[str]) -> DataFrame:
    """Counts ``_w`` of the distinct values ``_v`` per group ``by``, taken in one pass over the rows."""
    checkpoint_dir(values.sparkSession)
    return value_counts_by(values.select(*by, F.col("value").cast("double").alias("_v")), by, "_v").checkpoint()


def _box(counts: DataFrame, by: list[str]) -> DataFrame:
    """Quartiles, whisker ends and outlier count per group ``by``.

    Everything is read off the counts of distinct values, so that repeated
    values are shuffled once however large their group is.
    """
    q = quantiles_of_counts(counts, by, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lo": F.col("q1") - 1.5 * F.col("iqr"), "_hi": F.col("q3") + 1.5 * F.col("iqr")}
    )
    v = F.col("_v")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    tails = (
        counts.join(broadcast_if_small(q.select(*by, "_lo", "_hi")), by)
        .groupBy(*by)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
            F.sum(F.when(inside, 0).otherwise(F.col("_w"))).cast("bigint").alias("outliers"),
        )
    )
    return q.join(tails, by).drop("_lo", "_hi")


def box_stats(df: DataFrame, measures: list[str]) -> DataFrame:
    """Box-plot figures per measure: n, quartiles, IQR, whisker ends, outliers."""
    return _box(_stored_counts(_stacked(df, measures), ["column_name"]), ["column_name"]).select(
        "column_name", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    ).orderBy("column_name")


def grouped_box_stats(df: DataFrame, groupings: list[tuple[str, list[str], str]], as_text) -> DataFrame:
    """Box-plot figures of a measure within groups, for several groupings at once.

    ``groupings`` holds (name, group keys (one or two), measure).  Rows with a
    NULL key or measure are dropped; keys are reported as text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for name, keys, measure in groupings:
        g1 = as_text(F.col(keys[0]), types[keys[0]])
        g2 = as_text(F.col(keys[1]), types[keys[1]]) if len(keys) > 1 else F.lit(None).cast("string")
        ok = F.col(measure).isNotNull()
        for k in keys:
            ok = ok & F.col(k).isNotNull()
        entries.append(
            F.when(
                ok,
                F.struct(
                    F.lit(name).alias("grouping"),
                    g1.alias("group_1"),
                    g2.alias("group_2"),
                    F.col(measure).cast("double").alias("value"),
                ),
            )
        )
    stacked = df.select(F.explode(F.array_compact(F.array(*entries))).alias("_m")).select("_m.*")
    counts = _stored_counts(stacked, ["grouping", "group_1", "group_2"]).withColumn(
        "_gid", F.concat_ws("\u0001", "grouping", "group_1", F.coalesce("group_2", F.lit("\u0002")))
    )
    labels = counts.select("_gid", "grouping", "group_1", "group_2").distinct()
    box = _box(counts.select("_gid", "_v", "_w"), ["_gid"])
    return (
        box.join(labels, "_gid")
        .select(
            "grouping", "group_1", "group_2", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
        )
        .orderBy("grouping", "group_1", "group_2")
    )


def histograms(df: DataFrame, measures: list[str], bins: int = 40) -> DataFrame:
    """Equal-width bin counts per measure, empty bins included.

    Bin ``b`` of ``bins`` spans ``[lo + (b-1)w, lo + bw)``, the maximum lands in
    the last bin, and a constant measure puts every value in bin 1.
    """
    stacked = _stacked(df, measures).where(F.col("value").isNotNull())
    edges = stacked.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    edges = edges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    v = F.col("value")
    raw_bin = F.floor((v - F.col("_lo")) / F.col("_w")) + 1
    binned = stacked.join(F.broadcast(edges), "column_name").select(
        "column_name", F.when(F.col("_w") == 0, 1).otherwise(F.least(F.lit(bins), raw_bin)).cast("int").alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = edges.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
        .orderBy("column_name", "bin")
    )


# Beyond this many bandwidths a Gaussian kernel term exp(-z^2 / 2) underflows
# to exactly 0.0 in double precision (it does so from z of about 38.6).
KERNEL_REACH = 40.0


def density_curves(df: DataFrame, measures: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density of each measure on an evenly spaced grid.

    Bandwidth ``h = s * n^(-1/5)`` (``s`` the sample deviation).  Values are
    counted per distinct value first.  Each distinct value is then paired
    only with the grid points within ``KERNEL_REACH`` bandwidths of it: every
    term left out is exactly zero in double precision, so the sums are those
    of the full kernel, while the pairs grow with the data times the few
    points a bandwidth spans rather than times the whole grid.  Kernel sums
    are a grouped aggregation per (measure, point); points reached by no
    value have density 0.
    """
    stacked = _stacked(df, measures).where(F.col("value").isNotNull())
    stats = (
        stacked.groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("value").alias("_s"),
            F.min("value").alias("_lo"),
            F.max("value").alias("_hi"),
        )
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_step", (F.col("_hi") - F.col("_lo")) / (points - 1))
    )
    stats = F.broadcast(stats)  # one row per measure

    def x_of(point: Column) -> Column:
        return F.col("_lo") + (point - 1) * (F.col("_hi") - F.col("_lo")) / (points - 1)

    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.lit(1), F.ceil((F.col("value") - reach - F.col("_lo")) / F.col("_step")) + 1)
    last = F.least(F.lit(points), F.floor((F.col("value") + reach - F.col("_lo")) / F.col("_step")) + 1)
    near = counts.join(stats, "column_name").select(
        "column_name", "value", "_c", "_h", "_lo", "_hi",
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"),
    )
    z = (x_of(F.col("point")) - F.col("value")) / F.col("_h")
    sums = near.groupBy("column_name", "point").agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
    grid = stats.select(
        "column_name", "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    )
    norm = 1.0 / math.sqrt(2 * math.pi)
    return (
        grid.join(sums, ["column_name", "point"], "left")
        .select(
            "column_name",
            F.col("point").cast("int"),
            x_of(F.col("point")).alias("x"),
            (F.coalesce(F.col("_k"), F.lit(0.0)) * norm / (F.col("_n") * F.col("_h"))).alias("density"),
        )
        .orderBy("column_name", "point")
    )


def scatter_grid(df: DataFrame, pairs: list[tuple[str, str]], bins: int = 50) -> DataFrame:
    """Two-dimensional equal-width bin counts for each (x, y) pair, non-empty cells only."""
    entries = [
        F.when(
            F.col(x).isNotNull() & F.col(y).isNotNull(),
            F.struct(
                F.lit(x).alias("x_column"),
                F.lit(y).alias("y_column"),
                F.col(x).cast("double").alias("xv"),
                F.col(y).cast("double").alias("yv"),
            ),
        )
        for x, y in pairs
    ]
    stacked = df.select(F.explode(F.array_compact(F.array(*entries))).alias("_p")).select("_p.*")
    edges = stacked.groupBy("x_column", "y_column").agg(
        F.min("xv").alias("_xlo"), F.max("xv").alias("_xhi"), F.min("yv").alias("_ylo"), F.max("yv").alias("_yhi")
    )

    def bin_of(v: str, lo: str, hi: str) -> Column:
        span = F.col(hi) - F.col(lo)
        raw = F.floor((F.col(v) - F.col(lo)) / span * bins) + 1
        return F.when(span == 0, 1).otherwise(F.least(F.lit(bins), raw)).cast("int")

    return (
        stacked.join(F.broadcast(edges), ["x_column", "y_column"])
        .groupBy("x_column", "y_column", bin_of("xv", "_xlo", "_xhi").alias("x_bin"), bin_of("yv", "_ylo", "_yhi").alias("y_bin"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("x_column", "y_column", "x_bin", "y_bin")
    )


def mean_with_interval(df: DataFrame, keys: list[str], measure: str, as_text, chart: str) -> DataFrame:
    """Group mean with a 95% normal interval: mean -/+ 1.96 * s / sqrt(n)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    ok = F.col(measure).isNotNull()
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    g1 = as_text(F.col(keys[0]), types[keys[0]]).alias("group_1")
    g2 = (as_text(F.col(keys[1]), types[keys[1]]) if len(keys) > 1 else F.lit(None).cast("string")).alias("group_2")
    per = (
        df.where(ok)
        .groupBy(g1, g2)
        .agg(
            F.count(measure).alias("n"),
            F.avg(F.col(measure).cast("double")).alias("mean"),
            F.stddev_samp(F.col(measure).cast("double")).alias("_s"),
        )
    )
    half = 1.96 * F.col("_s") / F.sqrt(F.col("n"))
    return per.select(
        F.lit(chart).alias("chart"),
        "group_1",
        "group_2",
        F.col("n").cast("bigint"),
        "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("lower"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("upper"),
    )
