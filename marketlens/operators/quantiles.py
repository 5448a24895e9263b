"""Exact quantiles per group, computed without holding a group in one buffer.

Values are first counted per distinct (group, value) pair, which collapses
repeats map-side; a running total over the ordered distinct values then tells
which value sits at any 0-based position.  The quantile at fraction ``f`` is
the value at position ``f * (n - 1)``, interpolated linearly between its two
neighbours (the rule used by pandas and by ``quantile_cont``).

Group keys must be non-null; callers drop or name NULL groups first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import running_total


def value_counts_by(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """(group, value, count) of the non-null values."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: list[float],
    by: list[str] | None = None,
    names: list[str] | None = None,
    bands: int | None = None,
) -> DataFrame:
    """One row per group: ``by``, ``n`` and one double column per fraction.

    ``value`` must be numeric; NULL values are ignored.  Groups with no
    non-null value are absent from the result.
    """
    by = list(by or [])
    names = names or [f"q{i}" for i in range(len(fractions))]
    counts = value_counts_by(df.select(*by, F.col(value).cast("double").alias("_v")), by, "_v")
    return quantiles_of_counts(counts, by, fractions, names, bands)


def quantiles_of_counts(
    counts: DataFrame, by: list[str], fractions: list[float], names: list[str], bands: int | None = None
) -> DataFrame:
    """As :func:`exact_quantiles`, from values ``_v`` with counts ``_w``."""
    cum = running_total(counts, by, [F.col("_v")], "_w", "_cum", bands)
    start = F.col("_cum") - F.col("_w")  # first 0-based position holding this value
    aggs = [F.max("_total").alias("n")]
    for i, f in enumerate(fractions):
        pos = F.lit(f) * (F.col("_total") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo) & (lo < F.col("_cum")), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((start <= hi) & (hi < F.col("_cum")), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{i}"))
    summary = cum.groupBy(*by).agg(*aggs)
    out = [*by, F.col("n").cast("bigint").alias("n")]
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        out.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return summary.select(*out)
