"""Profiles of the merged and cleaned master: the tables behind the exploratory charts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import distributions as dist
from marketlens.operators import profiling as prof
from marketlens.schemas import MEASURES

# Descriptive columns whose value frequencies are reported.
VALUE_COUNT_COLUMNS = [
    "order_status",
    "payment_type",
    "review_score",
    "product_category_name_english",
    "customer_state",
    "customer_city",
    "product_photos_qty",
]

# Measure pairs whose correlation and joint distribution are reported.
CORRELATED_PAIRS = [
    ("price", "freight_value"),
    ("payment_installments", "payment_value"),
    ("product_weight_g", "freight_value"),
]
SCATTER_PAIRS = [
    ("price", "freight_value"),
    ("product_weight_g", "freight_value"),
    ("payment_installments", "payment_value"),
]

# Column pairs counted together.
COUNTED_PAIRS = [
    ("payment_type", "order_status"),
    ("review_score", "late_delivery_flag"),
    ("order_status", "delivered_flag"),
    ("payment_type", "is_installment"),
]

# Groupings for box plots: (name, keys, measure).
BOX_GROUPINGS = [
    ("delivery_days_by_score", ["review_score"], "delivery_days"),
    ("delivery_days_by_score_and_late", ["review_score", "late_delivery_flag"], "delivery_days"),
    ("payment_value_by_type", ["payment_type"], "payment_value"),
    ("payment_value_by_installment", ["is_installment"], "payment_value"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def schema_profile(m: DataFrame) -> DataFrame:
    return prof.schema_profile(m).orderBy("position")


def master_null_counts(raw: DataFrame, m: DataFrame) -> DataFrame:
    """NULLs per column before cleaning (the merge) and after it (the master)."""
    return _union([prof.null_counts(raw, "raw"), prof.null_counts(m, "clean")])


def null_patterns(raw: DataFrame) -> DataFrame:
    return prof.null_patterns(raw)


def describe_numeric(m: DataFrame) -> DataFrame:
    return dist.describe_numeric(m, MEASURES)


def describe_text(m: DataFrame) -> DataFrame:
    return prof.describe_text(m)


def duplicate_count(m: DataFrame) -> DataFrame:
    return prof.duplicate_count(m, "order_id")


def value_counts(m: DataFrame) -> DataFrame:
    return prof.value_counts(m, VALUE_COUNT_COLUMNS)


def payment_type_shares(m: DataFrame) -> DataFrame:
    return prof.value_shares(m, "payment_type")


def crosstabs(m: DataFrame) -> DataFrame:
    return _union(
        [
            prof.crosstab(m, "review_score", "late_delivery_flag", "score_by_late"),
            prof.crosstab(m, "payment_type", "order_status", "payment_by_status"),
        ]
    )


def pair_counts(m: DataFrame) -> DataFrame:
    return _union([prof.pair_counts(m, a, b) for a, b in COUNTED_PAIRS])


def pair_correlations(m: DataFrame) -> DataFrame:
    return prof.correlations(m, CORRELATED_PAIRS)


def correlation_matrix(m: DataFrame) -> DataFrame:
    return prof.correlation_matrix(m)


def measure_histograms(m: DataFrame) -> DataFrame:
    return dist.histograms(m, MEASURES, 40)


def density_curves(m: DataFrame) -> DataFrame:
    return dist.density_curves(m, MEASURES, 200)


def box_stats(m: DataFrame) -> DataFrame:
    return dist.box_stats(m, MEASURES)


def grouped_box_stats(m: DataFrame) -> DataFrame:
    return dist.grouped_box_stats(m, BOX_GROUPINGS, prof.as_text)


def means_with_intervals(m: DataFrame) -> DataFrame:
    """Means and 95% intervals behind three bar charts."""
    states = prof.keep_frequent(m, "customer_state", 10)
    categories = prof.keep_frequent(m, "product_category_name_english", 20)
    return _union(
        [
            dist.mean_with_interval(states, ["customer_state"], "delivery_days", prof.as_text, "state_delivery"),
            dist.mean_with_interval(
                categories, ["product_category_name_english"], "review_score", prof.as_text, "category_score"
            ),
            dist.mean_with_interval(
                m, ["review_score", "late_delivery_flag"], "delivery_days", prof.as_text, "score_late_delivery"
            ),
        ]
    )


def frequent_city_rows(m: DataFrame, k: int = 10) -> DataFrame:
    """Master rows of the ``k`` customer cities with the most rows."""
    return prof.keep_frequent(m, "customer_city", k).select(
        "order_id", "order_item_id", "payment_sequential", "review_id", "customer_city", "delivery_days", "payment_value"
    )


def scatter_grids(m: DataFrame) -> DataFrame:
    return dist.scatter_grid(m, SCATTER_PAIRS, 50)


def order_rollup(m: DataFrame) -> DataFrame:
    """One row per order: summed price and freight over its rows, best score, buyer, purchase time."""
    return m.groupBy("order_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).alias("price_sum"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).alias("freight_sum"),
        F.max("review_score").alias("max_review_score"),
        F.min("customer_id").alias("customer_id"),
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
    )
