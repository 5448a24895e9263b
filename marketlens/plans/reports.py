"""Batch reports: every business question, or every exploratory table, in one run.

Each answer is stored as its own catalog table in a report database, and the
run returns one summary row per stored table with its row count read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans import catalog, customers, exploration, kpis, profiles, revenue, service
from marketlens.sources.catalog import _quoted

Analysis = Callable[[DataFrame], DataFrame]

# The forty business questions, by the name of their result table.
BUSINESS_QUESTIONS: list[tuple[str, Analysis]] = [
    ("total_revenue", revenue.total_revenue),
    ("monthly_growth", revenue.monthly_growth),
    ("extreme_months", revenue.extreme_months),
    ("yearly_growth", revenue.yearly_growth),
    ("daily_growth", revenue.daily_growth),
    ("state_revenue", revenue.state_revenue),
    ("busiest_city", revenue.busiest_city),
    ("top_decile_share", revenue.top_decile_share),
    ("revenue_drops", revenue.revenue_drops),
    ("average_order_value", revenue.average_order_value),
    ("unique_customers", customers.unique_customers),
    ("repeat_rate", customers.repeat_rate),
    ("repeat_customers", customers.repeat_customers),
    ("purchase_gap", customers.purchase_gap),
    ("repeat_by_state", customers.repeat_by_state),
    ("lifetime_value", customers.lifetime_value),
    ("high_spenders_by_state", customers.high_spenders_by_state),
    ("metro_vs_rural", customers.metro_vs_rural),
    ("churn", customers.churn),
    ("profit_segments", customers.profit_segments),
    ("category_revenue", catalog.category_revenue),
    ("category_volume", catalog.category_volume),
    ("category_cancellations", catalog.category_cancellations),
    ("category_delivery_time", catalog.category_delivery_time),
    ("category_rating", catalog.category_rating),
    ("seller_revenue", catalog.seller_revenue),
    ("seller_cancellations", catalog.seller_cancellations),
    ("seller_delivery_time", catalog.seller_delivery_time),
    ("seller_rating", catalog.seller_rating),
    ("top_seller_share", catalog.top_seller_share),
    ("delivery_time", service.delivery_time),
    ("late_share", service.late_share),
    ("state_delay", service.state_delay),
    ("rating_by_delay", service.rating_by_delay),
    ("freight_and_delivery", service.freight_and_delivery),
    ("average_score", service.average_score),
    ("five_star_share", service.five_star_share),
    ("state_rating", service.state_rating),
    ("repeat_vs_new_rating", service.repeat_vs_new_rating),
    ("spend_by_score", service.spend_by_score),
]

# Tables behind the exploratory charts and the master's profile.
EXPLORATION_TABLES: list[tuple[str, Analysis]] = [
    ("schema_profile", profiles.schema_profile),
    ("describe_numeric", profiles.describe_numeric),
    ("describe_text", profiles.describe_text),
    ("duplicate_count", profiles.duplicate_count),
    ("value_counts", profiles.value_counts),
    ("payment_type_shares", profiles.payment_type_shares),
    ("crosstabs", profiles.crosstabs),
    ("pair_counts", profiles.pair_counts),
    ("pair_correlations", profiles.pair_correlations),
    ("correlation_matrix", profiles.correlation_matrix),
    ("measure_histograms", profiles.measure_histograms),
    ("density_curves", profiles.density_curves),
    ("box_stats", profiles.box_stats),
    ("grouped_box_stats", profiles.grouped_box_stats),
    ("means_with_intervals", profiles.means_with_intervals),
    ("scatter_grids", profiles.scatter_grids),
    ("order_rollup", profiles.order_rollup),
    ("delivery_days_by_score", exploration.delivery_days_by_score),
    ("freight_by_state", exploration.freight_by_state),
    ("price_by_category", exploration.price_by_category),
    ("late_share_of_delivered", exploration.late_share_of_delivered),
    ("delivery_days_by_state", exploration.delivery_days_by_state),
    ("delivery_days_busiest_states", exploration.delivery_days_busiest_states),
    ("score_by_category_volume", exploration.score_by_category_volume),
    ("category_rating_extremes", exploration.category_rating_extremes),
    ("one_vs_five_star", exploration.one_vs_five_star),
    ("category_item_revenue", exploration.category_item_revenue),
    ("best_rated_sellers", exploration.best_rated_sellers),
    ("seller_item_revenue", exploration.seller_item_revenue),
    ("reviews_by_seller_state", exploration.reviews_by_seller_state),
    ("payment_by_installment", exploration.payment_by_installment),
    ("approval_delivery_correlation", exploration.approval_delivery_correlation),
    ("late_shipping_sellers", exploration.late_shipping_sellers),
    ("late_rate_by_state", exploration.late_rate_by_state),
    ("delivery_days_by_score_and_lateness", exploration.delivery_days_by_score_and_lateness),
    ("kpi_drilldown", kpis.kpi_drilldown),
    ("kpi_by_punctuality", kpis.kpi_by_punctuality),
]


def store_answers(m: DataFrame, analyses: list[tuple[str, Analysis]], database: str, location: str | None) -> DataFrame:
    """Run each analysis on ``m``, store it as ``database.<name>`` and summarise.

    The summary has one row per stored table: its name and row count, read
    back from the stored table.
    """
    spark = m.sparkSession
    create = f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}"
    if location:
        create += f" LOCATION '{location}'"
    spark.sql(create)
    parts = []
    for name, analysis in analyses:
        table = f"{_quoted(database)}.{_quoted(name)}"
        analysis(m).write.mode("overwrite").format("parquet").saveAsTable(table)
        parts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("question"), F.lit(f"{database}.{name}").alias("table_name"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def business_question_report(published: DataFrame, database: str, location: str | None = None) -> DataFrame:
    """All forty business questions on the published master, each stored as a table."""
    return store_answers(published, BUSINESS_QUESTIONS, database, location)


def exploration_report(m: DataFrame, merge: DataFrame, database: str, location: str | None = None) -> DataFrame:
    """Every profile and exploratory table of the master, each stored as a table.

    ``merge`` is the master before cleaning, for the tables of missing values.
    """
    missing: list[tuple[str, Analysis]] = [
        ("null_patterns", lambda _: profiles.null_patterns(merge)),
        ("master_null_counts", lambda cleaned: profiles.master_null_counts(merge, cleaned)),
    ]
    return store_answers(m, EXPLORATION_TABLES + missing, database, location)
