"""Runnable jobs: each takes a SparkSession and the folder holding the inputs.

Every job here reads the nine inputs from ``input_dir``, builds (or reuses,
within one application) the stored master table, and returns the answer as
a lazy DataFrame.  The analysis functions themselves take DataFrames and can
be used on any master table; these wrappers only wire them to input folders.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import (
    accounting,
    approximate,
    catalog,
    customers,
    delivery_risk,
    demand,
    distance,
    exploration,
    kpis,
    links,
    master,
    profiles,
    recommendations,
    revenue,
    maintenance,
    reports,
    review_texts,
    scorecards,
    sellers,
    service,
    store,
)
from marketlens.schemas import INPUT_NAMES
from marketlens.session import new_path
from marketlens.sources import csv
from marketlens.sources.catalog import preview, publish_table, read_table
from marketlens.sources.inputs import feed_path, ingest_report, read_raw, type_input
from marketlens.streaming import feeds, live

Job = Callable[[SparkSession, str], DataFrame]


def on_master(analysis: Callable[[DataFrame], DataFrame]) -> Job:
    """Turn an analysis of the master into a job over an input folder."""

    def job(spark: SparkSession, input_dir: str) -> DataFrame:
        return analysis(store.master(spark, input_dir))

    job.__name__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


def build_master(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cleaned, typed, fanned-out master table, stored as Parquet."""
    return store.master(spark, input_dir)


def master_from_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """The master built from headered CSV files, ``<input>.csv`` for each input, with their columns in any order."""
    return store.master(spark, input_dir, "csv")


# Revenue and growth
total_revenue = on_master(revenue.total_revenue)
monthly_growth = on_master(revenue.monthly_growth)
extreme_months = on_master(revenue.extreme_months)
yearly_growth = on_master(revenue.yearly_growth)
daily_growth = on_master(revenue.daily_growth)
state_revenue = on_master(revenue.state_revenue)
busiest_city = on_master(revenue.busiest_city)
top_decile_share = on_master(revenue.top_decile_share)
revenue_drops = on_master(revenue.revenue_drops)
average_order_value = on_master(revenue.average_order_value)

# Customers
unique_customers = on_master(customers.unique_customers)
repeat_rate = on_master(customers.repeat_rate)
repeat_customers = on_master(customers.repeat_customers)
purchase_gap = on_master(customers.purchase_gap)
repeat_by_state = on_master(customers.repeat_by_state)
lifetime_value = on_master(customers.lifetime_value)
high_spenders_by_state = on_master(customers.high_spenders_by_state)
metro_vs_rural = on_master(customers.metro_vs_rural)
metro_vs_rural_rows = on_master(customers.metro_vs_rural_rows)
churn = on_master(customers.churn)
cohort_retention = on_master(customers.cohort_retention)
profit_segments = on_master(customers.profit_segments)

# Categories and sellers
category_revenue = on_master(catalog.category_revenue)
category_volume = on_master(catalog.category_volume)
category_cancellations = on_master(catalog.category_cancellations)
category_delivery_time = on_master(catalog.category_delivery_time)
category_rating = on_master(catalog.category_rating)
seller_revenue = on_master(catalog.seller_revenue)
seller_cancellations = on_master(catalog.seller_cancellations)
seller_delivery_time = on_master(catalog.seller_delivery_time)
seller_rating = on_master(catalog.seller_rating)
top_seller_share = on_master(catalog.top_seller_share)

# Delivery and reviews
delivery_time = on_master(service.delivery_time)
late_share = on_master(service.late_share)
state_delay = on_master(service.state_delay)
rating_by_delay = on_master(service.rating_by_delay)
freight_and_delivery = on_master(service.freight_and_delivery)
average_score = on_master(service.average_score)
five_star_share = on_master(service.five_star_share)
state_rating = on_master(service.state_rating)
repeat_vs_new_rating = on_master(service.repeat_vs_new_rating)
spend_by_score = on_master(service.spend_by_score)


def _on_merge_and_master(analysis: Callable[[DataFrame, DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, input_dir: str) -> DataFrame:
        return analysis(store.raw_merge(spark, input_dir), store.master(spark, input_dir))

    job.__name__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


def _on_merge(analysis: Callable[[DataFrame], DataFrame]) -> Job:
    def job(spark: SparkSession, input_dir: str) -> DataFrame:
        return analysis(store.raw_merge(spark, input_dir))

    job.__name__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


# Exploratory tables
delivery_days_by_score = on_master(exploration.delivery_days_by_score)
freight_by_state = on_master(exploration.freight_by_state)
price_by_category = on_master(exploration.price_by_category)
late_share_of_delivered = on_master(exploration.late_share_of_delivered)
delivery_days_by_state = on_master(exploration.delivery_days_by_state)
delivery_days_busiest_states = on_master(exploration.delivery_days_busiest_states)
score_by_category_volume = on_master(exploration.score_by_category_volume)
category_rating_extremes = on_master(exploration.category_rating_extremes)
one_vs_five_star = on_master(exploration.one_vs_five_star)
category_item_revenue = on_master(exploration.category_item_revenue)
best_rated_sellers = on_master(exploration.best_rated_sellers)
seller_item_revenue = on_master(exploration.seller_item_revenue)
reviews_by_seller_state = on_master(exploration.reviews_by_seller_state)
payment_by_installment = on_master(exploration.payment_by_installment)
approval_delivery_correlation = on_master(exploration.approval_delivery_correlation)
late_shipping_sellers = on_master(exploration.late_shipping_sellers)
late_rate_by_state = on_master(exploration.late_rate_by_state)
shipping_corridors = on_master(exploration.shipping_corridors)
freight_share_by_category = on_master(exploration.freight_share_by_category)
category_monthly_revenue = on_master(exploration.category_monthly_revenue)
delivery_days_by_score_and_lateness = on_master(exploration.delivery_days_by_score_and_lateness)

# Profiles
schema_profile = on_master(profiles.schema_profile)
master_null_counts = _on_merge_and_master(profiles.master_null_counts)
null_patterns = _on_merge(profiles.null_patterns)
describe_numeric = on_master(profiles.describe_numeric)
describe_text = on_master(profiles.describe_text)
duplicate_count = on_master(profiles.duplicate_count)
value_counts = on_master(profiles.value_counts)
payment_type_shares = on_master(profiles.payment_type_shares)
crosstabs = on_master(profiles.crosstabs)
pair_counts = on_master(profiles.pair_counts)
pair_correlations = on_master(profiles.pair_correlations)
correlation_matrix = on_master(profiles.correlation_matrix)
measure_histograms = on_master(profiles.measure_histograms)
density_curves = on_master(profiles.density_curves)
box_stats = on_master(profiles.box_stats)
grouped_box_stats = on_master(profiles.grouped_box_stats)
means_with_intervals = on_master(profiles.means_with_intervals)
frequent_city_rows = on_master(profiles.frequent_city_rows)
scatter_grids = on_master(profiles.scatter_grids)
order_rollup = on_master(profiles.order_rollup)

# Dashboard figures and sketches
kpi_drilldown = on_master(kpis.kpi_drilldown)
kpi_by_punctuality = on_master(kpis.kpi_by_punctuality)
approx_monthly_unique_buyers = on_master(approximate.approx_monthly_unique_buyers)
approx_payment_quantiles = on_master(approximate.approx_payment_quantiles)


def kpi_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered KPIs for purchases in 2022 by buyers in the three largest states."""
    return kpis.kpi_slice(
        store.master(spark, input_dir), "2022-01-01", "2022-12-31", states=["sp", "rj", "mg"]
    )


def geo_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean coordinates and sample count per geolocation (state, city)."""
    return master.geo_centroids(type_input(read_raw(spark, input_dir, "geolocation"), "geolocation"))


def dedupe_master_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """The master with exact repeated rows removed."""
    return store.master(spark, input_dir).distinct()


# Sources, maintenance and reports

REPORT_DATABASE = "marketlens_reports"
MASTER_DATABASE = "marketlens"


def _database_location(spark: SparkSession, database: str) -> str:
    """A folder in the session's warehouse, one for each run, that outlives the run's scratch folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{spark.sparkContext.applicationId}/{database}.db"


def ingest_raw_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the nine inputs as typed tables and report missing and unparseable values."""
    store.typed_inputs(spark, input_dir)
    return ingest_report(spark, input_dir)


def master_csv_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the master to a headered CSV folder and read it back with the master schema."""
    m = store.master(spark, input_dir)
    return csv.round_trip(m, new_path(spark, "master-csv"))


def published_copy(m: DataFrame) -> DataFrame:
    """The master as published to a database: missing delivery days written as 0."""
    return m.withColumn("delivery_days", F.coalesce(F.col("delivery_days"), F.lit(0)).cast("bigint"))


def publish_master_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the catalog table ``marketlens.master`` with the master; report its row count."""
    m = store.master(spark, input_dir)
    return publish_table(
        published_copy(m), MASTER_DATABASE, "master", _database_location(spark, MASTER_DATABASE)
    )


def master_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first five master rows by order, item, payment and review."""
    m = store.master(spark, input_dir)
    return preview(m, ["order_id", "order_item_id", "payment_sequential", "review_id"], 5)


def upsert_master(spark: SparkSession, stored_merge: DataFrame, raw_inputs: dict[str, DataFrame], batch_orders: DataFrame) -> DataFrame:
    """Apply a batch of new or changed orders to a stored merged table; return the new master.

    ``batch_orders`` are raw order rows; their buyer, item, payment and review
    rows are taken from ``raw_inputs``.  Every stored row of each batch order
    is replaced by the batch's rows, the updated merge is stored, and the
    master is re-derived from it (imputation included) and stored.  Applying
    the same batch twice gives the same table.
    """
    batch = store.write_table(maintenance.merge_for_orders(raw_inputs, batch_orders), new_path(spark, "merge-batch"))
    updated = store.write_table(maintenance.upsert_orders(stored_merge, batch), new_path(spark, "merge-upserted"))
    return store.write_table(maintenance.master_from_merge(updated), new_path(spark, "master-upserted"))


def narrow_master_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the master with narrowed integer types and 32-bit float measures; report the types."""
    narrowed, report = maintenance.narrow_types(store.master(spark, input_dir), floats=True)
    store.write_table(narrowed, new_path(spark, "master-narrow"))
    return report


def stream_orders_to_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the raw orders into a typed orders table partitioned by purchase month."""
    return feeds.orders_to_table(
        spark, feed_path(input_dir, "market_orders"), new_path(spark, "orders-table"), new_path(spark, "orders-ckpt")
    )


def stream_daily_order_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Running order counts per purchase day and status from the order stream."""
    return feeds.daily_order_status(
        spark, feed_path(input_dir, "market_orders"), new_path(spark, "daily-status"), new_path(spark, "daily-status-ckpt")
    )


def stream_daily_review_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Running review counts and mean scores per creation day from the review stream."""
    return feeds.daily_review_scores(
        spark, feed_path(input_dir, "reviews"), new_path(spark, "daily-reviews"), new_path(spark, "daily-reviews-ckpt")
    )


def business_question_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the master, run the forty questions on the published table, store each answer."""
    publish_master_table(spark, input_dir).collect()
    published = read_table(spark, MASTER_DATABASE, "master")
    return reports.business_question_report(
        published, REPORT_DATABASE, _database_location(spark, REPORT_DATABASE)
    )


def exploration_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the master and store every exploratory table."""
    return reports.exploration_report(
        store.master(spark, input_dir),
        store.raw_merge(spark, input_dir),
        REPORT_DATABASE,
        _database_location(spark, REPORT_DATABASE),
    )


def master_by_purchase_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the master partitioned by purchase month; rows per stored month."""
    stored = store.master_by_month(spark, input_dir)
    return stored.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.col("purchase_month").asc_nulls_first()
    )


def kpi_slice_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 2022 big-three-states KPI slice, read from the month-partitioned master."""
    return kpis.kpi_slice_by_month(
        store.master_by_month(spark, input_dir), "2022-01-01", "2022-12-31", states=["sp", "rj", "mg"]
    )


review_answer_lag = on_master(kpis.review_answer_lag)


def order_payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each order's items cost against what was paid; orders that differ are stored as a table."""
    inputs = [type_input(read_raw(spark, input_dir, name), name) for name in ("market_orders", "order_items", "payments")]
    totals = accounting.order_payment_reconciliation(*inputs)
    store.write_table(totals.where("difference != 0"), new_path(spark, "unbalanced-orders"))
    return totals


def input_link_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many rows of each input have keys that lead nowhere; those rows are stored as a table."""
    inputs = {name: read_raw(spark, input_dir, name) for name in INPUT_NAMES}
    unmatched = store.write_table(links.unmatched_rows(inputs), new_path(spark, "unmatched-rows"))
    return links.link_audit(inputs, unmatched)


def delivery_by_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivery time and lateness per 100 km between seller and buyer."""
    names = ("market_orders", "market_customers", "order_items", "sellers", "geolocation")
    return distance.delivery_by_distance(*(type_input(read_raw(spark, input_dir, name), name) for name in names))


def _typed(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """The named inputs with their declared types and parsed times."""
    return [type_input(read_raw(spark, input_dir, name), name) for name in names]


def seller_score_at_purchase(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each order with the mean review score that its seller had when it was bought."""
    return sellers.score_at_purchase(*_typed(spark, input_dir, "market_orders", "order_items", "reviews"))


def seller_backlog_at_purchase(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each order with the number of orders that its seller still had to hand over when it was bought."""
    return sellers.backlog_at_purchase(*_typed(spark, input_dir, "market_orders", "order_items"))


def active_buyers_28_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Day by day, how many different persons bought within the last 28 days."""
    return approximate.active_buyers(*_typed(spark, input_dir, "market_orders", "market_customers"))


def stream_live_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders, revenue and mean review score per purchase date, from three streams."""
    sources = {name: feed_path(input_dir, name) for name in ("market_orders", "payments", "reviews")}
    return live.stream_kpis(spark, sources, new_path(spark, "live-kpis"), new_path(spark, "live-kpis-ckpt"))


def stream_user_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each user's visits, from the stream of events."""
    return live.stream_visits(spark, feed_path(input_dir, "events"), new_path(spark, "visits"), new_path(spark, "visits-ckpt"))


def product_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Up to five products for each person, from what is bought together."""
    return recommendations.recommendations(*_typed(spark, input_dir, "market_orders", "market_customers", "order_items"))


def late_delivery_risk(spark: SparkSession, input_dir: str, since: str = "2023-07-01", model_path: str | None = None) -> DataFrame:
    """How likely each order from ``since`` on is to arrive late; the model is stored at ``model_path``."""
    rows = delivery_risk.known_at_purchase(*_typed(spark, input_dir, "market_orders", "market_customers", "order_items", "products", "sellers"))
    return delivery_risk.late_delivery_risk(rows, since, model_path or new_path(spark, "late-delivery-model"))


def category_demand_forecast(spark: SparkSession, input_dir: str, since: str = "2023-07-01", months: int = 6) -> DataFrame:
    """Items that each category is expected to sell in each of the ``months`` from ``since`` on, and what it really sold."""
    monthly = demand.monthly_items(*_typed(spark, input_dir, "market_orders", "order_items", "products", "category_translation"))
    return demand.demand_forecast(store.write_table(monthly, new_path(spark, "monthly-items")), date.fromisoformat(since), months)


def seller_scorecards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each seller's cancellations, delivery time and reviews by month, and for how long it has been weak."""
    sold = scorecards.sales(*_typed(spark, input_dir, "market_orders", "order_items", "reviews"))
    return scorecards.scorecards(sold)


def review_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """The words of review titles and messages, and how the reviews that hold them rate."""
    return review_texts.review_words(*_typed(spark, input_dir, "reviews"))
