"""Customer behaviour over delivered master rows.

A *person* is ``customer_unique_id``; a buyer record (``customer_id``) is
issued per order.  Per-person work is written as grouped aggregations with
map-side combining, never as a window partitioned by person, because one
heavy buyer can hold a large share of all rows.  Distinct order counts are
two grouped aggregations: (person, order) pairs first, then persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import exact_ratio, paid, round_money
from marketlens.functions.timestamps import calendar_days
from marketlens.operators.ranking import ntile
from marketlens.plans.common import delivered_rows

PERSON = "customer_unique_id"

# Normalised names of the six cities counted as metropolitan.
METRO_CITIES = ["sao paulo", "rio de janeiro", "belo horizonte", "brasilia", "curitiba", "porto alegre"]


def orders_per_person(d: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct orders per person (and ``extra`` keys); NULL keys are groups."""
    keys = [PERSON, *(extra or [])]
    return d.select(*keys, "order_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("order_count"))


def unique_customers(m: DataFrame) -> DataFrame:
    """Distinct non-null persons with delivered rows."""
    d = delivered_rows(m).where(F.col(PERSON).isNotNull())
    return d.select(PERSON).distinct().agg(F.count(F.lit(1)).alias("unique_customers"))


def repeat_rate(m: DataFrame) -> DataFrame:
    """Percent of persons with more than one distinct delivered order."""
    per = orders_per_person(delivered_rows(m))
    return per.agg(
        F.count_if(F.col("order_count") > 1).alias("_repeat"), F.count(F.lit(1)).alias("_all")
    ).select(exact_ratio("_repeat", "_all", factor=100).alias("repeat_customer_pct"))


def repeat_customers(m: DataFrame) -> DataFrame:
    """Persons with more than one distinct delivered order, most orders first."""
    per = orders_per_person(delivered_rows(m))
    return (
        per.where(F.col("order_count") > 1)
        .select(PERSON, F.col("order_count").cast("bigint"))
        .orderBy(F.col("order_count").desc(), F.col(PERSON).asc_nulls_first())
    )


def purchase_gap(m: DataFrame) -> DataFrame:
    """Mean calendar days between a person's consecutive delivered rows.

    Rows are ordered by purchase time and each row after a person's first
    adds a gap, zero gaps inside one order included.  The gaps of one person
    telescope: their sum is the days from the first to the last purchase date
    and their number is rows - 1.  So the mean needs only a per-person
    minimum, maximum and count, which combine map-side even for a buyer that
    holds a large share of all rows.
    """
    d = delivered_rows(m).where(F.col("order_purchase_timestamp").isNotNull())
    per = d.groupBy(PERSON).agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per.agg(
        F.sum(calendar_days("_first", "_last")).alias("_days"), F.sum(F.col("_rows") - 1).alias("_gaps")
    ).select(exact_ratio("_days", "_gaps").alias("avg_days_between_repeat_purchases"))


def repeat_by_state(m: DataFrame) -> DataFrame:
    """Per state, persons with more than one distinct delivered order in it."""
    per = orders_per_person(delivered_rows(m), ["customer_state"])
    return (
        per.where(F.col("order_count") > 1)
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("repeat_customers"))
        .orderBy(F.col("repeat_customers").desc(), F.col("customer_state").asc_nulls_first())
    )


def lifetime_value(m: DataFrame) -> DataFrame:
    """Mean, largest and smallest paid total per person."""
    per = delivered_rows(m).groupBy(PERSON).agg(F.sum(paid()).alias("_clv"))
    return per.agg(
        F.sum("_clv").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.max("_clv").alias("_max"), F.min("_clv").alias("_min")
    ).select(
        exact_ratio("_sum", "_n", num_scale=2).alias("avg_clv"),
        round_money("_max").alias("max_clv"),
        round_money("_min").alias("min_clv"),
    )


def high_spenders_by_state(m: DataFrame, tiles: int = 10) -> DataFrame:
    """Per state, its (person, state) pairs in the global top tile by paid total."""
    per = delivered_rows(m).groupBy(PERSON, "customer_state").agg(F.sum(paid()).alias("_total"))
    order = [F.col("_total").desc(), F.col(PERSON).asc_nulls_first(), F.col("customer_state").asc_nulls_first()]
    tiled = ntile(per, order, tiles, "_tile")
    return (
        tiled.groupBy("customer_state")
        .agg(F.count_if(F.col("_tile") == 1).alias("high_spenders"), F.count(F.lit(1)).alias("total_customers"))
        .select(
            "customer_state",
            "high_spenders",
            "total_customers",
            exact_ratio("high_spenders", "total_customers", factor=100).alias("high_spender_pct"),
        )
        .orderBy(F.col("high_spender_pct").desc(), F.col("customer_state").asc_nulls_first())
    )


def _area(city: str = "customer_city"):
    return F.when(F.col(city).isin(*METRO_CITIES), "Metro").otherwise("Rural")


def metro_vs_rural(m: DataFrame) -> DataFrame:
    """Paid per (person, city) pair, compared between metropolitan and other cities."""
    per = delivered_rows(m).groupBy(PERSON, "customer_city").agg(F.sum(paid()).alias("_total"))
    return (
        per.groupBy(_area().alias("area_type"))
        .agg(F.sum("_total").alias("_sum"), F.count(F.lit(1)).alias("total_customers"))
        .select(
            "area_type",
            round_money("_sum").alias("total_spending"),
            exact_ratio("_sum", "total_customers", num_scale=2).alias("avg_spending"),
            "total_customers",
        )
        .orderBy("area_type")
    )


def metro_vs_rural_rows(m: DataFrame) -> DataFrame:
    """Mean payment per delivered row and distinct persons, metropolitan or not."""
    d = delivered_rows(m).withColumn("area_type", _area())
    per = d.groupBy("area_type", PERSON).agg(
        F.sum("payment_value").alias("_sum"), F.count("payment_value").alias("_n")
    )
    return (
        per.groupBy("area_type")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.count(PERSON).alias("customers"))
        .select("area_type", exact_ratio("_sum", "_n", num_scale=2).alias("avg_spending"), "customers")
        .orderBy("area_type")
    )


def churn(m: DataFrame) -> DataFrame:
    """Persons with exactly one distinct delivered order, as a count and a percent."""
    per = orders_per_person(delivered_rows(m))
    return per.agg(
        F.count_if(F.col("order_count") == 1).alias("churned_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    ).select(
        "churned_customers",
        "total_customers",
        exact_ratio("churned_customers", "total_customers", factor=100).alias("churn_rate_pct"),
    )


# Segment names of the three profit tiles, highest first.
PROFIT_SEGMENTS = ["High Profit", "Medium Profit", "Low Profit"]


def profit_segments(m: DataFrame) -> DataFrame:
    """Three equal tiles of persons by delivered payment minus freight, totalled."""
    margin = F.col("payment_value") - F.col("freight_value")
    per = delivered_rows(m).groupBy(PERSON).agg(F.sum(margin).alias("_profit"))
    tiled = ntile(per, [F.col("_profit").desc_nulls_last(), F.col(PERSON).asc_nulls_first()], 3, "_tile")
    names = F.element_at(F.array(*[F.lit(n) for n in PROFIT_SEGMENTS]), F.col("_tile"))
    return (
        tiled.groupBy(F.col("_tile"))
        .agg(F.sum("_profit").alias("_sum"), F.count(F.lit(1)).alias("total_customers"))
        .select(
            names.alias("customer_segment"),
            round_money("_sum").alias("total_profit"),
            "total_customers",
        )
        .orderBy(F.col("total_profit").desc_nulls_last())
    )


def cohort_retention(m: DataFrame) -> DataFrame:
    """Monthly purchase cohorts and how many of their persons buy again later.

    Over delivered rows with a purchase time and a known person, a person's
    cohort is the month of their first purchase.  For each cohort and each
    month offset since it (0 for the cohort month itself), ``persons`` counts
    the cohort's persons with a delivered order in that month,
    ``cohort_persons`` the cohort's size and ``retention_pct`` their ratio.
    Rows are reduced to distinct (person, month) pairs first, so a heavy
    buyer contributes one row per month whatever their number of orders.
    """
    d = delivered_rows(m).where(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    ts = F.col("order_purchase_timestamp")
    months = d.select(PERSON, (F.year(ts) * 12 + F.month(ts) - 1).alias("_month")).distinct()
    first = months.groupBy(PERSON).agg(F.min("_month").alias("_first"))
    offsets = months.join(first, PERSON).select("_first", (F.col("_month") - F.col("_first")).alias("months_since_first"))
    per = offsets.groupBy("_first", "months_since_first").agg(F.count(F.lit(1)).alias("persons"))
    # Every person has an offset-0 row, so the cohort size is that row's count;
    # a cohort holds at most one row per calendar month.
    in_cohort = Window.partitionBy("_first")
    per = per.withColumn(
        "cohort_persons", F.max(F.when(F.col("months_since_first") == 0, F.col("persons"))).over(in_cohort)
    )
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_first") / 12).cast("int"), (F.col("_first") % 12 + 1).cast("int"))
    return (
        per.select(
            cohort.alias("cohort_month"),
            F.col("months_since_first").cast("int").alias("months_since_first"),
            F.col("persons").cast("bigint").alias("persons"),
            F.col("cohort_persons").cast("bigint").alias("cohort_persons"),
            (F.col("persons") * 100.0 / F.col("cohort_persons")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_first")
    )
