"""Revenue and growth over delivered master rows.

"Paid" is ``payment_value`` with NULL as 0, summed over master rows, so an
order's payment counts once per item and review row (see
:mod:`marketlens.plans.master`).  Sums are exact decimals; reported figures
are rounded half away from zero to two places.

Growth queries compare each period with the preceding period *that has
data*, not the previous calendar period.  Their window runs over the
aggregated periods only (months, years or days of history), a table whose
size is bounded by the calendar, never by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import exact_ratio, paid, round_money
from marketlens.functions.timestamps import year_month
from marketlens.operators.ranking import ntile
from marketlens.plans.common import delivered_rows

PURCHASE = "order_purchase_timestamp"


def total_revenue(m: DataFrame) -> DataFrame:
    """Total paid over delivered rows; no row when nothing is delivered."""
    return (
        delivered_rows(m)
        .groupBy("order_status")
        .agg(round_money(F.sum(paid())).alias("total_revenue"))
    )


def _growth(m: DataFrame, period: Column, name: str, prev_name: str, pct_name: str) -> DataFrame:
    per = delivered_rows(m).groupBy(period.alias(name)).agg(F.round(F.sum(paid()), 2).alias("_rev"))
    w = Window.orderBy(F.col(name).asc_nulls_first())
    per = per.withColumn("_prev", F.lag("_rev").over(w))
    return per.select(
        name,
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias(prev_name),
        exact_ratio(F.col("_rev") - F.col("_prev"), F.col("_prev"), factor=100, num_scale=2, den_scale=2).alias(
            pct_name
        ),
    ).orderBy(F.col(name).asc_nulls_first())


def monthly_growth(m: DataFrame) -> DataFrame:
    """Paid per purchase month and percent change from the previous month with data."""
    return _growth(m, year_month(PURCHASE), "year_month", "previous_month_revenue", "mom_growth_pct")


def yearly_growth(m: DataFrame) -> DataFrame:
    """Paid per purchase year and percent change from the previous year with data."""
    return _growth(m, F.year(PURCHASE), "year1", "previous_year", "yoy_growth_pct")


def daily_growth(m: DataFrame) -> DataFrame:
    """Paid per purchase day and percent change from the previous day with data."""
    return _growth(m, F.to_date(PURCHASE), "order_date", "previous_day", "dod_growth_pct")


def extreme_months(m: DataFrame) -> DataFrame:
    """Months with the highest and the lowest rounded paid total; ties kept."""
    per = (
        delivered_rows(m)
        .groupBy(F.year(PURCHASE).alias("year1"), F.month(PURCHASE).alias("month1"))
        .agg(F.round(F.sum(paid()), 2).alias("_rev"))
    )
    everything = Window.partitionBy()
    per = per.withColumns({"_hi": F.max("_rev").over(everything), "_lo": F.min("_rev").over(everything)})
    return (
        per.where((F.col("_rev") == F.col("_hi")) | (F.col("_rev") == F.col("_lo")))
        .select(
            "year1",
            "month1",
            F.col("_rev").cast("double").alias("total_revenue"),
            F.when(F.col("_rev") == F.col("_hi"), "Highest Month").otherwise("Lowest Month").alias("category"),
        )
        .orderBy(F.col("total_revenue").desc(), "year1", "month1")
    )


def state_revenue(m: DataFrame) -> DataFrame:
    """Paid per customer state, largest first."""
    return (
        delivered_rows(m)
        .groupBy("customer_state")
        .agg(F.sum(paid()).alias("_rev"))
        .select("customer_state", round_money("_rev").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("customer_state").asc_nulls_first())
    )


def busiest_city(m: DataFrame) -> DataFrame:
    """The city with the most distinct delivered orders, its paid total and mean per order.

    Rows are first summed per (city, order), so the order count and the paid
    total come from one pair of grouped aggregations and no join.
    """
    per_order = delivered_rows(m).groupBy("customer_city", "order_id").agg(F.sum(paid()).alias("_paid"))
    per_city = per_order.groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("order_volume"), F.sum("_paid").alias("_rev")
    )
    return (
        per_city.select(
            "customer_city",
            F.col("order_volume").cast("bigint"),
            round_money("_rev").alias("revenue"),
            exact_ratio("_rev", "order_volume", num_scale=2).alias("avg_order_value"),
        )
        .orderBy(F.col("order_volume").desc(), F.col("customer_city").asc_nulls_first())
        .limit(1)
    )


def top_decile_share(m: DataFrame, tiles: int = 10) -> DataFrame:
    """Share of paid revenue held by the first of ``tiles`` tiles of buyer records.

    Buyer records (``customer_id``) are ranked by their paid total with a
    distributed tile operator; ties cannot change the share.
    """
    per = delivered_rows(m).groupBy("customer_id").agg(F.sum(paid()).alias("_total"))
    tiled = ntile(per, [F.col("_total").desc(), F.col("customer_id").asc_nulls_first()], tiles, "_tile")
    sums = tiled.agg(
        F.sum(F.when(F.col("_tile") == 1, F.col("_total"))).alias("_top"),
        F.sum("_total").alias("_all"),
    )
    return sums.select(
        exact_ratio(F.coalesce("_top", F.lit(0)), "_all", factor=100, num_scale=2, den_scale=2).alias(
            "top_10_pct_revenue_share"
        )
    )


def revenue_drops(m: DataFrame, threshold_pct: int = -20) -> DataFrame:
    """Months whose unrounded paid total fell by more than ``-threshold_pct`` percent."""
    per = delivered_rows(m).groupBy(year_month(PURCHASE).alias("year_month")).agg(F.sum(paid()).alias("_rev"))
    w = Window.orderBy(F.col("year_month").asc_nulls_first())
    per = per.withColumn("_prev", F.lag("_rev").over(w))
    change = (F.col("_rev") - F.col("_prev")) * 100
    limit = F.col("_prev") * threshold_pct
    dropped = F.when(F.col("_prev") > 0, change < limit).when(F.col("_prev") < 0, change > limit).otherwise(False)
    return (
        per.where(F.col("_prev").isNotNull() & dropped)
        .select(
            "year_month",
            round_money("_rev").alias("revenue"),
            round_money("_prev").alias("previous_month"),
            exact_ratio(F.col("_rev") - F.col("_prev"), "_prev", factor=100, num_scale=2, den_scale=2).alias(
                "mom_change_pct"
            ),
        )
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def average_order_value(m: DataFrame) -> DataFrame:
    """Mean of the per-order paid totals over delivered orders."""
    per = delivered_rows(m).groupBy("order_id").agg(F.sum(paid()).alias("_total"))
    return per.agg(F.sum("_total").alias("_sum"), F.count(F.lit(1)).alias("_n")).select(
        exact_ratio("_sum", "_n", num_scale=2).alias("average_order_value")
    )
