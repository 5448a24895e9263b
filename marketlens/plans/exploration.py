"""Exploratory tables: the grouped figures behind exploratory charts.

Unlike the business questions these use every master row whatever the order
status, drop NULL group keys, and report unrounded means.  Delivery days are
the floored elapsed days of the master (``delivery_days``), and item revenue
is ``price + freight_value`` (the master's ``revenue`` column).  Top-k lists
break ties by key, ascending, and run as a distributed ordered limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import paid
from marketlens.functions.timestamps import year_month

CATEGORY = "product_category_name_english"


def mean_of(c: str | Column) -> Column:
    """Unrounded mean of non-null values as double (decimals summed exactly first)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def _top(df: DataFrame, key: str, value: str, k: int, ascending: bool = False) -> DataFrame:
    order = F.col(value).asc() if ascending else F.col(value).desc()
    return df.orderBy(order, F.col(key).asc()).limit(k)


def delivery_days_by_score(m: DataFrame) -> DataFrame:
    """Mean floored delivery days per review score."""
    return (
        m.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(mean_of("delivery_days").alias("avg_delivery_days"))
        .orderBy("review_score")
    )


def freight_by_state(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer states with the highest mean freight per row."""
    per = (
        m.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(mean_of("freight_value").alias("avg_freight"))
        .where(F.col("avg_freight").isNotNull())
    )
    return _top(per, "customer_state", "avg_freight", k)


def price_by_category(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest mean item price per row."""
    per = (
        m.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(mean_of("price").alias("avg_price"))
        .where(F.col("avg_price").isNotNull())
    )
    return _top(per, CATEGORY, "avg_price", k)


def late_share_of_delivered(m: DataFrame) -> DataFrame:
    """Late percentage and counts among rows that have a delivery time."""
    return (
        m.where(F.col("delivered_flag") == 1)
        .agg(
            F.count_if(F.col("late_delivery_flag") == 1).alias("late_rows"),
            F.count_if(F.col("late_delivery_flag") != 1).alias("on_time_rows"),
        )
        .select(
            F.try_divide(F.col("late_rows") * 100.0, F.col("late_rows") + F.col("on_time_rows")).alias("late_pct"),
            "late_rows",
            "on_time_rows",
        )
    )


def delivery_days_by_state(m: DataFrame) -> DataFrame:
    """Mean delivery days for every customer state, with its rank from the slowest.

    The rank window runs over one row per state.
    """
    per = (
        m.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(mean_of("delivery_days").alias("avg_delivery_days"))
    )
    w = Window.orderBy(F.col("avg_delivery_days").desc_nulls_last(), F.col("customer_state").asc())
    return per.withColumn("slow_rank", F.row_number().over(w).cast("int")).orderBy("slow_rank")


def _most_and_least(per: DataFrame, key: str, most: int, least: int) -> DataFrame:
    top = per.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(most).withColumn("group", F.lit("most"))
    bottom = per.orderBy(F.col("rows").asc(), F.col(key).asc()).limit(least).withColumn("group", F.lit("least"))
    return top.unionByName(bottom)


def delivery_days_busiest_states(m: DataFrame, most: int = 10, least: int = 30) -> DataFrame:
    """Mean delivery days in the states with most and with fewest rows."""
    per = (
        m.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("rows"), mean_of("delivery_days").alias("avg_delivery_days"))
    )
    return _most_and_least(per, "customer_state", most, least).select(
        "group", "customer_state", "rows", "avg_delivery_days"
    )


def score_by_category_volume(m: DataFrame, most: int = 20, least: int = 20) -> DataFrame:
    """Mean review score in the categories with most and with fewest rows."""
    per = (
        m.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("rows"), mean_of("review_score").alias("avg_score"))
    )
    return _most_and_least(per, CATEGORY, most, least).select("group", CATEGORY, "rows", "avg_score")


def category_rating_extremes(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` worst- and ``k`` best-rated categories by mean score."""
    per = (
        m.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(mean_of("review_score").alias("avg_score"))
        .where(F.col("avg_score").isNotNull())
    )
    worst = _top(per, CATEGORY, "avg_score", k, ascending=True).withColumn("group", F.lit("worst"))
    best = _top(per, CATEGORY, "avg_score", k).withColumn("group", F.lit("best"))
    return worst.unionByName(best).select("group", CATEGORY, "avg_score")


def one_vs_five_star(m: DataFrame) -> DataFrame:
    """Mean delivery days, price and freight of one-star against five-star rows."""
    return (
        m.where(F.col("review_score").isin(1, 5))
        .groupBy("review_score")
        .agg(
            mean_of("delivery_days").alias("avg_delivery_days"),
            mean_of("price").alias("avg_price"),
            mean_of("freight_value").alias("avg_freight"),
        )
        .orderBy("review_score")
    )


def category_item_revenue(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the largest summed item revenue (price plus freight)."""
    per = (
        m.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("item_revenue"))
    )
    return _top(per, CATEGORY, "item_revenue", k)


def best_rated_sellers(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest mean review score; no minimum review count."""
    per = (
        m.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(mean_of("review_score").alias("avg_score"))
        .where(F.col("avg_score").isNotNull())
    )
    return _top(per, "seller_id", "avg_score", k)


def seller_item_revenue(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the largest summed item revenue."""
    per = (
        m.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("item_revenue"))
    )
    return _top(per, "seller_id", "item_revenue", k)


def reviews_by_seller_state(m: DataFrame) -> DataFrame:
    """Scored rows per normalised seller state."""
    return (
        m.where(F.col("seller_state").isNotNull())
        .groupBy("seller_state")
        .agg(F.count("review_score").alias("scored_rows"))
        .orderBy(F.col("scored_rows").desc(), "seller_state")
    )


def payment_by_installment(m: DataFrame) -> DataFrame:
    """Mean payment of one-time payments against payments in installments."""
    return m.groupBy("is_installment").agg(mean_of("payment_value").alias("avg_payment")).orderBy("is_installment")


def approval_delivery_correlation(m: DataFrame) -> DataFrame:
    """Pearson correlation between approval delay and delivery days."""
    from marketlens.operators.profiling import pearson

    x, y = F.col("payment_approval_delay").cast("double"), F.col("delivery_days").cast("double")
    return m.agg(pearson(x, y).alias("r"), F.count(F.when(x.isNotNull() & y.isNotNull(), 1)).alias("pairs"))


def late_shipping_sellers(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the latest mean hand-off to the carrier, in days."""
    per = (
        m.where(F.col("seller_id").isNotNull() & F.col("shipping_delay_days").isNotNull())
        .groupBy("seller_id")
        .agg(F.avg("shipping_delay_days").alias("avg_shipping_delay"))
    )
    return _top(per, "seller_id", "avg_shipping_delay", k)


def late_rate_by_state(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer states with the highest late rate among delivered rows."""
    per = (
        m.where((F.col("delivered_flag") == 1) & F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.avg("late_delivery_flag").alias("late_rate"))
    )
    return _top(per, "customer_state", "late_rate", k)


def delivery_days_by_score_and_lateness(m: DataFrame) -> DataFrame:
    """Mean delivery days per review score and late flag."""
    return (
        m.where(F.col("review_score").isNotNull())
        .groupBy("review_score", "late_delivery_flag")
        .agg(mean_of("delivery_days").alias("avg_delivery_days"))
        .orderBy("review_score", "late_delivery_flag")
    )


def shipping_corridors(m: DataFrame) -> DataFrame:
    """Delivery figures per (seller state, customer state) corridor.

    Over rows with a delivery time and both states known: distinct orders,
    rows, unrounded mean freight and mean delivery days per row, and the
    percentage of rows delivered after the estimate.  Rows are first reduced
    to one partial record per (corridor, order), so the distinct-order count
    needs no set per corridor and a busy corridor is combined map-side.
    """
    keys = ["seller_state", "customer_state"]
    d = m.where((F.col("delivered_flag") == 1) & F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
    per_order = d.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("freight_value").alias("_freight"),
        F.count("freight_value").alias("_freight_n"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
        F.count_if(F.col("late_delivery_flag") == 1).alias("_late"),
    )
    per = per_order.groupBy(*keys).agg(
        F.count("order_id").alias("orders"),
        F.sum("_rows").alias("rows"),
        F.try_divide(F.sum("_freight").cast("double"), F.sum("_freight_n")).alias("avg_freight"),
        F.try_divide(F.sum("_days").cast("double"), F.sum("_days_n")).alias("avg_delivery_days"),
        F.try_divide(F.sum("_late") * 100.0, F.sum("_rows")).alias("late_pct"),
    )
    return per.orderBy(F.col("rows").desc(), *[F.col(k).asc() for k in keys])


def freight_share_by_category(m: DataFrame) -> DataFrame:
    """Freight as a percentage of item price per category, with the sums behind it.

    Over rows with a category and a price: rows, exact price and freight
    sums (as doubles) and ``freight_pct`` = 100 * freight / price, highest
    first, so the categories whose shipping costs most relative to their
    price stand out.
    """
    per = (
        m.where(F.col(CATEGORY).isNotNull() & F.col("price").isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("price").cast("double").alias("price_sum"),
            F.sum("freight_value").cast("double").alias("freight_sum"),
        )
    )
    return per.withColumn(
        "freight_pct", F.try_divide(F.col("freight_sum") * 100, F.col("price_sum"))
    ).orderBy(F.col("freight_pct").desc_nulls_last(), F.col(CATEGORY).asc())


def category_monthly_revenue(m: DataFrame) -> DataFrame:
    """Paid revenue and distinct orders per purchase month and category, delivered rows.

    Rows need a purchase time and a category; a missing payment counts as 0,
    as in the revenue questions.  Distinct orders are counted from
    (month, category, order) groups, so no set of orders is kept per group.
    """
    d = m.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col(CATEGORY).isNotNull()
    )
    keys = [year_month("order_purchase_timestamp").alias("purchase_month"), CATEGORY]
    per_order = d.groupBy(*keys, "order_id").agg(F.sum(paid()).alias("_paid"))
    return (
        per_order.groupBy("purchase_month", CATEGORY)
        .agg(F.sum("_paid").cast("double").alias("revenue"), F.count("order_id").alias("orders"))
        .orderBy("purchase_month", F.col("revenue").desc(), F.col(CATEGORY).asc())
    )
