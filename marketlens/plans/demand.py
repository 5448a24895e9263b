"""How many items each product category will sell in the coming months.

Categories are small next to the noise of a single month, so trend and season
are taken from all of them together; each category then gets its share of the
last year.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.master import CATEGORY_RECODES, UNKNOWN, impute_labels, recode_categories


def monthly_items(orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame) -> DataFrame:
    """(category, month, items): items bought per English category and month, named by its first day.

    Orders count whatever became of them; those without a purchase time do not.
    Repeated rows count once.
    """
    name = "product_category_name_english"
    bought = orders.where("order_purchase_timestamp is not null").groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    sold = items.groupBy("order_id", "order_item_id").agg(F.min("product_id").alias("product_id"))
    english = translations.groupBy("product_category_name").agg(F.min(name).alias(name))
    kinds = products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    kinds = kinds.join(broadcast_if_small(english), "product_category_name").select("product_id", name)
    sold = sold.join(bought, "order_id").join(broadcast_if_small(kinds), "product_id", "left")
    sold = recode_categories(impute_labels(sold, {name: UNKNOWN}), CATEGORY_RECODES)
    return sold.groupBy(F.col(name).alias("category"), F.to_date(F.trunc("at", "month")).alias("month")).agg(F.count("*").alias("items"))


def _number(month: date) -> int:
    return month.year * 12 + month.month - 1


def outlook(totals: dict[date, int], since: date, months: int) -> list[float]:
    """Items expected in each of the ``months`` from ``since`` on, from the totals of earlier months.

    A straight line through the last twelve months is carried on. Before that,
    each month is divided by how busy its calendar month is next to the months
    before and after it; the forecast is multiplied by the same figure.
    """
    sold, first = {_number(month): n for month, n in totals.items()}, _number(since)
    busy = [1.0] * 12
    for calendar_month in range(12):
        known = [m for m in sold if m % 12 == calendar_month and m - 1 in sold and m + 1 in sold]
        if known:
            busy[calendar_month] = 2 * sum(sold[m] for m in known) / sum(sold[m - 1] + sold[m + 1] for m in known)
    recent = [m for m in sold if first - 12 <= m < first]
    if not recent:
        return [0.0] * months
    level = [sold[m] / busy[m % 12] for m in recent]
    line = np.polyfit([m - first for m in recent], level, min(1, len(recent) - 1))
    return [max(0.0, float(np.polyval(line, i)) * busy[(first + i) % 12]) for i in range(months)]


def demand_forecast(monthly: DataFrame, since: date, months: int) -> DataFrame:
    """(category, month, forecast, items) for each category sold before ``since`` and each of the ``months`` from then on.

    ``monthly`` has rows of :func:`monthly_items`; ``since`` is the first day of
    a month. Only earlier months shape the forecast. ``items`` is what was
    really sold, 0 if nothing. The driver sees one total per month.
    """
    past = monthly.where(F.col("month") < F.lit(since))
    totals = {r.month: r.n for r in past.groupBy("month").agg(F.sum("items").alias("n")).collect()}
    last_year = sum(n for month, n in totals.items() if _number(month) >= _number(since) - 12)
    recent = F.when(F.col("month") >= F.add_months(F.lit(since), -12), F.col("items")).otherwise(0)
    shares = past.groupBy("category").agg((F.sum(recent) / max(last_year, 1)).alias("share"))
    expected = F.array(*[F.lit(n) for n in outlook(totals, since, months)])
    rows = shares.select("category", "share", F.posexplode(expected).alias("i", "n"))
    rows = rows.select("category", F.add_months(F.lit(since), F.col("i")).alias("month"), (F.col("share") * F.col("n")).alias("forecast"))
    rows = rows.join(monthly, ["category", "month"], "left")
    return rows.select("category", F.date_format("month", "yyyy-MM").alias("month"), "forecast", F.coalesce("items", F.lit(0)).cast("long").alias("items"))
