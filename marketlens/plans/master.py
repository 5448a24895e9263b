"""Building the master table: merge, impute, normalise, parse and derive.

The master has one row per order x max(1, items) x max(1, payments) x
max(1, reviews).  That fan-out is intentional: every sum, mean and rate in the
analyses is weighted by master rows, exactly as a flat denormalised table
weights them.  Revenue figures are therefore *not* accounting revenue: an
order's payment is counted once per item and review row.

Plan shape, chosen for large inputs:

* items are enriched with products and sellers first, so the three
  ``order_id`` joins (items, payments, reviews) are adjacent and share one
  hash partitioning of the order side;
* per-(state, city) geolocation centroids, which never multiply rows, and
  category translations join last, where nothing is exchanged any more;
* catalogue sides (geolocation centroids, category translations, products,
  sellers) are broadcast only after a row count shows they are under a
  bound; beyond it they are shuffle-joined and adaptive execution splits
  skewed partitions.  Broadcasting them matters: the largest city holds
  about 30% of buyers, one seller a tenth of all items, and the translation
  table has a few dozen keys, all of which would crowd a few tasks in a
  shuffle join;
* imputation statistics (medians and modes over master rows) are computed
  from the stored merge in one pass each and applied as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ids import pack_id, unpack_id
from marketlens.functions.text import normalize_label, strip_space
from marketlens.functions.timestamps import floor_days, parse_timestamp
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.quantiles import exact_quantiles
from marketlens.schemas import (
    MASTER,
    PAYMENT_COLUMNS,
    PRODUCT_MEASURES,
    RAW_MERGE_COLUMNS,
)

# Whole-value recodes of cleaned English category names (after stripping).
CATEGORY_RECODES = {
    "fashon_bags": "fashion_bags",
    "sports-leisure": "sports_leisure",
    "Unknown": "unknown",
}

IDENTIFIERS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")

# Text that replaces a missing value during cleaning.
NO_COMMENT = "No Comment"
UNKNOWN = "Unknown"

# Labels lower-cased and stripped during cleaning.
NORMALISED_LABELS = [
    "customer_city",
    "customer_state",
    "seller_city",
    "seller_state",
    "payment_type",
    "order_status",
]


def geo_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates and sample count per raw (state, city) of geolocation.

    Rows with a NULL state or city are dropped.  Keys are compared as exact
    text, so differently spelt towns stay apart.
    """
    return (
        geolocation.where(F.col("geolocation_state").isNotNull() & F.col("geolocation_city").isNotNull())
        .groupBy("geolocation_state", "geolocation_city")
        .agg(
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
            F.count(F.lit(1)).alias("samples"),
        )
    )


def _suffix_clashes(left: DataFrame, right: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """Rename right-hand columns that clash with left-hand ones (keys excepted)."""
    clashes = {c: f"{c}{suffix}" for c in right.columns if c in left.columns and c not in keys}
    return right.withColumnsRenamed(clashes) if clashes else right


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each order's buyer record (identity and location); repeated records multiply."""
    return orders.join(customers, "customer_id", "left")


def join_geo(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add geolocation centroids on the buyer's raw (state, city); one match at most."""
    cents = centroids.select(
        "geolocation_state",
        "geolocation_city",
        F.col("lat").alias("geolocation_lat"),
        F.col("lng").alias("geolocation_lng"),
    )
    cents = broadcast_if_small(cents)
    on = (df["customer_state"] == cents["geolocation_state"]) & (df["customer_city"] == cents["geolocation_city"])
    return df.join(cents, on, "left")


def join_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add category and dimensions to items."""
    return items.join(broadcast_if_small(products), "product_id", "left")


def translate_categories(df: DataFrame, category: DataFrame) -> DataFrame:
    """Add the English category name; NULL when the category has no translation."""
    return df.join(broadcast_if_small(category), "product_category_name", "left")


def join_sellers(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add seller location."""
    return df.join(broadcast_if_small(sellers), "seller_id", "left")


def join_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item; orders without items keep one row."""
    return df.join(items, "order_id", "left")


def join_payments(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Multiply rows by the order's payments; clashing payment columns get ``_payment``."""
    return df.join(_suffix_clashes(df, payments, ["order_id"], "_payment"), "order_id", "left")


def join_reviews(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Multiply rows by the order's reviews; clashing review columns get ``_review``."""
    return df.join(_suffix_clashes(df, reviews, ["order_id"], "_review"), "order_id", "left")


def merge_inputs(t: dict[str, DataFrame]) -> DataFrame:
    """Left-join the nine typed inputs into the 44-column merge, before cleaning.

    Items are enriched with products and sellers first, so that the three
    ``order_id`` joins (items, payments, reviews) share one partitioning. Town
    centroids and category translations are few and come last, so that no
    exchange carries what they add. Identifiers, most of what the joins move,
    are packed until the end.
    """
    t = {name: df.withColumns({c: pack_id(c) for c in IDENTIFIERS if c in df.columns}) for name, df in t.items()}
    items = join_sellers(join_products(t["order_items"], t["products"]), t["sellers"])
    merged = join_items(join_customers(t["market_orders"], t["market_customers"]), items)
    merged = join_reviews(join_payments(merged, t["payments"]), t["reviews"])
    merged = translate_categories(join_geo(merged, geo_centroids(t["geolocation"])), t["category_translation"])
    return merged.select(*[unpack_id(c).alias(c) if c in IDENTIFIERS else c for c in RAW_MERGE_COLUMNS])


def imputation_values(raw: DataFrame) -> dict[str, object]:
    """Medians of the product measures and modes of the payment columns.

    Both are taken over merged rows, so they are weighted by the fan-out.  A
    mode tie goes to the smallest value.  The eleven values are brought to the
    driver, as literals for the cleaning step.
    """
    stacked = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in PRODUCT_MEASURES
                ]
            )
        ).alias("m")
    ).select("m.column_name", "m.value")
    medians = {
        r["column_name"]: r["median"]
        for r in exact_quantiles(stacked, "value", [0.5], by=["column_name"], names=["median"]).collect()
    }
    values: dict[str, object] = {c: medians.get(c) for c in PRODUCT_MEASURES}
    # All four modes in one job: each row contributes one (column, value) entry
    # per payment column; a tie in count goes to the smallest value.
    def only(i: int) -> Column:
        fields = [
            (F.col(c) if j == i else F.lit(None).cast(raw.schema[c].dataType)).alias(c)
            for j, c in enumerate(PAYMENT_COLUMNS)
        ]
        return F.struct(F.lit(i).alias("i"), *fields)

    entries = F.array(*[only(i) for i in range(len(PAYMENT_COLUMNS))])
    counted = (
        raw.select(F.explode(entries).alias("e"))
        .where(F.greatest(*[F.col(f"e.{c}").isNotNull() for c in PAYMENT_COLUMNS]))
        .select("e.*")
        .groupBy("i", *PAYMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    key = F.struct((-F.col("n")).alias("k"), *[F.col(c) for c in PAYMENT_COLUMNS])
    best = counted.groupBy("i").agg(F.min_by(F.struct(*PAYMENT_COLUMNS), key).alias("m"))
    modes = {r["i"]: r["m"] for r in best.collect()}
    for i, c in enumerate(PAYMENT_COLUMNS):
        values[c] = modes[i][c] if i in modes else None
    return values


def _fill(c: str, value: object, dtype: str) -> Column:
    if value is None:
        return F.col(c).cast(dtype)
    return F.coalesce(F.col(c).cast(dtype), F.lit(value).cast(dtype))


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove columns (the untranslated category name)."""
    return df.drop(*columns)


def impute_median(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill numeric columns with their medians; the columns widen to double."""
    return df.withColumns({c: _fill(c, v, "double") for c, v in medians.items()})


def impute_mode(df: DataFrame, modes: dict[str, object]) -> DataFrame:
    """Fill columns with their most frequent value, keeping each column's type."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.withColumns({c: _fill(c, v, types[c]) for c, v in modes.items()})


def impute_labels(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Fill text columns with fixed labels."""
    return df.fillna(mapping)


def impute_coordinates(df: DataFrame, columns: tuple[str, ...] = ("geolocation_lat", "geolocation_lng")) -> DataFrame:
    """Missing coordinates become 0."""
    return df.fillna(0.0, subset=list(columns))


def normalize_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Lower-case and strip Unicode white space; NULL stays NULL."""
    return df.withColumns({c: normalize_label(c) for c in columns})


def recode_categories(df: DataFrame, mapping: dict[str, str], column: str = "product_category_name_english") -> DataFrame:
    """Strip the category name, then replace whole values per ``mapping``."""
    stripped = strip_space(column)
    recoded = stripped
    for old, new in mapping.items():
        recoded = F.when(stripped == F.lit(old), F.lit(new)).otherwise(recoded)
    return df.withColumn(column, recoded)


def coerce_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse text timestamps strictly; bad text becomes NULL.  Typed columns pass."""
    types = dict(df.dtypes)
    return df.withColumns({c: parse_timestamp(c) for c in columns if types.get(c) == "string"})


def coerce_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to numeric types; text that is no number becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def conform_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Give label and identifier columns a plain text type."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def tidy_columns(df: DataFrame) -> DataFrame:
    """Strip column names, then keep the first of each repeated name."""
    stripped = [c.strip() for c in df.columns]
    renamed = df.toDF(*[f"_c{i}" for i in range(len(stripped))])
    seen: dict[str, int] = {}
    for i, name in enumerate(stripped):
        seen.setdefault(name, i)
    return renamed.select(*[F.col(f"_c{i}").alias(name) for name, i in seen.items()])


def clean(raw: DataFrame, values: dict[str, object]) -> DataFrame:
    """Impute, normalise and recode the merge, in that order."""
    df = drop_columns(raw, ["product_category_name"])
    df = impute_median(df, {c: values.get(c) for c in PRODUCT_MEASURES})
    df = impute_labels(
        df,
        {
            "review_comment_title": NO_COMMENT,
            "review_comment_message": NO_COMMENT,
            "product_category_name_english": UNKNOWN,
            "geolocation_state": UNKNOWN,
            "geolocation_city": UNKNOWN,
        },
    )
    df = impute_mode(df, {c: values.get(c) for c in PAYMENT_COLUMNS})
    df = impute_coordinates(df)
    df = normalize_text(df, NORMALISED_LABELS)
    return recode_categories(df, CATEGORY_RECODES)


def delivery_days() -> Column:
    """Floored days from purchase to delivery to the customer."""
    return floor_days("order_purchase_timestamp", "order_delivered_customer_date")


def delivered_flag() -> Column:
    """1 when a delivery time exists (whatever the status), else 0."""
    return delivery_days().isNotNull().cast("int")


def late_delivery_flag() -> Column:
    """1 when delivered after the estimate, else 0; never NULL."""
    return F.when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), 1).otherwise(0)


def item_revenue() -> Column:
    """Price plus freight; NULL for orders without items."""
    return F.col("price") + F.col("freight_value")


def is_installment() -> Column:
    """1 when paid in more than one installment, else 0."""
    return F.when(F.col("payment_installments") > 1, 1).otherwise(0)


def payment_approval_delay() -> Column:
    """Floored days from purchase to payment approval."""
    return floor_days("order_purchase_timestamp", "order_approved_at")


def shipping_delay_days() -> Column:
    """Floored days from the shipping limit to the carrier hand-off; negative when early."""
    return floor_days("shipping_limit_date", "order_delivered_carrier_date")


def add_features(df: DataFrame) -> DataFrame:
    """Derived delivery, payment and revenue columns."""
    return df.withColumns(
        {
            "delivery_days": delivery_days(),
            "delivered_flag": delivered_flag(),
            "late_delivery_flag": late_delivery_flag(),
            "revenue": item_revenue(),
            "is_installment": is_installment(),
            "payment_approval_delay": payment_approval_delay(),
            "shipping_delay_days": shipping_delay_days(),
        }
    )


def finish(raw: DataFrame, values: dict[str, object]) -> DataFrame:
    """The 50-column master from the merge and its imputation values."""
    df = add_features(clean(raw, values))
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in MASTER])
