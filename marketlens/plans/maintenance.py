"""Keeping the stored master current, and storing it compactly.

The durable form of the master is the merged table before cleaning (one row
per order x item x payment x review); the cleaned master is derived from it.
An upsert replaces every merged row of each order in a batch and re-derives
the master, because medians and modes are taken over the whole table and may
change with any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.master import finish, imputation_values, merge_inputs
from marketlens.sources.inputs import type_input

ORDER_TABLES = ("order_items", "payments", "reviews")


def inputs_for_orders(raw_inputs: dict[str, DataFrame], orders: DataFrame) -> dict[str, DataFrame]:
    """The inputs restricted to ``orders``: their buyer, item, payment and review rows.

    Catalogue tables (products, sellers, translations, geolocation) are kept whole.
    """
    ids = orders.select("order_id").distinct()
    buyers = orders.select("customer_id").distinct()
    part = dict(raw_inputs)
    part["market_orders"] = orders
    part["market_customers"] = raw_inputs["market_customers"].join(buyers, "customer_id", "left_semi")
    for name in ORDER_TABLES:
        part[name] = raw_inputs[name].join(ids, "order_id", "left_semi")
    return part


def upsert_orders(stored_merge: DataFrame, batch_merge: DataFrame) -> DataFrame:
    """Replace every stored merged row of each order in the batch by the batch's rows.

    Applying the same batch twice gives the same table.
    """
    touched = batch_merge.select("order_id").distinct()
    kept = stored_merge.join(touched, "order_id", "left_anti")
    return kept.unionByName(batch_merge)


def master_from_merge(merged: DataFrame) -> DataFrame:
    """Re-derive the cleaned master from a merged table (imputation values recomputed)."""
    return finish(merged, imputation_values(merged))


def merge_for_orders(raw_inputs: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """The typed merge of ``orders`` (raw text rows) with their own buyer, item, payment and review rows."""
    part = inputs_for_orders(raw_inputs, orders)
    return merge_inputs({name: type_input(df, name) for name, df in part.items()})


# Columns narrowed to the smallest integer type holding their values.
INTEGER_SET = [
    "customer_zip_code_prefix",
    "order_item_id",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "seller_zip_code_prefix",
    "payment_sequential",
    "payment_installments",
    "review_score",
    "delivery_days",
]

# Measures stored as 32-bit floats when asked for (lossy).
FLOAT_SET = [
    "price",
    "freight_value",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "payment_value",
    "geolocation_lat",
    "geolocation_lng",
]

_INT_RANGES = [("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1)]


def narrow_types(m: DataFrame, floats: bool = False) -> tuple[DataFrame, DataFrame]:
    """The master with narrowed column types, and a report per listed column.

    One aggregation finds each integer-set column's range and whether all its
    values are whole (30 numbers, brought to the driver to choose the types).
    Float-set columns become 32-bit floats only when ``floats`` is true; the
    report counts their values that change.
    """
    types = {f.name: f.dataType for f in m.schema.fields}
    aggs = []
    for c in INTEGER_SET:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.count_if(x != F.floor(x)).alias(f"{c}__frac"),
        ]
    stats = m.agg(*aggs).collect()[0]
    chosen: dict[str, str] = {}
    for c in INTEGER_SET:
        lo, hi, frac = stats[f"{c}__min"], stats[f"{c}__max"], stats[f"{c}__frac"]
        if frac:
            chosen[c] = types[c].simpleString()
            continue
        chosen[c] = "bigint"
        if lo is None:
            chosen[c] = "tinyint"
            continue
        for name, a, b in _INT_RANGES:
            if a <= lo and hi <= b:
                chosen[c] = name
                break
    out = m.withColumns({c: F.col(c).cast(t) for c, t in chosen.items()})
    if floats:
        out = out.withColumns({c: F.col(c).cast("float") for c in FLOAT_SET})
    def entry(name: str, dtype: str, changed) -> object:
        return F.struct(
            F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"), changed.cast("bigint").alias("changed_values")
        )

    rows = [entry(c, t, F.lit(0)) for c, t in chosen.items()]
    if floats:
        # A value changes when its 32-bit float is not numerically equal to it.
        changed = [
            F.count_if(F.col(c).cast("double") != F.col(c).cast("float").cast("double")).alias(c) for c in FLOAT_SET
        ]
        rows += [entry(c, "float", F.col(c)) for c in FLOAT_SET]
        report = m.agg(*changed).select(F.inline(F.array(*rows)))
    else:
        rows += [entry(c, types[c].simpleString(), F.lit(0)) for c in FLOAT_SET]
        report = m.agg(F.count(F.lit(1)).alias("_rows")).select(F.inline(F.array(*rows)))
    return out, report
