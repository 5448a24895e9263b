"""Declared schemas of the nine raw inputs, the merged table and the master.

Inputs are read by column name and cast to these types; text timestamps are
kept as text at read time and parsed by :mod:`marketlens.functions.timestamps`.
The spellings ``product_name_lenght`` and ``product_description_lenght`` are
part of the input format and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TS = TimestampNTZType()
STR = StringType()
INT = IntegerType()
DBL = DoubleType()
LONG = LongType()

# Raw inputs as the loading jobs receive them.  Timestamp columns are text.
INPUTS: dict[str, list[tuple[str, DataType]]] = {
    "market_orders": [
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", STR),
        ("order_approved_at", STR),
        ("order_delivered_carrier_date", STR),
        ("order_delivered_customer_date", STR),
        ("order_estimated_delivery_date", STR),
    ],
    "market_customers": [
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STR),
        ("customer_state", STR),
    ],
    "order_items": [
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", STR),
        ("price", MONEY),
        ("freight_value", MONEY),
    ],
    "products": [
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", DBL),
        ("product_length_cm", DBL),
        ("product_height_cm", DBL),
        ("product_width_cm", DBL),
    ],
    "sellers": [
        ("seller_id", STR),
        ("seller_zip_code_prefix", INT),
        ("seller_city", STR),
        ("seller_state", STR),
    ],
    "payments": [
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ],
    "reviews": [
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", STR),
        ("review_answer_timestamp", STR),
    ],
    "category_translation": [
        ("product_category_name", STR),
        ("product_category_name_english", STR),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", INT),
        ("geolocation_lat", DBL),
        ("geolocation_lng", DBL),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ],
}

# The eight text timestamp columns, by input.
TIMESTAMP_COLUMNS: dict[str, list[str]] = {
    "market_orders": [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": ["shipping_limit_date"],
    "reviews": ["review_creation_date", "review_answer_timestamp"],
}

# Short names used in code for the nine inputs.
INPUT_NAMES = list(INPUTS)

# The merged table before cleaning: 44 columns, timestamps parsed.
RAW_MERGE: list[tuple[str, DataType]] = [
    ("order_id", STR),
    ("customer_id", STR),
    ("order_status", STR),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
    ("customer_unique_id", STR),
    ("customer_zip_code_prefix", INT),
    ("customer_city", STR),
    ("customer_state", STR),
    ("order_item_id", INT),
    ("product_id", STR),
    ("seller_id", STR),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
    ("product_category_name", STR),
    ("product_name_lenght", INT),
    ("product_description_lenght", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", DBL),
    ("product_length_cm", DBL),
    ("product_height_cm", DBL),
    ("product_width_cm", DBL),
    ("seller_zip_code_prefix", INT),
    ("seller_city", STR),
    ("seller_state", STR),
    ("payment_sequential", INT),
    ("payment_type", STR),
    ("payment_installments", INT),
    ("payment_value", MONEY),
    ("review_id", STR),
    ("review_score", INT),
    ("review_comment_title", STR),
    ("review_comment_message", STR),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
    ("product_category_name_english", STR),
    ("geolocation_state", STR),
    ("geolocation_city", STR),
    ("geolocation_lat", DBL),
    ("geolocation_lng", DBL),
]

# The cleaned master: 50 columns in this order.
MASTER: list[tuple[str, DataType]] = [
    ("order_id", STR),
    ("customer_id", STR),
    ("order_status", STR),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
    ("customer_unique_id", STR),
    ("customer_zip_code_prefix", INT),
    ("customer_city", STR),
    ("customer_state", STR),
    ("order_item_id", INT),
    ("product_id", STR),
    ("seller_id", STR),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
    ("product_name_lenght", DBL),
    ("product_description_lenght", DBL),
    ("product_photos_qty", DBL),
    ("product_weight_g", DBL),
    ("product_length_cm", DBL),
    ("product_height_cm", DBL),
    ("product_width_cm", DBL),
    ("seller_zip_code_prefix", INT),
    ("seller_city", STR),
    ("seller_state", STR),
    ("payment_sequential", INT),
    ("payment_type", STR),
    ("payment_installments", INT),
    ("payment_value", MONEY),
    ("review_id", STR),
    ("review_score", INT),
    ("review_comment_title", STR),
    ("review_comment_message", STR),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
    ("product_category_name_english", STR),
    ("geolocation_state", STR),
    ("geolocation_city", STR),
    ("geolocation_lat", DBL),
    ("geolocation_lng", DBL),
    ("delivery_days", LONG),
    ("delivered_flag", INT),
    ("late_delivery_flag", INT),
    ("revenue", DecimalType(13, 2)),
    ("is_installment", INT),
    ("payment_approval_delay", LONG),
    ("shipping_delay_days", LONG),
]

MASTER_COLUMNS = [name for name, _ in MASTER]
RAW_MERGE_COLUMNS = [name for name, _ in RAW_MERGE]

# Seven product measures filled with their median over master rows.
PRODUCT_MEASURES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]

# Four payment columns filled with their most frequent value over master rows.
PAYMENT_COLUMNS = ["payment_sequential", "payment_type", "payment_installments", "payment_value"]

# Nine numeric measures profiled by the exploration tables.
MEASURES = [
    "price",
    "freight_value",
    "payment_value",
    "payment_installments",
    "delivery_days",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


def struct_of(columns: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in columns])


def master_schema() -> StructType:
    return struct_of(MASTER)


def input_schema(name: str, text_timestamps: bool = True) -> StructType:
    """Schema of one raw input; timestamps as text or already parsed."""
    cols = INPUTS[name]
    if not text_timestamps:
        ts = set(TIMESTAMP_COLUMNS.get(name, []))
        cols = [(n, TS if n in ts else t) for n, t in cols]
    return struct_of(cols)
