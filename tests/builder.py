"""Tiny input folders built inside tests.

Every value here is made up for the tests.  Tables not given are written
empty; rows are dicts with the raw input column names, timestamps as text.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

from marketlens.schemas import INPUT_NAMES, INPUTS, input_schema

DEFAULTS = {
    "market_orders": {
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2022-01-10 10:00:00",
        "order_approved_at": "2022-01-10 12:00:00",
        "order_delivered_carrier_date": "2022-01-12 09:00:00",
        "order_delivered_customer_date": "2022-01-15 10:00:00",
        "order_estimated_delivery_date": "2022-01-20 00:00:00",
    },
    "market_customers": {"customer_unique_id": "u1", "customer_zip_code_prefix": 1000, "customer_city": "campinas", "customer_state": "SP"},
    "order_items": {"order_item_id": 1, "product_id": "p1", "seller_id": "s1", "shipping_limit_date": "2022-01-12 10:00:00", "price": "10.00", "freight_value": "1.00"},
    "products": {"product_category_name": "cama", "product_name_lenght": 10, "product_description_lenght": 100, "product_photos_qty": 1, "product_weight_g": 100.0, "product_length_cm": 10.0, "product_height_cm": 10.0, "product_width_cm": 10.0},
    "sellers": {"seller_zip_code_prefix": 2000, "seller_city": "sao paulo", "seller_state": "SP"},
    "payments": {"payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 1, "payment_value": "11.00"},
    "reviews": {"review_score": 5, "review_comment_title": None, "review_comment_message": None, "review_creation_date": "2022-01-16 00:00:00", "review_answer_timestamp": "2022-01-17 10:00:00"},
    "category_translation": {},
    "geolocation": {},
}

MONEY = {"price", "freight_value", "payment_value"}


def write_inputs(spark, **tables) -> str:
    """Write the nine inputs to a fresh folder and return its path."""
    folder = tempfile.mkdtemp(prefix="marketlens-inputs-")
    for name in INPUT_NAMES:
        rows = []
        for given in tables.get(name, []):
            row = {**DEFAULTS[name], **given}
            values = []
            for col, _ in INPUTS[name]:
                v = row.get(col)
                if col in MONEY and v is not None:
                    v = Decimal(str(v))
                values.append(v)
            rows.append(tuple(values))
        spark.createDataFrame(rows, input_schema(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def order(order_id, **kw):
    return {"order_id": order_id, **kw}


def customer(customer_id="c1", **kw):
    return {"customer_id": customer_id, **kw}


def item(order_id, **kw):
    return {"order_id": order_id, **kw}


def payment(order_id, **kw):
    return {"order_id": order_id, **kw}


def review(order_id, review_id=None, **kw):
    return {"order_id": order_id, "review_id": review_id or f"r-{order_id}-{kw.get('review_score', 5)}", **kw}


def product(product_id="p1", **kw):
    return {"product_id": product_id, **kw}


def seller(seller_id="s1", **kw):
    return {"seller_id": seller_id, **kw}
