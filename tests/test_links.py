"""Audit of the links between the inputs, on hand-computed rows and on real inputs."""

from __future__ import annotations

import json

from marketlens import jobs
from marketlens.plans.links import LINKS, link_audit, unmatched_rows


def made_up_inputs(spark):
    rows = {
        "market_orders": ("order_id string, customer_id string", [("a", "1"), ("b", "2"), ("b", "2"), ("c", None), ("d", "2")]),
        "market_customers": ("customer_id string, customer_state string, customer_city string", [("1", "SP", "x"), ("1", "SP", "X"), ("3", "SP", None)]),
        "order_items": ("order_id string, product_id string, seller_id string", [("a", "p", "s"), ("z", "P", "s"), ("z", None, "s ")]),
        "products": ("product_id string, product_category_name string", [("p", "toys"), ("q", None)]),
        "sellers": ("seller_id string", [("s",)]),
        "payments": ("order_id string", []),
        "reviews": ("order_id string", [("y",), ("x",), ("a",)]),
        "category_translation": ("product_category_name string", [("toys",), ("toys",)]),
        "geolocation": ("geolocation_state string, geolocation_city string", [("SP", "x"), ("RJ", "X"), (None, None)]),
    }
    return {name: spark.createDataFrame(values, schema) for name, (schema, values) in rows.items()}


def test_links_of_hand_made_rows(spark):
    inputs = made_up_inputs(spark)
    unmatched = unmatched_rows(inputs)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in link_audit(inputs, unmatched).collect()} == {
        ("market_orders", "market_customers"): (5, 1, 3, 1),
        ("order_items", "market_orders"): (3, 0, 2, 1),
        ("order_items", "products"): (3, 1, 1, 1),
        ("order_items", "sellers"): (3, 0, 1, 1),
        ("payments", "market_orders"): (0, 0, 0, 0),
        ("reviews", "market_orders"): (3, 0, 2, 2),
        ("products", "category_translation"): (2, 1, 0, 0),
        ("market_customers", "geolocation"): (3, 1, 1, 1),
    }
    row = unmatched.where("parent_table = 'products'").first()
    assert (row.key, json.loads(row.row)) == (["P"], {"order_id": "z", "product_id": "P", "seller_id": "s"})


def test_links_of_real_inputs(spark, small_dir, duck):
    got = {(r.child_table, r.parent_table): tuple(r)[2:] for r in jobs.input_link_audit(spark, small_dir).collect()}
    assert len(got) == len(LINKS)
    for link in LINKS:
        key, parent = ", ".join(link.keys), ", ".join(link.parent_keys)
        no_null = " and ".join(f"{c} is not null" for c in link.keys)
        same = " and ".join(f"c.{c} = p.{p}" for c, p in zip(link.keys, link.parent_keys))
        lost = f"(select {key} from {link.child} c where {no_null} and not exists (select {parent} from {link.parent} p where {same}))"
        want = duck.execute(
            f"select (select count(*) from {link.child}), (select count(*) from {link.child} where not ({no_null})), "
            f"(select count(*) from {lost}), (select count(*) from (select distinct * from {lost}))"
        ).fetchall()[0]
        assert got[link.child, link.parent] == want, link
