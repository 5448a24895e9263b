"""Audit of the keys that link the nine inputs, run before they are merged."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Link(NamedTuple):
    """Columns of a child input that must name a row of the parent input."""

    child: str
    parent: str
    keys: tuple[str, ...]
    parent_keys: tuple[str, ...]


LINKS = [
    Link("market_orders", "market_customers", ("customer_id",), ("customer_id",)),
    Link("order_items", "market_orders", ("order_id",), ("order_id",)),
    Link("order_items", "products", ("product_id",), ("product_id",)),
    Link("order_items", "sellers", ("seller_id",), ("seller_id",)),
    Link("payments", "market_orders", ("order_id",), ("order_id",)),
    Link("reviews", "market_orders", ("order_id",), ("order_id",)),
    Link("products", "category_translation", ("product_category_name",), ("product_category_name",)),
    Link("market_customers", "geolocation", ("customer_state", "customer_city"), ("geolocation_state", "geolocation_city")),
]


def _named(link: Link) -> list:
    return [F.lit(link.child).alias("child_table"), F.lit(link.parent).alias("parent_table")]


def unmatched_rows(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """(child_table, parent_table, key, row) of every child row whose complete key no parent row has.

    ``row`` is the whole child row as JSON, so rows of all inputs fit one
    table. A row that breaks several links appears once for each. Keys compare
    exactly as stored.
    """

    def broken(link: Link) -> DataFrame:
        child = inputs[link.child].select(F.array(*link.keys).alias("key"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"), *link.keys)
        parent = inputs[link.parent].select(*(F.col(c).alias(f"parent_{c}") for c in link.parent_keys))
        same = [child[c] == parent[f"parent_{p}"] for c, p in zip(link.keys, link.parent_keys)]
        return child.dropna(subset=list(link.keys)).join(parent, same, "left_anti").select(*_named(link), "key", "row")

    return reduce(DataFrame.unionByName, map(broken, LINKS))


def link_audit(inputs: Mapping[str, DataFrame], unmatched: DataFrame) -> DataFrame:
    """Per link, the child rows, those with a null in the key, and the rows and distinct keys in ``unmatched``."""

    def sizes(link: Link) -> DataFrame:
        missing = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in link.keys))
        return inputs[link.child].agg(F.count("*").alias("child_rows"), F.count_if(missing).alias("null_keys")).select(*_named(link), "*")

    names = ["child_table", "parent_table"]
    per_key = unmatched.groupBy(*names, "key").agg(F.count("*").alias("rows"))
    found = per_key.groupBy(*names).agg(F.sum("rows").alias("unmatched_rows"), F.count("*").alias("unmatched_keys"))
    return reduce(DataFrame.unionByName, map(sizes, LINKS)).join(found, names, "left").fillna(0, ["unmatched_rows", "unmatched_keys"])
