"""Products to recommend, from what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.store import write_table
from marketlens.session import new_path


def bought_together(items: DataFrame) -> DataFrame:
    """(product, item, together, orders): how many orders hold both products, and how many hold ``item``."""
    baskets = items.where("order_id is not null and product_id is not null").groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    pairs = baskets.where(F.size("products") > 1).select("products", F.explode("products").alias("product"))
    pairs = pairs.select("product", F.explode("products").alias("item")).where("product != item")
    pairs = pairs.groupBy("product", "item").agg(F.count("*").alias("together"))
    orders = baskets.select(F.explode("products").alias("item")).groupBy("item").agg(F.count("*").alias("orders"))
    return pairs.join(broadcast_if_small(orders), "item").select("product", "item", "together", "orders")


def _first(by: str) -> Column:
    """The place of a row among those with its ``by``: highest score, then most orders, then least id."""
    return F.row_number().over(W.partitionBy(by).orderBy(F.desc("score"), F.desc("orders"), "item"))


def _from_best_partners(bought: DataFrame, partners: DataFrame, most: int, depth: int) -> DataFrame:
    """(person, item, score, orders, exact, settled): who may be among a person's ``most`` best, from the ``depth`` best partners of each product.

    A product's partners beyond ``depth`` add at most as much as the first of
    them, the rest. So an item's score lies between what it has here and that
    plus the rests of the products where it was not seen; ``exact`` tells that
    both are the same. Items that cannot reach the last of the best are left out.

    An item not seen at all has at most the sum of the rests. If one product
    alone has more partners, its best are ahead of that item anyway. Otherwise
    the last of the best must be ahead of the sum, or the person is not
    ``settled`` and has one row that only tells so. Nobody may have bought more
    than ``depth - most`` products.
    """
    rest = partners.where(F.col("position") == depth + 1).select("product", F.col("score").alias("rest"), F.col("orders").alias("rest_orders"))
    bought = bought.join(broadcast_if_small(rest), "product", "left")
    limits = bought.groupBy("person").agg(F.sum(F.coalesce("rest", F.lit(0))).alias("rests"), F.count("rest").alias("cut"), F.min("rest_orders").alias("rest_orders"))

    near = partners.where(F.col("position") <= depth).select("product", "item", "score", "orders")
    seen = bought.join(broadcast_if_small(near), "product").select("person", "item", "score", (F.col("score") - F.coalesce("rest", F.lit(0))).alias("above"), "orders")
    none = F.lit(None).cast("long")
    has = bought.select("person", F.col("product").alias("item"), none.alias("score"), none.alias("above"), none.alias("orders"))
    seen = seen.union(has).repartition("person").groupBy("person", "item").agg(
        F.sum("score").alias("score"), F.sum("above").alias("above"), F.max("orders").alias("orders"), F.bool_or(F.col("score").isNull()).alias("has")
    )
    seen = seen.where("not has").join(limits, "person")

    order = W.partitionBy("person").orderBy(F.desc("score"), F.desc("orders"), "item")
    last = F.nth_value(F.struct("score", "orders"), most).over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    seen = seen.select("*", last.alias("last"), F.row_number().over(order).alias("position"), (F.col("above") + F.col("rests")).alias("limit"))
    seen = seen.withColumn("settled", (F.col("cut") <= 1) | F.coalesce(F.col("last") > F.struct("rests", "rest_orders"), F.lit(False)))
    kept = F.when(F.col("settled"), F.coalesce(F.col("limit") >= F.col("last.score"), F.lit(True))).otherwise(F.col("position") == 1)
    return seen.where(kept).select("person", "item", "score", "orders", (F.col("limit") == F.col("score")).alias("exact"), "settled")


def recommendations(orders: DataFrame, customers: DataFrame, items: DataFrame, most: int = 5, depth: int = 40) -> DataFrame:
    """(customer_unique_id, position, product_id, score): up to ``most`` products for each person.

    A product scores the number of orders that hold it together with one that
    the person has bought, added up over all of those. Products that the person
    has are left out. Ties go to the product in more orders, then to the lesser id.

    Most persons have bought one product. Theirs are that product's best
    partners, which are found once for each product. For the others, the
    ``depth`` best partners of each product nearly always tell which products
    can be among the best, and only those are looked up in full. All partners
    are added up for the few persons where they do not tell, or who have bought
    very many products. So the rows grow with the persons, not with the number
    of partners of popular products, and the result is exact for any ``depth``.
    """
    spark = items.sparkSession
    partners = bought_together(items).withColumnRenamed("together", "score")
    partners = write_table(partners.withColumn("position", _first("product")), new_path(spark, "bought-together"))

    people = customers.where("customer_unique_id is not null").select("customer_id", F.col("customer_unique_id").alias("person")).distinct()
    bought = items.select("order_id", F.col("product_id").alias("product")).where("product is not null").distinct()
    bought = bought.join(orders.select("order_id", "customer_id").distinct(), "order_id").join(people, "customer_id").select("person", "product")
    bought = bought.repartition("person").distinct().withColumn("number", F.count("*").over(W.partitionBy("person")))
    bought = write_table(bought, new_path(spark, "bought-products"))
    several = bought.where("number > 1").select("person", "product")

    first = partners.where(F.col("position") <= most)
    single = bought.where("number = 1").join(broadcast_if_small(first), "product").select("person", "position", "item", "score")

    few = bought.where((F.col("number") > 1) & (F.col("number") <= depth - most)).select("person", "product")
    found = write_table(_from_best_partners(few, partners, most, depth), new_path(spark, "likely-products"))
    settled = found.where("settled")
    scores = partners.select("product", "item", F.col("score").alias("together"))
    looked_up = settled.where("not exact").select("person", "item", "orders").join(several, "person").join(scores, ["product", "item"])
    looked_up = looked_up.groupBy("person", "item").agg(F.sum("together").alias("score"), F.max("orders").alias("orders"))

    others = found.where("not settled").select("person").union(bought.where((F.col("number") > 1) & (F.col("number") > depth - most)).select("person").distinct())
    others = several.join(others, "person")
    in_full = others.join(broadcast_if_small(partners.drop("position")), "product").groupBy("person", "item").agg(F.sum("score").alias("score"), F.max("orders").alias("orders"))
    in_full = in_full.join(others.withColumnRenamed("product", "item"), ["person", "item"], "left_anti")

    columns = ["person", "item", "score", "orders"]
    best = settled.where("exact").select(*columns).union(looked_up.select(*columns)).union(in_full.select(*columns))
    best = best.withColumn("position", _first("person")).where(F.col("position") <= most)
    return single.union(best.select("person", "position", "item", "score")).select(F.col("person").alias("customer_unique_id"), "position", F.col("item").alias("product_id"), "score")
