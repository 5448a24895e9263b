"""How likely a new order is to arrive after its promised date.

A logistic regression learns from orders whose delivery is known. All it looks
at is known when an order comes in, so new orders can be scored at once. The
trained pipeline is stored with Spark ML's own format.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import normalize_label
from marketlens.operators.joins import broadcast_if_small

FEATURES = ["promised_days", "items", "sellers", "freight", "price", "weight", "volume", "near_seller", "busy_season"]


def late() -> Column:
    """1 if the order came after its estimated date, 0 if not, NULL if either time is missing."""
    return (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("int")


def known_at_purchase(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """(order_id, at, late, FEATURES) of each order with a purchase time."""
    state = lambda rows, kind: rows.groupBy(f"{kind}_id").agg(F.max(normalize_label(f"{kind}_state")).alias(f"{kind}_state"))
    size = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    products = products.select("product_id", F.col("product_weight_g").alias("g"), size.alias("cm3"))
    items = items.dropDuplicates(["order_id", "order_item_id"]).join(broadcast_if_small(products), "product_id", "left")
    items = items.join(broadcast_if_small(state(sellers, "seller")), "seller_id", "left")
    total = lambda c, name: F.sum(c).cast("double").alias(name)
    baskets = items.groupBy("order_id").agg(
        F.count("*").cast("double").alias("items"),
        F.size(F.collect_set("seller_id")).cast("double").alias("sellers"),
        total("freight_value", "freight"),
        total("price", "price"),
        total("g", "weight"),
        total("cm3", "volume"),
        F.collect_set("seller_state").alias("states"),
    )
    rows = orders.where("order_purchase_timestamp is not null").join(state(customers, "customer"), "customer_id", "left").join(baskets, "order_id", "left")
    near = F.coalesce(F.array_contains("states", F.coalesce("customer_state", F.lit(""))), F.lit(False))
    promised = F.timestamp_diff("HOUR", F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")) / 24
    return rows.select(
        "order_id",
        F.col("order_purchase_timestamp").alias("at"),
        late().alias("late"),
        promised.alias("promised_days"),
        *FEATURES[1:-2],
        near.cast("double").alias("near_seller"),
        F.month("order_purchase_timestamp").isin(11, 12).cast("double").alias("busy_season"),
    )


def train(rows: DataFrame) -> PipelineModel:
    """A pipeline that turns rows of :func:`known_at_purchase` into risks; learns from those with known ``late``."""
    filled = [f"{c}_filled" for c in FEATURES]
    steps = [
        Imputer(inputCols=FEATURES, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="vector"),
        StandardScaler(inputCol="vector", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="late", regParam=0.001),
    ]
    return Pipeline(stages=steps).fit(rows.where("late is not null"))


def late_delivery_risk(rows: DataFrame, since: str, model_path: str) -> DataFrame:
    """(order_id, late_risk, late) of the orders bought from ``since`` on.

    The model learns from earlier orders alone and is stored at ``model_path``,
    where :class:`PipelineModel` can load it to score further orders. Without
    earlier orders of known lateness the risk is 0.5.
    """
    before = F.col("at") < F.lit(since).cast("timestamp_ntz")
    past, new = rows.where(before & F.col("late").isNotNull()), rows.where(~before)
    if past.isEmpty():
        return new.select("order_id", F.lit(0.5).alias("late_risk"), "late")
    train(past).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(new)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_risk"), "late")
