"""Figures that streams keep current: daily KPIs and visits of users.

Rows may arrive in any order, repeatedly and weeks late, and all count, so no
watermark drops any. What a stream has seen is kept in Spark's state store;
for large inputs set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB store, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import normalize_label
from marketlens.functions.timestamps import parse_timestamp
from marketlens.streaming.feeds import read_feed, run_query

PARTS = "purchase_date date, orders long, revenue decimal(22,2), points long, scores long"


def _kpi_parts(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each new row adds to the figures of its purchase date.

    A payment or review waits in the state until its order arrives, and the
    other way round. Payments and reviews are stacked before they meet the
    orders, so they never multiply each other.
    """
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast("decimal(22,2)")
    orders = orders.select("order_id", F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"), normalize_label("order_status").alias("status"))
    orders = orders.dropDuplicates(["order_id"]).where("status = 'delivered'")
    paid = payments.dropDuplicates(["order_id", "payment_sequential"])
    paid = paid.select(F.col("order_id").alias("of"), F.coalesce("payment_value", no_money).cast("decimal(22,2)").alias("revenue"), none.alias("points"), none.alias("scores"))
    scored = reviews.where("review_score is not null").dropDuplicates(["review_id", "order_id"])
    scored = scored.select(F.col("order_id").alias("of"), no_money.alias("revenue"), F.col("review_score").cast("long").alias("points"), F.lit(1).cast("long").alias("scores"))
    known = orders.join(paid.union(scored), F.col("order_id") == F.col("of")).select("purchase_date", none.alias("orders"), "revenue", "points", "scores")
    return orders.select("purchase_date", F.lit(1).cast("long").alias("orders"), no_money.alias("revenue"), none.alias("points"), none.alias("scores")).union(known)


def daily_sums(parts: DataFrame) -> DataFrame:
    """What a batch adds to each purchase date, in one partition.

    The sums are moved there once they are made: a task that itself sums all
    partitions holds the memory of each until it ends.
    """
    sums = parts.groupBy("purchase_date").agg(*(F.sum(c).alias(c) for c in ("orders", "revenue", "points", "scores")))
    return sums.withColumn("revenue", F.col("revenue").cast("decimal(22,2)")).repartition(1)


def live_kpis(spark: SparkSession, path: str) -> DataFrame:
    """(purchase_date, orders, revenue, avg_review_score) as of the last batch written to ``path``."""
    totals = spark.read.schema(PARTS + ", batch long").parquet(path).groupBy("purchase_date")
    totals = totals.agg(*(F.sum(c).alias(c) for c in ("orders", "revenue", "points", "scores")))
    return totals.select("purchase_date", "orders", F.col("revenue").cast("decimal(22,2)").alias("revenue"), F.try_divide("points", "scores").alias("avg_review_score"))


def stream_kpis(spark: SparkSession, sources: dict[str, str], path: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep orders, revenue and mean review score of delivered orders per purchase date in ``path``.

    ``sources`` names where the files of ``market_orders``, ``payments`` and
    ``reviews`` land. Every batch writes what it adds to each date into a
    folder of its own, by its number: a batch that is repeated after a failure
    replaces its folder, so nothing counts twice. The figures are the sums over
    all batches (see :func:`live_kpis`), a few rows for each date.
    """
    parts = _kpi_parts(*(read_feed(spark, sources[name], name, files_per_batch) for name in ("market_orders", "payments", "reviews")))

    def write(batch: DataFrame, number: int) -> None:
        daily_sums(batch).write.mode("overwrite").parquet(f"{path}/batch={number}")

    run_query(parts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)
    return live_kpis(spark, path)


EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"


def stream_visits(spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True, pause: str = "30 minutes") -> DataFrame:
    """(user_id, visit_start, visit_end, events, purchases) of each visit, kept current in ``path``.

    A visit goes on while each event comes at most ``pause`` after the one
    before. A late event extends a visit, joins two or opens a new one, and
    repeated rows change nothing. Events without a user or a time belong to no
    visit. Every batch replaces the whole result.
    """
    reader = spark.readStream.schema(EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(source).where("user_id is not null and ts is not null")
    ids = lambda of: F.size(F.collect_set(of)).cast("long")
    visits = events.groupBy("user_id", F.session_window("ts", pause)).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), ids("event_id").alias("events"), ids(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchases")
    )
    writer = visits.drop("session_window").writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    run_query(writer.foreachBatch(lambda batch, _: batch.write.mode("overwrite").parquet(path)), available_now)
    return spark.read.parquet(path)
