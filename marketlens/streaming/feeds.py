"""Streaming ingestion and running daily counts.

Sources are folders (or glob patterns) where raw Parquet files land; each job
keeps its progress in a checkpoint folder, so a stopped job restarted with
the same checkpoint neither loses nor repeats input rows.

* :func:`orders_to_table` appends parsed, normalised orders to a Parquet
  table partitioned by purchase month.  The file sink commits each
  micro-batch atomically in its own log, so readers see whole batches only.
* :func:`daily_order_status` and :func:`daily_review_scores` keep running
  counts per day.  Rows may arrive long after their day (late reviews are
  filed months after delivery) and every row must count, so no watermark
  drops late rows; the state holds one small record per day (and status),
  which grows with the calendar, not with the data.  Each micro-batch
  rewrites the complete, corrected result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import normalize_label
from marketlens.functions.timestamps import parse_timestamp, year_month
from marketlens.schemas import TIMESTAMP_COLUMNS, input_schema

ORDERS_TABLE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    *TIMESTAMP_COLUMNS["market_orders"],
    "purchase_month",
]


def read_feed(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the raw files of input ``name`` at ``source``."""
    reader = spark.readStream.schema(input_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def parse_orders(raw: DataFrame) -> DataFrame:
    """Normalise status, parse the five timestamps and add the purchase month."""
    parsed = raw.select(
        "order_id",
        "customer_id",
        normalize_label("order_status").alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in TIMESTAMP_COLUMNS["market_orders"]],
    )
    return parsed.withColumn("purchase_month", year_month("order_purchase_timestamp"))


def run_query(writer, available_now: bool) -> None:
    """Start a streaming query and wait for its end; with ``available_now`` it ends once all files are read."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()


def orders_to_table(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Append parsed orders from ``source`` to the table at ``table_path``; return the table."""
    stream = parse_orders(read_feed(spark, source, "market_orders", files_per_batch))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .partitionBy("purchase_month")
        .outputMode("append")
    )
    run_query(writer, available_now)
    schema = parse_orders(spark.createDataFrame([], input_schema("market_orders"))).schema
    return spark.read.schema(schema).parquet(table_path).select(*ORDERS_TABLE_COLUMNS)


def _rewrite_to(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def daily_order_status(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Orders per purchase day and normalised status, corrected as late rows arrive."""
    raw = read_feed(spark, source, "market_orders", files_per_batch)
    counts = raw.groupBy(
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"),
        normalize_label("order_status").alias("order_status"),
    ).agg(F.count(F.lit(1)).alias("orders"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_to(result_path))
    )
    run_query(writer, available_now)
    return spark.read.parquet(result_path).orderBy("purchase_date", "order_status")


def daily_review_scores(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Review count, score sum and mean score per review creation day."""
    raw = read_feed(spark, source, "reviews", files_per_batch)
    per_day = raw.groupBy(F.to_date(parse_timestamp("review_creation_date")).alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").cast("bigint").alias("score_sum")
    )
    writer = (
        per_day.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_to(result_path))
    )
    run_query(writer, available_now)
    return (
        spark.read.parquet(result_path)
        .withColumn("avg_score", F.try_divide(F.col("score_sum").cast("double"), F.col("reviews")))
        .orderBy("review_date")
    )
