"""Writing to and reading from a relational database over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is read from code or the environment.  Writes are batched
and the number of concurrent connections is capped by repartitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_replace(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 500,
    connections: int | None = None,
) -> None:
    """Replace ``table`` with ``df``: missing values become SQL NULL.

    ``connections`` caps how many tasks write at once (one connection each).
    """
    out = df.repartition(connections) if connections else df
    (
        out.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("truncate", "false")
        .jdbc(url, table, properties=properties)
    )


def jdbc_sample(spark: SparkSession, url: str, table: str, properties: dict[str, str], n: int = 5) -> DataFrame:
    """A few rows of ``table`` read back for inspection."""
    return spark.read.jdbc(url, table, properties=properties).limit(n)
