"""Publishing a table to the session catalog and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(df: DataFrame, database: str, table: str, location: str | None = None) -> DataFrame:
    """Replace ``database.table`` with ``df`` and return (table_name, row_count) read back.

    The database is created if absent (at ``location`` when given).  The
    table is overwritten, never appended to, so publishing twice leaves one
    copy.
    """
    spark = df.sparkSession
    create = f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}"
    if location:
        create += f" LOCATION '{location}'"
    spark.sql(create)
    name = f"{_quoted(database)}.{_quoted(table)}"
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(f"{database}.{table}").alias("table_name"), "row_count"
    )


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"{_quoted(database)}.{_quoted(table)}")


def preview(df: DataFrame, leading: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows sorted by ``leading`` then every other column, NULLs first.

    A distributed ordered limit: each task keeps its best ``n`` rows.
    """
    rest = [c for c in df.columns if c not in leading]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in [*leading, *rest]]).limit(n)
