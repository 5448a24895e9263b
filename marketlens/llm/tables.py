"""Reading inputs and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.session import new_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    A lost executor then costs a reread instead of the steps before, and a
    join with the result shuffles both of its sides, so that adaptive
    execution can split a hot key.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``ids``.

    Where the ids can be broadcast, the other texts never leave the scan.
    """
    return docs.join(broadcast_if_small(stored(ids.select("id").distinct(), "ids")), "id", "left_semi")


def training_rows(labelled: DataFrame, docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents, chosen by a hash of their id.

    ``labelled`` has ``id`` and ``label``, ``docs`` has ``id`` and ``text``.
    Only ids are sorted; texts are read for the chosen rows alone.
    """
    chosen = (
        labelled.where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most)
    )
    return docs.where("text is not null").join(F.broadcast(chosen), "id").select("id", "text", "label")
