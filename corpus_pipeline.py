"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept and returns those
that it keeps; the last one returns them with the epoch they are read in.
Stages are written to the shared checkpoint folder, so a lost executor never
costs more than one stage.

Null texts count as empty. Rows without an id are judged by quality and mixed
like others, but never dropped as copies or for what they hold. Columns beside
``doc_id``, ``text``, ``lang`` and ``source`` are passed on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import quality, queries
from marketlens.llm.decontamination import contaminated
from marketlens.llm.exact_duplicates import exact_duplicates, normalised
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.tables import read, stored
from marketlens.operators.joins import broadcast_if_small


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``dropped``."""
    dropped = broadcast_if_small(stored(dropped.distinct().toDF("dropped_id"), name))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from all labels."""
    labelled = read(spark, folder, "labels").selectExpr("doc_id as id", "quality as label")
    weights = quality.learn(labelled, docs.selectExpr("doc_id as id", "text"))
    return docs.where(quality.score(docs["text"], weights) >= 0.5)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the greatest id; of rows that repeat it, one."""
    found = stored(exact_duplicates(docs), "equal_texts")
    kept = without(docs, found.where(~F.col("kept")).select("doc_id"), "copies")
    again = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = stored(again, "repeated_rows")
    if again.isEmpty():
        return kept
    once = kept.join(broadcast_if_small(again), "doc_id", "left_semi").withColumn("same_text", normalised(F.col("text")))
    return without(kept, again, "repeated_ids").unionByName(once.dropDuplicates(["doc_id", "same_text"]).drop("same_text"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the least id."""
    return without(docs, near_duplicates(docs).where("doc_id != class_id").select("doc_id"), "near_copies")


def free_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, contaminated(docs, read(spark, folder, "benchmark")).select("doc_id"), "contaminated")


def training_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many tokens as are left, in the target shares of domains, languages and sources."""
    return queries.mixed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good_quality", good_quality),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("free_of_benchmark", free_of_benchmark),
    ("training_mix", training_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, from the folder's documents to the training mix."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
