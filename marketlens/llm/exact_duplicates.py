"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then if their first characters
are. Only documents that share both with another one have their full text
hashed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.url_filter import bloom_filter
from marketlens.operators.joins import broadcast_if_small

#: Characters at the start of a text that the second step compares.
PREFIX = 256


def normalised(text: Column) -> Column:
    """Text in which equal documents are identical: A-Z lower-cased, null as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def _shared(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The rows whose keys occur more than once."""
    groups = rows.groupBy(*keys).count().where("count > 1").drop("count")
    return rows.join(broadcast_if_small(stored(groups, name)), keys, "left_semi")


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", also: Mapping[str, Column] | None = None) -> DataFrame:
    """(id, keep_id, group_size, kept, and what ``also`` names): one row for each row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; null
    counts as empty. Of equal texts the one with the greatest id is kept.
    Rows that repeat an id share its fate and each count in ``group_size``; a
    null id is kept only where its whole group has none. ``also`` names
    further columns of the result, computed from the same row of ``docs``.
    """
    also = also or {}
    docs = docs.select(F.col(id).alias("id"), normalised(F.col(text)).alias("text"), F.struct(F.lit(0), *(c.alias(name) for name, c in also.items())).alias("also"))
    rows = stored(docs.select("id", F.octet_length("text").alias("length"), F.xxhash64(F.substring("text", 1, PREFIX)).alias("prefix"), "also"), "lengths")
    alike = _shared(_shared(rows.drop("also"), ["length"], "same_length"), ["length", "prefix"], "same_prefix")
    ids = stored(alike.select("id").where("id is not null").distinct(), "alike")
    # A filter of the ids tells which texts to hash where they lie; only hashes move to meet the ids themselves.
    near = docs.where(bloom_filter(ids.select(F.col("id").alias("key")), 0, ids.count()).may_hold(F.col("id")))
    full = near.select("id", F.sha2("text", 256).alias("full")).join(broadcast_if_small(ids), "id", "left_semi")
    full = stored(full.union(docs.where("id is null").select("id", F.sha2("text", 256))), "full_hashes")
    groups = full.groupBy("full").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "groups")
    members = full.join(broadcast_if_small(groups), "full").groupBy("id").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    found = rows.join(members, rows["id"].eqNullSafe(members["id"]), "left").select(
        rows["id"], F.coalesce("keep_id", rows["id"]).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "also"
    )
    kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.select(F.col("id").alias(id), "keep_id", "group_size", kept, *(F.col(f"also.{name}") for name in also))
