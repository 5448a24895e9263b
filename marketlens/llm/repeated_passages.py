"""Passages that several documents share, by the hashes of their runs of words.

A word is in a shared passage when some run of the least length around it is
in another document too. Hashing every run of every document would take more
room than the texts, so minimisers come first: positions whose next words have
the least hash nearby. Equal runs choose equal positions, and every run has
one. Only runs around positions that documents share are hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.hashing import BASE, U64, Words, folded, mix, pieces, words
from marketlens.llm.tables import only, stored
from marketlens.operators.joins import broadcast_if_small

#: Runs of words among which the least is kept; a power of 2.
NEARBY = 32


def _over_nearby(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each value and the NEARBY - 1 after it."""
    step = 1
    while step < NEARBY:
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        step *= 2
    return values


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    runs = np.zeros(max(0, len(hashes) - size + 1), U64)
    for i in range(size):
        runs = runs * U64(BASE) + hashes[i : i + len(runs)]
    return mix(runs)


def minimisers(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Chosen positions in a row of texts, and the hash of the ``size`` words from each."""
    runs = run_hashes(hashes, size) | U64(1)
    least = _over_nearby(runs, np.minimum)
    if not len(least):
        return np.zeros(0, np.int64), runs[:0]
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
    least = np.where(np.arange(len(least)) + NEARBY + size - 1 <= ends, least, U64(0))  # only inside one text
    edge = np.zeros(NEARBY - 1, U64)
    chosen = np.flatnonzero(_over_nearby(np.concatenate([edge, least, edge]), np.maximum) == runs)
    return chosen, runs[chosen]


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, batch["text"]):
                found = words(folded(texts))
                at, keys = minimisers(found.hashes, found.bounds, size)
                yield _rows(part["id"], found, at, keys)

    return run


def _windows(least: int):
    """Every run of ``least`` words that starts at one of a text's anchors or less than NEARBY words before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, batch["text"]):
                found = words(folded(texts))
                owner, anchor = pc.list_parent_indices(part["anchors"]).to_numpy(), pc.list_flatten(part["anchors"]).to_numpy()
                last = np.maximum(found.bounds[owner + 1] - least + 1, found.bounds[owner])  # later runs would leave the text
                steps = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(steps, np.minimum(found.bounds[owner] + np.maximum(anchor - NEARBY + 1, 0), last), 1)
                np.add.at(steps, np.minimum(found.bounds[owner] + anchor + 1, last), -1)
                at = np.flatnonzero(np.cumsum(steps))
                yield _rows(part["id"], found, at, run_hashes(found.hashes, least)[at])

    return run


def _rows(ids: pa.Array, found: Words, at: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    owner = np.searchsorted(found.bounds, at, "right") - 1
    return pa.record_batch([ids.take(pa.array(owner)), pa.array((at - found.bounds[owner]).astype(np.int32)), pa.array(keys.view(np.int64))], ["id", "at", "key"])


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """The rows (id, at, key) whose key another id has too."""
    keys = rows.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    return rows.join(broadcast_if_small(stored(keys, name)), "key")


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """(id, start, end): every passage of ``least`` or more words that another document has too.

    ``start`` and ``end`` count words from 0, and ``end`` is the first word
    after the passage; passages of a document that overlap or touch are one.
    Case, spacing and punctuation do not count. Null, empty and shorter texts
    have no passages. Rows that repeat an id are one document with the
    passages of all its texts, and rows without an id are left out. Other columns are
    ignored. ``least`` must be greater than NEARBY.
    """
    size = least - NEARBY + 1
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, at int, key long"
    anchors = _shared(stored(docs.mapInArrow(_anchors(size), schema), "anchors"), "shared_anchors")
    anchors = stored(anchors.groupBy("id").agg(F.collect_set("at").alias("anchors")), "document_anchors")
    texts = only(docs, anchors).join(anchors, "id")
    found = _shared(stored(texts.mapInArrow(_windows(least), schema), "windows"), "shared_windows")
    found = found.select("id", "at", (F.col("at") + least).alias("until"))
    own = W.partitionBy("id").orderBy("at", "until")
    found = found.withColumn("new", F.coalesce(F.col("at") > F.max("until").over(own.rowsBetween(W.unboundedPreceding, -1)), F.lit(True)))
    found = found.withColumn("passage", F.sum(F.col("new").cast("int")).over(own))
    return found.groupBy("id", "passage").agg(F.min("at").alias("start"), F.max("until").alias("end")).select(F.col("id").alias(id), "start", "end")
