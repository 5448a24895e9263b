"""Centroid clustering with a table of distances to pivots.

The distance of every vector to a few fixed pivots is stored once. By the
triangle inequality, the difference between a vector's and a centroid's
distance to the same pivot is never more than the distance between the two. So
in each round most centroids are ruled out by stored numbers alone, and only
the others are compared with the vector, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

#: Greatest size of a component, so that squared distances of up to 128 components fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(rows: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """The rows whose ``vector`` has ``size`` finite components, each turned into floor(``scale`` * x).

    Results beyond LARGEST count as LARGEST.
    """
    x = F.col(vector)
    usable = (F.size(x) == size) & F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    number = lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    return rows.where(usable).withColumn(vector, F.transform(x, number))


def _matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1), kind)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of each vector to each point."""
    return np.stack([np.sqrt(((vectors - p).astype(np.float64) ** 2).sum(axis=1)) for p in points], axis=1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller of equals, and its squared distance."""
    least = np.zeros((len(vectors), len(centroids)))
    for of_vectors, of_centroids in zip(to_pivots.T, distances(centroids, pivots).T):
        np.maximum(least, np.abs(of_vectors[:, None] - of_centroids), out=least)
    least = np.maximum(least * (1 - 1e-9) - 1e-6, 0) ** 2  # a margin for rounding
    order = np.argsort(least, axis=1)
    found, best = np.full(len(vectors), len(centroids)), np.full(len(vectors), np.iinfo(np.int64).max)
    open_ = np.arange(len(vectors))
    for candidate in order.T:
        open_ = open_[least[open_, candidate[open_]] <= best[open_]]  # the rest have a greater bound still
        if not len(open_):
            break
        centroid = candidate[open_]
        exact = ((vectors[open_] - centroids[centroid]) ** 2).sum(axis=1)
        nearer = (exact < best[open_]) | ((exact == best[open_]) & (centroid < found[open_]))
        best[open_[nearer]], found[open_[nearer]] = exact[nearer], centroid[nearer]
    return found, best


def _with_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = distances(_matrix(batch["vector"], np.int64), pivots) if len(batch) else np.zeros((0, len(pivots)))
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(pivots), table.reshape(-1))
            yield pa.record_batch([batch["id"], batch["vector"], lists], ["id", "vector", "to_pivots"])

    return run


def _assigned(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found, best = nearest(_matrix(batch["vector"], np.int64), _matrix(batch["to_pivots"], np.float64), centroids, pivots)
            yield pa.record_batch([batch["id"], pa.array(found, pa.int32()), pa.array(best)], ["id", "cluster", "distance"])

    return run


def _summed(centroids: np.ndarray, pivots: np.ndarray):
    """For each cluster, the number of its vectors in this part of the data and their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _matrix(batch["vector"], np.int64)
            found, _ = nearest(vectors, _matrix(batch["to_pivots"], np.float64), centroids, pivots)
            present = np.unique(found)
            sums = [vectors[found == c].sum(axis=0) for c in present]
            yield pa.record_batch([pa.array(present, pa.int32()), pa.array(np.bincount(found)[present]), pa.array(sums, pa.list_(pa.int64()))], ["cluster", "members", "sums"])

    return run


def cluster(rows: DataFrame, id: str, vector: str, clusters: int = 16, rounds: int = 3, seed: int = 1, pivots: int = 8) -> tuple[DataFrame, list[list[int]]]:
    """(id, cluster, distance) of each row, and the final centroids.

    ``vector`` holds integers up to LARGEST, as many in every row. The first
    centroids are the rows with the least SHA-256 of "``seed``:id", and the
    first of them are the pivots. In each round every vector goes to its
    nearest centroid, and then each centroid becomes the floored mean of its
    vectors; one without vectors stays. Distances are squared.

    With fewer rows than ``clusters``, each row is a centroid. Rows that
    repeat an id are rows like others; a null id counts as the text "null".
    """
    rows = rows.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    first = rows.orderBy(name, "vector").limit(clusters).collect()
    if not first:
        return rows.sparkSession.createDataFrame([], f"{id} {kind}, cluster int, distance long"), []
    centroids = np.array([r.vector for r in first], np.int64)
    fixed = centroids[:pivots].copy()
    table = stored(rows.mapInArrow(_with_pivots(fixed), f"id {kind}, vector array<int>, to_pivots array<double>"), "pivot_distances")
    for _ in range(rounds):
        sums = table.mapInArrow(_summed(centroids, fixed), "cluster int, members long, sums array<long>")
        sums = sums.select("cluster", "members", F.posexplode("sums").alias("at", "part"))
        sums = sums.groupBy("cluster", "at").agg(F.sum("members").alias("members"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        for r in sums.collect():  # one number for each component of each centroid
            centroids[r.cluster, r.at] = int(r.total) // r.members
    found = stored(table.mapInArrow(_assigned(centroids, fixed), f"id {kind}, cluster int, distance long"), "clusters")
    return found.withColumnRenamed("id", id), centroids.tolist()


def digest(centroid: list[int]) -> str:
    """The SHA-256 of a centroid's components, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
