"""What changed between two stored masters, order by order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Means of the same points can differ in their last digits, so closer coordinates are equal.
COORDINATES, TOLERANCE = ("geolocation_lat", "geolocation_lng"), 0.000001


def _fingerprints(master: DataFrame, side: str) -> DataFrame:
    """One narrow row for each master row: two hashes of all columns but the coordinates."""
    columns = [F.col(c) for c in master.columns if c not in COORDINATES]
    missing = [c.isNull() for c in columns]  # hashes skip NULLs, so where they are counts too
    hashes = [F.xxhash64(F.lit(seed), *columns, *missing).alias(f"hash{seed}") for seed in (0, 1)]
    return master.select("order_id", *hashes, *COORDINATES, *(F.lit(int(side == s)).alias(s) for s in ("old", "new")))


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(order_id, change, rows_removed, rows_added) of every order whose rows differ.

    Rows are equal if all their columns are, NULLs included; coordinates may
    differ by less than TOLERANCE. A row of one master pairs with one equal row
    of the other, so repeated rows count. ``change`` is ``added`` or
    ``removed`` where only one master has the order, else ``changed``.

    Only hashes are shuffled, once, by order: an order has few rows, and each
    further step works on the same partitions.
    """
    rows = _fingerprints(old, "old").union(_fingerprints(new, "new")).repartition("order_id")
    same = ["order_id", "hash0", "hash1"]
    rows = rows.groupBy(*same, *COORDINATES).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    order = W.partitionBy(*same).orderBy(*COORDINATES)
    near = [F.coalesce(F.abs(F.col(c) - F.lag(c).over(order)) < TOLERANCE, F.col(c).isNull() & F.lag(c).over(order).isNull()) for c in COORDINATES]
    rows = rows.withColumn("apart", (~(near[0] & near[1])).cast("int")).withColumn("place", F.sum("apart").over(order))
    rows = rows.groupBy(*same, "place").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    found = rows.groupBy("order_id").agg(F.sum("old").alias("old"), F.sum("new").alias("new"), more("old", "new").alias("rows_removed"), more("new", "old").alias("rows_added"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return found.where("rows_removed + rows_added > 0").select("order_id", change.alias("change"), "rows_removed", "rows_added")
