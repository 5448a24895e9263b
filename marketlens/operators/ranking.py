"""Global ranks, tiles and running totals without a single-partition window.

A plain ``ntile`` or ``row_number`` over an un-partitioned window moves every
row into one task.  Here the rows are first range-partitioned on the full sort
key (Spark samples the key to choose balanced bounds, so even a heavily tied
leading column is split by the later columns), each range becomes a *band*,
the band assignment is checkpointed so that it cannot change between the
passes that read it, and each row's global position is its position inside
its band plus the number of rows in earlier bands.  Only one small table of
per-band counts (one row per band) is combined with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir


def _bands(df: DataFrame, bands: int | None) -> int:
    if bands:
        return bands
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(
    df: DataFrame, order: list[Column], rank_col: str = "_rank", bands: int | None = None
) -> DataFrame:
    """Add a 1-based row number in the total order ``order`` (a list of sort columns).

    Rows equal in the whole sort key get consecutive numbers in an arbitrary
    but fixed order.  The total row count is added as ``_n``.
    """
    checkpoint_dir(df.sparkSession)
    b = _bands(df, bands)
    ranged = (
        df.repartitionByRange(b, *order)
        .sortWithinPartitions(*order)
        .withColumn("_band", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ranged.groupBy("_band").agg(F.count(F.lit(1)).alias("_size"))
    # One row per band: the window below runs over at most ``b`` rows.
    every = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_band",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(every).alias("_n"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_band").cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_band")
        .withColumn(rank_col, F.col("_offset") + local + 1)
        .drop("_band", "_mid", "_offset")
    )


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among n rows, earlier tiles one larger.

    Same sizes as SQL ``NTILE``: with ``b = n div tiles`` and ``e = n mod tiles``
    the first ``e`` tiles hold ``b + 1`` rows and the rest ``b``.
    """
    b = F.floor(n / tiles).cast("bigint")
    e = (n % tiles).cast("bigint")
    head = e * (b + 1)
    return F.when(
        rank <= head, F.floor((rank - 1) / (b + 1)) + 1
    ).otherwise(e + F.floor((rank - 1 - head) / F.greatest(b, F.lit(1))) + 1).cast("int")


def ntile(df: DataFrame, order: list[Column], tiles: int, tile_col: str = "tile", bands: int | None = None) -> DataFrame:
    """Distributed ``NTILE(tiles) OVER (ORDER BY order)``."""
    ranked = global_row_number(df, order, "_rank", bands)
    return ranked.withColumn(tile_col, tile_of_rank(F.col("_rank"), F.col("_n"), tiles)).drop("_rank", "_n")


def running_total(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    weight: str,
    out: str = "_cum",
    bands: int | None = None,
) -> DataFrame:
    """Inclusive running sum of ``weight`` in ``order`` within each group ``by``.

    Rows are range-partitioned on ``by`` then ``order``; each band is summed
    locally and shifted by the weight of earlier bands of the same group.  The
    group total is added as ``_total``.
    """
    checkpoint_dir(df.sparkSession)
    b = _bands(df, bands)
    keys = [F.col(k) for k in by]
    ranged = df.repartitionByRange(b, *keys, *order).withColumn("_band", F.spark_partition_id()).checkpoint()
    band_sums = ranged.groupBy(*by, "_band").agg(F.sum(weight).alias("_bw"))
    g = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = band_sums.select(
        *by,
        "_band",
        F.coalesce(
            F.sum("_bw").over(g.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_bw").over(g.orderBy("_band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "_total"
        ),
    )
    # Without groups the offsets table has one row per band, so it is broadcast.
    offsets = F.broadcast(offsets) if not by else offsets
    within = Window.partitionBy(*by, "_band").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(offsets, [*by, "_band"], "inner")
    return joined.withColumn(out, F.col("_offset") + F.sum(weight).over(within)).drop("_band", "_offset")
