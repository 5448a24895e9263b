"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default bounds on a broadcast side: rows, and rows times the schema's
# estimated row width (Spark's per-type default sizes; 20 bytes per string).
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


# Estimated bytes per value of fixed-width types, as Spark's size estimates use.
_FIXED_SIZES = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def type_width(t: T.DataType) -> int:
    """Estimated bytes of one value of type ``t`` (20 per string, 100 per binary)."""
    for kind, size in _FIXED_SIZES.items():
        if isinstance(t, kind):
            return size
    if isinstance(t, T.DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, T.StringType):
        return 20
    if isinstance(t, T.StructType):
        return sum(type_width(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return type_width(t.elementType)
    if isinstance(t, T.MapType):
        return type_width(t.keyType) + type_width(t.valueType)
    return 100


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the schema."""
    return type_width(df.schema) or 1


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """``df`` marked for broadcast when it is under both bounds.

    The side may hold at most ``max_rows`` rows and ``max_bytes`` estimated
    bytes.  The check counts at most one row past the tighter of the two
    bounds, so it stops early on a large side.  Beyond the bounds the side
    is left to a shuffle join, where adaptive execution can still split
    skewed partitions.
    """
    limit = min(max_rows, max_bytes // row_width(df))
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df
