"""Identifiers in fewer bytes, for joins that move many of them.

Most identifiers are 32 hexadecimal digits, which no fast codec shortens. They
fit 16 bytes. Any other text is kept as it is, so that packing loses nothing,
and two identifiers are equal exactly when their packed forms are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first byte tells what follows it.
DIGITS, TEXT = b"\x00", b"\x01"


def pack_id(c: Column | str) -> Column:
    """An identifier as bytes; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"\A[0-9a-f]{32}\z"), F.concat(F.lit(DIGITS), F.unhex(c))).otherwise(F.concat(F.lit(TEXT), c.cast("binary")))


def unpack_id(c: Column | str) -> Column:
    """The identifier that :func:`pack_id` packed."""
    c = F.col(c) if isinstance(c, str) else c
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(DIGITS), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
