"""Packed identifiers: half the bytes, and nothing lost."""

from __future__ import annotations

from marketlens.functions.ids import pack_id, unpack_id


def test_ids_survive_packing(spark):
    digits = "0123456789abcdef" * 2
    ids = [digits, digits.upper(), digits[1:], digits + "\n", digits + "0", "", " ", "a", "é x", "\x00" + digits, "x" * 16, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pack_id("id").alias("packed"))
    rows = rows.select("id", "packed", unpack_id("packed").alias("again")).collect()
    assert [r.again for r in rows] == [r.id for r in rows] == ids
    assert len({None if r.packed is None else bytes(r.packed) for r in rows}) == len(ids)
    assert len(rows[0].packed) == 17
