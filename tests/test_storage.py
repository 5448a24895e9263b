"""Stored tables are compressed so that identifiers get smaller."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from marketlens.plans.store import write_table


def test_tables_are_stored_with_entropy_coding(spark, tmp_path):
    ids = spark.range(20_000).selectExpr("md5(string(id)) as order_id")
    assert write_table(ids, str(tmp_path / "ids")).count() == 20_000
    files = list(Path(tmp_path / "ids").glob("*.parquet"))
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
    assert sum(f.stat().st_size for f in files) < 20_000 * 24
