"""Archives written, normalised and read back record by record."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from marketlens.llm import warc

BIG = "<p>é\r\n\r\n</p>" * 200


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\n", BIG), (2, None, BIG), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", "x" * (17 << 20)), (7, "u", "\x00\n")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_streams(warc.records(table), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/records")
    places = warc.index(spark, f"{tmp_path}/records", f"{tmp_path}/index")
    for place in places.collect():
        with open(place.path.removeprefix("file:"), "rb") as archive:
            archive.seek(place.offset)
            member = gzip.decompress(archive.read(place.length))
        assert member.startswith(b"WARC/1.1\r\n") and place.record_id.encode() in member and member.endswith(b"\r\n\r\n")
    got = {r.record_id: tuple(r)[1:] for r in warc.read_records(spark, f"{tmp_path}/records", places).collect()}
    want = {}
    for i, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", "<urn:page:2>") if i == 1 else ("response", None)
        want[f"<urn:page:{i}>"] = (*kind, len(data), hashlib.sha1(data).hexdigest())
    assert got == want


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_streams(warc.records(table), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/records")
    places = warc.index(spark, f"{tmp_path}/records", f"{tmp_path}/index")
    assert os.path.isdir(f"{tmp_path}/records") and warc.read_records(spark, f"{tmp_path}/records", places).collect() == []


def test_some_records(spark, tmp_path):
    """Part of an index reads that part, and archives without skip lengths are refused."""
    table = spark.createDataFrame([(i, "u", "x" * i) for i in range(50)], "page_id long, url string, html string")
    warc.write_streams(warc.records(table), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/records")
    places = warc.index(spark, f"{tmp_path}/records", f"{tmp_path}/index").where("record_id like '%7>'")
    got = warc.read_records(spark, f"{tmp_path}/records", places.union(places)).collect()
    assert sorted((r.record_id, r.payload_bytes) for r in got) == [(f"<urn:page:{i}>", i) for i in (17, 27, 37, 47, 7)]
    with pytest.raises(ValueError, match="normalise"):
        list(warc.places(memoryview(gzip.compress(b"WARC/1.1\r\n" * 9))))
