"""CSV files from elsewhere: untidy headers, different column orders, texts that look missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.schemas import INPUT_NAMES, INPUTS
from marketlens.sources.csv import read_files
from marketlens.sources.inputs import read_raw, type_input
from tests.compare import assert_same_rows, rows_of_spark


def write(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    return str(folder)


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    path = write(tmp_path / "t.csv", "1.csv", "﻿ a ,\" b, b \", a\n1,2,x\n3,4,x\n")
    write(tmp_path / "t.csv", "2 of 3.csv", "\"b, b\",c,a,a \n6,7,5,x\n")
    write(tmp_path / "t.csv", "3.csv", "a,\"b, b\"\r\n8,9\r\n")
    rows = read_files(spark, path)
    assert sorted((r["a"], r["b, b"], r["c"]) for r in rows.collect()) == [("1", "2", None), ("3", "4", None), ("5", "6", "7"), ("8", "9", None)]


def test_missing_empty_and_awkward_texts_stay_apart(spark, tmp_path):
    texts = ["NA", "null", "nan", "\\N", "None", " outer ", "a,b", 'say "hi"', "two\nlines", "two\r\nlines", "\\", "é ☃", "#1", "\t"]
    lines = "".join(f'{i},"{t.replace(chr(34), chr(34) * 2)}"\n' for i, t in enumerate(texts))
    path = write(tmp_path / "t.csv", "1.csv", f'id,text\n{lines}90,\n91,""\n')
    got = {int(r.id): r.text for r in read_files(spark, path).collect()}
    assert got == {**dict(enumerate(texts)), 90: None, 91: ""}


def test_values_that_a_type_cannot_hold_are_null(spark, tmp_path):
    names = [c for c, _ in INPUTS["order_items"]]
    path = write(tmp_path / "order_items.csv", "1.csv", ",".join(names) + "\na,1.0,p,s,2022-02-30 10:15:00,9.99,1\nb,1.5,p,s,2022-03-01 10:15:00,cheap,99999999999\nc,x,p,s,,,\n")
    got = type_input(read_files(spark, path), "order_items").orderBy("order_id").collect()
    assert [(r.order_item_id, r.shipping_limit_date is None, r.price and str(r.price), r.freight_value and str(r.freight_value)) for r in got] == [
        (1, True, "9.99", "1.00"),
        (None, False, None, None),
        (None, True, None, None),
    ]


@pytest.fixture
def csv_inputs(spark, small_dir, tmp_path):
    """The real inputs as two CSV files each, with their columns in opposite orders."""
    for name in INPUT_NAMES:
        df = read_raw(spark, small_dir, name).withColumn("part", F.monotonically_increasing_id() % 2)
        for part, step in ((0, 1), (1, -1)):
            rows = df.where(df.part == part).drop("part")
            rows = rows.select(*(F.col(c).cast("string") for c in rows.columns[::step])).coalesce(1)
            rows.write.mode("append").csv(f"{tmp_path}/{name}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return str(tmp_path)


def test_master_does_not_depend_on_the_format(spark, small_dir, csv_inputs):
    want, got = jobs.build_master(spark, small_dir), jobs.master_from_csv_files(spark, csv_inputs)
    assert got.dtypes == want.dtypes
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "csv files")
