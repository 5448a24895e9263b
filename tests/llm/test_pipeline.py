"""Each stage of the corpus pipeline on odd rows, and all of them together."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from tests.llm.made_up import ODD, documents, text

ITEM = text(500, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    junk = " ".join(f"{w}!!" for w in text(3).upper().split())
    rows = [(i, text(i)) for i in range(60)] + [(i, f"{junk} {i}") for i in range(100, 140)]
    rows += [(200, text(5).upper()), (201, text(6) + " and more"), (202, f"{text(90)} {ITEM} {text(91)}"), (7, text(7))]
    docs = documents(spark, rows + ODD).selectExpr("doc_id", "text", "lang", "'web' as source", "epoch as n_chars")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(60), *range(100, 140)]], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted(r.doc_id for r in df.collect() if r.doc_id is not None)


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert not set(ids(good)) & set(range(100, 140)) and set(range(60)) <= set(ids(good))
    distinct = pipeline.distinct_texts(spark, docs, folder)
    assert distinct.columns == docs.columns
    assert ids(distinct).count(7) == 1 and ids(distinct).count(9006) == 1 and 5 not in ids(distinct) and 200 in ids(distinct)
    assert [i for i in (9001, 9002) if i in ids(distinct)] == [9002]
    contents = ids(pipeline.distinct_contents(spark, docs, folder))
    assert 200 not in contents and 201 not in contents and {5, 6, 9001, 9002, 9005} <= set(contents)
    free = ids(pipeline.free_of_benchmark(spark, docs, folder))
    assert set(ids(docs)) - set(free) == {202}


def test_whole_pipeline(spark, folder, tmp_path):
    got = pipeline.run(spark, folder)
    assert {"doc_id", "text", "lang", "source", "n_chars", "epoch"} == set(got.columns)
    found = set(ids(got))
    assert found and found <= {*range(60), 200, 9005, 9006, 9007} and not {5, 200} <= found
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
