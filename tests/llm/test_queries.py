"""The columns that the queries over a folder return, on rows with nulls, repeats and empty texts."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from marketlens.llm import queries
from tests.llm.made_up import ODD, documents, text

ROWS = [(i, text(i % 40, 60), "en" if i % 3 else "de") for i in range(120)] + [(r[0], r[1], None) for r in ODD]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    docs = documents(spark, ROWS).selectExpr("*", "if(doc_id % 2 = 0, 'a', 'b') as source")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 40 < 30), int(i % 40 > 35)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"http://h{i % 9}.net/{'es' if i % 2 else 'x'}/", text(i % 5, 300)) for i in range(40)] + [(100, None, None), (101, "", "short"), (102, "http://a", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_exact_duplicates(spark, folder):
    got = queries.exact_duplicate_documents(spark, folder).collect()
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()  # the made-up texts have no capitals
    assert sorted((str(r.doc_id), r.text_sha256) for r in got) == sorted((str(i), sha(t)) for i, t, _ in ROWS)
    for r in got:
        same = [i for i, t, _ in ROWS if sha(t) == r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == max((i for i in same if i is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)


@pytest.mark.parametrize("query, folds, rest", [("document_quality", 3, 1), ("document_toxicity", 5, 0)])
def test_scores(spark, folder, query, folds, rest):
    got = getattr(queries, query)(spark, folder).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, *_ in ROWS)
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == rest)


def test_language(spark, folder):
    got = queries.document_language(spark, folder).collect()
    assert len(got) == len(ROWS)
    for r in got:
        assert 0 <= r.score <= 1 and r.lang_pred in ("en", "de", "und")
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)


def test_source_mix_returns_its_own_epoch(spark, folder):
    """The documents have a column ``epoch`` too, which is 7 everywhere."""
    got = queries.source_mix(spark, folder).collect()
    assert got and {r.epoch for r in got} <= {0, 1, 2, 3}


def test_archived_pages(spark, folder):
    got = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert len(got) == 43
    for i in range(40):
        digest = hashlib.sha1(text(i % 5, 300).encode()).hexdigest()
        assert (got[i].payload_digest, got[i].payload_bytes) == (digest, len(text(i % 5, 300)))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i >= 35 else ("revisit", 35 + i % 5))
    assert {got[i].record_type for i in (100, 101, 102)} == {"response"} and got[100].payload_bytes == 0


def test_page_verdicts(spark, folder):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.page_verdicts(spark, folder).collect()}
    assert got[1] == ("h1.net", "/es/", "net/es/", "block") and got[2] == ("h2.net", "/x/", None, "allow") and got[100] == ("", "", None, "allow")
