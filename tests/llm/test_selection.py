"""Decontamination, mixing and url filters on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.llm import url_filter
from marketlens.llm.decontamination import contaminated
from marketlens.llm.mixing import budgets, mix
from tests.llm.made_up import ODD, documents, text

QUESTION = "A train leaves the town of Anna Maria at 40 km per hour and after 3 hours it has gone 40 km more than before"


def test_reworded_questions_are_found(spark):
    items = spark.createDataFrame([(1, QUESTION), (2, text(7, 20)), (3, None), (4, "")], "item_id int, text string")
    other = QUESTION.replace("40", "55.5").replace("Anna Maria", "Bob").replace("3 hours", "7 days")
    rows = [
        (1, f"{text(1)}. {QUESTION}. {text(2)}"),
        (2, f"{text(3)}. {other}. {text(4)}"),
        (3, f"{text(3)}. {other.replace('55.5', '66', 1)}. {text(4)}"),  # 40 stands for two values
        (4, " ".join([text(5), text(7, 20).upper(), text(6)])),
        (5, " ".join([text(5), text(7, 9), text(6)])),
        *ODD,
    ]
    found = contaminated(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (4, 2)]
    assert {r.doc_id: r.start for r in found}[4] == 80 and all(r.share >= 0.8 for r in found)
    assert contaminated(documents(spark, []), items).collect() == []


def test_questions_with_a_word_more_or_less_are_found(spark):
    long = text(8, 59)
    words = long.split()
    items = spark.createDataFrame([(1, long), (2, QUESTION + " and " + text(9, 30))], "item_id int, text string")
    reworded = items.collect()[1].text.replace("40", "55.5").replace("Anna Maria", "Bob")
    rows = [
        (1, " ".join([text(1), *words[:30], "inserted", *words[30:], text(2)])),
        (2, " ".join([text(3), *words[:30], *words[31:], text(4)])),
        (3, f"{text(5)}. {reworded.replace(' it has', ' it surely has')}. {text(6)}"),
        (4, f"{text(5)}. {reworded.replace(' it has', ' it surely has').replace('55.5', '66', 1)}. {text(6)}"),  # 40 stands for two values
        (5, " ".join([text(1), *words[:30], text(2)])),
    ]
    found = contaminated(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 2)]


def test_capitals_of_common_nouns_make_no_names(spark):
    question = "Der Bauer verkauft am Markt 12 Körbe mit Äpfeln und kauft vom Geld 3 Säcke Mehl für seine Bäckerei. Wie viele Körbe bleiben dem Bauer nach dem Markt?"
    nouns = {"Bauer": "Lehrer", "Markt": "Hafen", "Körbe": "Bücher", "Äpfeln": "Bildern", "Geld": "Onkel", "Säcke": "Kisten", "Mehl": "Papier", "Bäckerei": "Schule"}
    other = question
    for noun, instead in nouns.items():
        other = other.replace(noun, instead)
    items = spark.createDataFrame([(1, question)], "item_id int, text string")
    rows = [(1, f"{text(1)}. {other} {text(2)}"), (2, other), (3, question.replace("12", "40").replace(" 3 ", " 5 "))]
    assert [r.doc_id for r in contaminated(documents(spark, rows), items).collect()] == [3]


def test_questions_in_other_case_are_found(spark):
    items = spark.createDataFrame([(1, QUESTION)], "item_id int, text string")
    rows = [(1, f"{text(1)} {QUESTION.lower()} {text(2)}"), (2, f"{text(1)} {QUESTION.upper()} {text(2)}"), (3, f"{text(1)} {QUESTION} {text(2)} {QUESTION.lower()}")]
    found = contaminated(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(1, 80), (2, 80), (3, 80), (3, 80 + 80 + len(QUESTION.split()))]


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    weights = {"top": {"a": 0.6, "b": 0.4}, "leaf": {"x": 1.0, "y": 1.0, "z": 3.0}}
    got = {(r.top, r.leaf): r.budget for r in budgets(leaves, ["top", "leaf"], weights, 1000, 1).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 590, ("b", "x"): 100, ("b", "z"): 300})
    got = {(r.top, r.leaf): r.budget for r in budgets(leaves, ["top", "leaf"], weights, 2000, 1).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 247.5, ("b", "z"): 742.5})


def test_text_that_no_weight_allows_takes_up_no_budget(spark):
    leaves = spark.createDataFrame([("a", "x", 300), ("a", None, 700), ("b", "x", 2000), ("c", "x", 9000)], "top string, leaf string, tokens long")
    weights = {"top": {"a": 0.5, "b": 0.5}, "leaf": {"x": 1.0}}
    got = {(r.top, r.leaf): r.budget for r in budgets(leaves, ["top", "leaf"], weights, 1000, 1).collect()}
    assert got == pytest.approx({("a", "x"): 300, ("b", "x"): 700})


def test_mix_meets_its_shares(spark):
    rows = [(i, text(i, 20), "en" if i % 10 else "de") for i in range(3000)]
    docs = documents(spark, rows + [(r[0], r[1], None) for r in ODD])
    got = mix(docs, {"lang": F.col("lang")}, {"lang": {"en": 0.7, "de": 0.3}}, budget=30_000, epochs=4)
    assert got.columns == [*docs.columns, "epoch_"]
    chosen = got.collect()
    by = {lang: [r for r in chosen if r.lang == lang] for lang in ("en", "de", None)}
    assert abs(len(by["en"]) * 20 - 21_000) <= 20 and abs(len(by["de"]) * 20 - 9_000) <= 20 and not by[None]
    assert len({(r.doc_id, r["epoch_"]) for r in chosen}) == len(chosen)
    assert {r["epoch_"] for r in by["de"]} == {0, 1} and len({r.doc_id for r in by["de"]}) == 300
    assert mix(docs.limit(0), {"lang": F.col("lang")}, {}).collect() == []


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where(F.xxhash64("key") % 7 == 0)
    filters = url_filter.cascade(keys, listed)
    assert len(filters) > 1
    wrong = keys.where(url_filter.is_listed(F.col("key"), filters) != (F.xxhash64("key") % 7 == 0))
    assert wrong.count() == 0
    assert url_filter.cascade(keys, listed.limit(0)) == []


def test_more_keys_than_one_array_holds(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_BITS", 1 << 10)
    keys = spark.range(6000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where(F.xxhash64("key") % 7 == 0)
    filters = url_filter.cascade(keys, listed)
    assert filters[0].parts > 5 and len(filters) < 9
    assert keys.where(url_filter.is_listed(F.col("key"), filters) != (F.xxhash64("key") % 7 == 0)).count() == 0


def test_longest_rule_wins(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/")]
    urls = ["https://www.Example.com/en/a?b#c", "http://example.com", "x://notexample.com/en/", "http://a.org/en/", "no url", None, "http://b.com?x://c.org/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    listed = url_filter.cascade(spark.createDataFrame([("a.org",), ("",)], ["key"]), spark.createDataFrame([("a.org",)], ["key"]))
    got = [tuple(r)[1:] for r in url_filter.verdicts(pages, rules, listed).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/a", "example.com/en/", "block"),
        ("example.com", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("a.org", "/en/", None, "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.com", "", None, "allow"),
    ]
