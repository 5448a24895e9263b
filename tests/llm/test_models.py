"""Quality, language and toxicity on documents that were not learned from."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.llm import language, quality, toxicity
from tests.llm.made_up import ODD, documents, text

#: Made up for the test: common words of four languages.
WORDS = {
    "en": "the of and to in that was for with his they this have from not which there would their been".split(),
    "de": "der und die nicht das ist ein mit auf eine sich auch werden nach wird einer über haben durch noch".split(),
    "fr": "les des est une dans que pour pas sur avec sont mais plus cette tout leur nous elle comme être".split(),
    "es": "los las una por con para como pero sus este porque cuando muy sin sobre también hasta hay donde quien".split(),
}


def halves(spark, rows):
    """Documents, and the labels of every other one."""
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2], ["id", "label"])
    return documents(spark, [(r[0], r[1]) for r in rows] + ODD), labels


def scores(docs, column):
    rows = docs.select("doc_id", column.alias("found")).collect()
    assert len(rows) == docs.count()
    return {r.doc_id: r.found for r in rows}


def test_quality_of_held_out_documents(spark):
    rows = [(i, text(i) if i % 4 < 2 else " ".join(f"{w}!!" for w in text(i).upper().split()), int(i % 4 < 2)) for i in range(200)]
    docs, labels = halves(spark, rows)
    found = scores(docs, quality.score(F.col("text"), quality.learn(labels, docs.selectExpr("doc_id as id", "text"))))
    assert [i for i, _, y in rows if (found[i] >= 0.5) != y] == []
    assert found[9001] == found[9002] == 0.5 and all(0 <= x <= 1 for x in found.values())


def test_quality_of_empty_texts_is_learned(spark):
    rows = [(i, text(i), 1) for i in range(100)]
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(9001, 0), (9002, 0)], ["id", "label"])
    docs = documents(spark, [r[:2] for r in rows] + ODD)
    found = scores(docs, quality.score(F.col("text"), quality.learn(labels, docs.selectExpr("doc_id as id", "text"))))
    assert found[9001] == found[9002] < 0.5 < found[1]


def test_quality_without_labels(spark):
    docs, labels = halves(spark, [(1, "a b", 1)])
    assert set(scores(docs, quality.score(F.col("text"), quality.learn(labels.limit(0), docs.selectExpr("doc_id as id", "text")))).values()) == {0.5}


def test_language_of_held_out_documents(spark):
    rng = random.Random(2)
    names = [sorted(WORDS)[i // 2 % 4] for i in range(200)]
    rows = [(i, " ".join(rng.choices(WORDS[name], k=30)), name) for i, name in enumerate(names)]
    docs, labels = halves(spark, rows)
    model = language.learn(labels, docs.selectExpr("doc_id as id", "text"))
    found = scores(docs, language.identify(F.col("text"), model))
    assert [i for i, _, name in rows if found[i].language != name] == []
    assert all(found[i].language == "und" for i in (9001, 9002, 9003, 9004)) and found[9005].language in WORDS
    assert all(0 <= x.score <= 1 for x in found.values())
    assert {x.language for x in scores(docs, language.identify(F.col("text"), None)).values()} == {"und"}


def test_toxicity_sees_through_disguises(spark):
    bad = ["nitwit", "dunderhead", "blockhead"]
    rows = [(i, f"{text(i, 40)} {bad[i % 3] if i % 8 < 2 else 'kind'} {text(i + 900, 40)}", int(i % 8 < 2)) for i in range(800)]
    # Made up for the test: a harmless phrase that holds one of the words, in clean documents only.
    rows += [(i, f"{text(i)} nitwit festival {text(i + 900)}", 0) for i in range(800, 806)]
    docs, labels = halves(spark, rows)
    lexicon = toxicity.learn(labels, docs.selectExpr("doc_id as id", "text"))
    found = scores(docs, toxicity.score(F.col("text"), lexicon))
    assert [i for i, _, y in rows if (found[i] >= 0.5) != y] == []
    assert found[9001] == found[9002] == 0
    disguised = documents(spark, [(1, "you n1tw1t"), (2, "you dunderhe@d"), (3, "you blосkhead"), (4, "you are kind")])
    assert [x >= 0.5 for _, x in sorted(scores(disguised, toxicity.score(F.col("text"), lexicon)).items())] == [True, True, True, False]
