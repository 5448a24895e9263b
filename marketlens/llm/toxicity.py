"""Toxicity by a weighted lexicon.

Entries are whole words and word beginnings that toxic documents use and
others do not, found in labelled documents. All of them are looked up in one
pass over a text by an Aho-Corasick automaton, after disguises are undone:
letters of other scripts that look Latin, and digits and signs in place of
letters. Phrases in which an entry is harmless take its weight back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import pieces
from marketlens.llm.tables import stored, training_rows

#: Cyrillic and Greek letters, and the Latin letters that they look like.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвнαεορτυικνχ", "aeopcyxijsdhkmtbhaeoptuiknx")
#: Digits and signs, and the letters that they stand for inside a word.
SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")
DISGUISED = re.compile(r"(?:(?<=[a-z])|(?<!\S))[0134578@$]+(?=[a-z])|(?<=[a-z][a-z])[0134578@$]+(?![^\s.,;:!?])")
WORD = re.compile(r"[^\W\d_]+")

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 6000
#: An entry is in this share of the toxic documents at least, and this many times as often as in the others.
SHARE, TIMES = 0.02, 20
#: An entry is in so many toxic documents that chance explains it once in e ** SURPRISE entries.
SURPRISE = 16
PREFIXES = range(3, 9)
#: Words that are added to a text's length, so that one match in a short text is no more than a match.
PRIOR_WORDS = 50


class Lexicon(NamedTuple):
    #: Weights of entries; each starts with a space, and ends with one if it is a whole word or phrase.
    weights: dict[str, float]
    #: The weight per root of the length at which a text scores 0.5.
    middle: float


def fold(text: str) -> list[str]:
    """The words of a text in lower case, with disguises undone."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    return WORD.findall(DISGUISED.sub(lambda m: m[0].translate(SUBSTITUTES), text))


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, weight)
    found.make_automaton()
    return found


def load(text: str, found: ahocorasick.Automaton) -> float:
    """The weight of all matches in a text, over the root of its length in words."""
    words = fold(text)
    total = sum(weight for _, weight in found.iter(f" {' '.join(words)} ")) if len(found) else 0.0
    return max(total, 0.0) / (len(words) + PRIOR_WORDS) ** 0.5


def _entries(words: list[str]) -> set[str]:
    own = set(words)
    return {f" {w} " for w in own} | {f" {w[:n]}" for w in own for n in PREFIXES if len(w) >= n}


def _phrases(words: list[str], weights: dict[str, float]) -> set[str]:
    """Pairs of neighbouring words of which one is matched."""
    hit = [f" {w} " in weights or any(f" {w[:n]}" in weights for n in PREFIXES) for w in words]
    return {f" {a} {b} " for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}


def _counted(rows: DataFrame, of, name: str) -> DataFrame:
    """(entry, toxic, clean): in how many documents of each kind an entry is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((e, y) for text, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist()) for e in of(fold(text)))
            yield pa.record_batch([pa.array([e for e, _ in counts], pa.string()), pa.array([y for _, y in counts], pa.int32()), pa.array(counts.values(), pa.int64())], ["entry", "label", "n"])

    counts = rows.mapInArrow(run, "entry string, label int, n long").groupBy("entry")
    return counts.agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 1, 0).otherwise(F.col("n"))).alias("clean"))


def chosen(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Entries and weights from counts by entry.

    A beginning is left out if one letter more is in nearly as many toxic
    documents, or if a shorter beginning is an entry already.
    """
    longer = Counter()
    for entry, (n, _) in counts.items():
        longer[entry[:-1]] = max(longer[entry[:-1]], n)
    weights: dict[str, float] = {}
    for entry, (n, other) in sorted(counts.items(), key=lambda x: (len(x[0]), x[0])):
        if longer[entry] < 0.9 * n and not any(entry[:k] in weights for k in range(2, len(entry))):
            weights[entry] = float(np.log((n + 0.5) / (toxic + 1) / ((other + 0.5) / (clean + 1))))
    return weights


def learn(labelled: DataFrame, docs: DataFrame) -> Lexicon:
    """A lexicon from at most TRAINING_ROWS labelled documents.

    ``labelled`` has ``id`` and ``label`` (0 or 1), ``docs`` has ``id`` and
    ``text``. Without toxic and clean documents the lexicon is empty.
    """
    rows = training_rows(labelled, docs, TRAINING_ROWS).select("text", F.col("label").cast("int").alias("label"))
    rows = stored(rows.repartition(F.xxhash64("text")).dropDuplicates(["text"]), "toxicity_training")
    sizes = dict(rows.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    enough = max(SHARE * toxic, SURPRISE / np.log(max(toxic + clean, 2) / max(toxic, 1)) if clean else 1)
    often = (F.col("toxic") >= float(enough)) & (F.col("toxic") / max(toxic, 1) >= TIMES * F.col("clean") / max(clean, 1))
    weights = chosen({e: (t, c) for e, t, c in _counted(rows, _entries, "entries").where(often).collect()}, toxic, clean)
    harmless = (F.col("clean") >= 3) & (F.col("toxic") == 0)
    for phrase, *_ in _counted(rows, lambda words: _phrases(words, weights), "phrases").where(harmless).collect():
        weights[phrase] = -sum(weight for _, weight in automaton(weights).iter(phrase))
    found = automaton(weights)
    loads = [(load(text, found), label) for text, label in rows.select("text", "label").toLocalIterator()]
    return Lexicon(weights, middle(np.array([x for x, _ in loads]), np.array([y for _, y in loads])))


def middle(loads: np.ndarray, labels: np.ndarray) -> float:
    """The load that parts toxic from clean documents with the fewest errors."""
    order = np.argsort(loads)
    loads, labels = np.r_[0.0, loads[order]], np.r_[0, labels[order]]
    errors = np.cumsum(labels) + np.sum(labels == 0) - np.cumsum(labels == 0)
    errors = np.where(np.r_[np.diff(loads) > 0, True], errors, len(loads))  # equal loads stay together
    best = int(errors.argmin())
    above = loads[min(best + 1, len(loads) - 1)]
    return float((loads[best] + above) / 2) or 1.0


def score(text: Column, lexicon: Lexicon) -> Column:
    """How likely a text is to be toxic, from 0 to 1; 0 for null and empty texts."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = automaton(lexicon.weights)
        for texts in batches:
            loads = np.array([load(t or "", found) for part, _ in pieces(texts, texts) for t in part.to_pylist()], float)
            yield pa.array(loads / (loads + lexicon.middle), pa.float64())

    return scored(text)
