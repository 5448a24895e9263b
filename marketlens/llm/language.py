"""Language identification in two steps: first the family, then the language.

Linear support vector machines over short runs of bytes choose the family.
Within it, one machine for each two languages casts a vote, so that it only
has to learn what tells these two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import Grams, byte_grams, mean_weights, pieces
from marketlens.llm.tables import training_rows

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"],
    "semitic": ["ar", "he", "mt", "am"],
    "indo-aryan": ["hi", "bn", "ur", "mr", "gu", "pa", "ne"],
}
BITS = 13
#: Documents that the machines learn from, at most.
TRAINING_ROWS = 2000
EPOCHS, COST, SCALE = 20, 1.0, 50.0


class Model(NamedTuple):
    languages: list[str]
    families: list[list[int]]
    #: The two languages of each pairwise machine.
    pairs: list[tuple[int, int]]
    #: A column for each family, then one for each pair.
    weights: np.ndarray
    bias: np.ndarray


def features(texts: pa.Array) -> list[Grams]:
    texts = pc.utf8_lower(texts)
    return [byte_grams(texts, size, BITS) for size in (2, 3, 4)]


def machine(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A linear support vector machine by dual coordinate descent; ``y`` is 1 or -1."""
    weights, alpha, norms = np.zeros(x.shape[1], np.float32), np.zeros(len(x)), (x * x).sum(axis=1)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(x)):
            wanted = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / norms[i], 0), COST)
            if wanted != alpha[i]:
                weights += np.float32((wanted - alpha[i]) * y[i]) * x[i]
                alpha[i] = wanted
    return weights


def train(texts: pa.Array, labels: list[str], seed: int = 7) -> Model:
    languages = sorted(set(labels))
    names = {x: f for f, members in FAMILIES.items() for x in members}
    family = [names.get(x, x) for x in languages]
    families = [[i for i, f in enumerate(family) if f == name] for name in sorted(set(family))]
    pairs = [p for members in families for p in combinations(members, 2)]
    x = np.zeros((len(texts), (1 << BITS) + 1), np.float32)
    x[:, -1] = 1
    row = 0
    for part, _ in pieces(texts, texts):
        found = features(part)
        for i in range(len(part)):
            own = np.concatenate([g.buckets[g.starts[i] : g.ends[i]] for g in found])
            x[row, :-1] = np.bincount(own, minlength=1 << BITS) * (SCALE / max(len(own), 1))
            row += 1
    y, rng = np.array([languages.index(v) for v in labels]), np.random.default_rng(seed)
    columns = [machine(x, np.where(np.isin(y, members), 1, -1), rng) if len(families) > 1 else np.zeros(x.shape[1]) for members in families]
    for a, b in pairs:
        own = (y == a) | (y == b)
        columns.append(machine(x[own], np.where(y[own] == a, 1, -1), rng))
    weights = np.array(columns, np.float32).reshape(len(columns), -1).T
    return Model(languages, families, pairs, weights[:-1] * np.float32(SCALE), weights[-1])


def learn(labelled: DataFrame, docs: DataFrame) -> Model | None:
    """A model of at most TRAINING_ROWS documents; None if there are none.

    ``labelled`` has ``id`` and ``label``, ``docs`` has ``id`` and ``text``.
    """
    rows = training_rows(labelled, docs, TRAINING_ROWS).toArrow().combine_chunks()
    return train(rows["text"].combine_chunks(), rows["label"].to_pylist()) if len(rows) else None


def predict(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Language number and score of each text."""
    margins = mean_weights(features(texts), model.weights) + model.bias
    sure = 1 / (1 + np.exp(-2 * margins))
    chosen = margins[:, : len(model.families)].argmax(axis=1)
    votes = np.zeros((len(texts), len(model.languages)))
    for i, members in enumerate(model.families):
        votes[np.ix_(chosen == i, members)] += 1
    for k, (a, b) in enumerate(model.pairs, len(model.families)):
        inside = votes[:, a] > 0
        votes[inside, a] += sure[inside, k]
        votes[inside, b] += 1 - sure[inside, k]
    best, rivals = votes.argmax(axis=1), np.array([len(m) - 1 for m in model.families])[chosen]
    within = np.where(rivals > 0, (votes.max(axis=1) - 1) / np.maximum(rivals, 1), 1)
    family = sure[np.arange(len(texts)), chosen] if len(model.families) > 1 else 1
    return best, within * family


def identify(text: Column, model: Model | None) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letters, and all texts if there is no
    model, are ``und`` with score 0.
    """

    @F.arrow_udf("language string, score double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [pa.array([], pa.string())], [np.zeros(0)]
            for part, _ in pieces(texts, texts):
                known = pc.fill_null(pc.match_substring_regex(part, r"\pL"), False).to_numpy(zero_copy_only=False)
                best, sure = predict(part, model) if model else (np.zeros(len(part), int), np.zeros(len(part)))
                known &= model is not None
                language = pa.array((model.languages if model else []) + ["und"], pa.string())
                names.append(language.take(pa.array(np.where(known, best, len(language) - 1))))
                scores.append(np.where(known, sure, 0.0))
            yield pa.StructArray.from_arrays([pa.concat_arrays(names), pa.array(np.concatenate(scores))], ["language", "score"])

    return identified(text)
