"""Document quality by supervised subword embeddings.

Every word, pair of neighbouring words and short run of characters owns a
small vector. A document is the mean of its vectors, and a softmax over that
mean tells good documents from bad ones. Vectors and softmax are learned
together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import BASE, NOT_SPACE, U64, Grams, byte_grams, mean_weights, mix, pieces, words
from marketlens.llm.tables import training_rows

BITS, WIDTH = 16, 8
#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 3000
EPOCHS, RATE = 4, 0.5


def features(texts: pa.Array) -> list[Grams]:
    """Words between spaces, pairs of them, and runs of three and four bytes.

    Case and punctuation count: they are what junk is known by. A word that
    repeats the one before it makes the same pair, whichever word it is.
    """
    found = words(texts, NOT_SPACE)
    before = np.r_[np.zeros(1, U64), found.hashes[:-1]] if len(found.hashes) else found.hashes
    pairs = np.where(before == found.hashes, U64(1), before * U64(BASE) + found.hashes)
    bucket = lambda x: (mix(x) >> U64(64 - BITS)).astype(np.int32)
    starts, ends = found.bounds[:-1], found.bounds[1:]
    return [
        Grams(bucket(found.hashes), starts, ends),
        Grams(bucket(pairs), np.minimum(starts + 1, ends), ends),
        byte_grams(texts, 3, BITS),
        byte_grams(texts, 4, BITS),
    ]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """The weight of every bucket: how much it speaks for label 1.

    The mean and the softmax are linear up to the last step, so vectors and
    softmax fold into one number a bucket once they are learned.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BITS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, 2), np.float32)
    bags = []
    for of_part, part in pieces(pa.array(labels), texts):
        found = features(part)
        for i, label in enumerate(of_part.to_pylist()):
            own = np.concatenate([g.buckets[g.starts[i] : g.ends[i]] for g in found])
            if len(own):
                buckets, counts = np.unique(own, return_counts=True)
                bags.append((buckets, (counts / len(own)).astype(np.float32), int(label)))
    steps = EPOCHS * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        buckets, share, label = bags[order[step % len(bags)]]
        mean = share @ vectors[buckets]
        odds = np.exp((logits := mean @ output) - logits.max())
        error = odds / odds.sum()
        error[label] -= 1
        rate = np.float32(RATE * (1 - step / steps))
        back = output @ error
        output -= rate * np.outer(mean, error)
        vectors[buckets] -= (rate * len(buckets) ** 0.5) * share[:, None] * back
    return vectors @ (output[:, 1:] - output[:, :1])


class Model(NamedTuple):
    weights: np.ndarray
    #: The score of texts without any features.
    empty: float


def learn(labelled: DataFrame, docs: DataFrame) -> Model:
    """A model learned from at most TRAINING_ROWS documents.

    ``labelled`` has ``id`` and ``label`` (0 or 1), ``docs`` has ``id`` and
    ``text``. Without labelled documents every score is 0.5. Repeated rows
    count each; rows without an id or label are left out. Other columns are
    ignored.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    rows = training_rows(labelled, docs, TRAINING_ROWS).toArrow().combine_chunks()
    texts = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
    labels = rows["label"].to_numpy()
    empty = labels[pc.equal(texts, "").to_numpy(zero_copy_only=False)]
    # Few labels of empty texts are weighed against those of all texts.
    among_all = (labels.sum() + 0.5) / (len(labels) + 1)
    return Model(train(texts, labels), float((empty.sum() + among_all) / (len(empty) + 1)))


def score(text: Column, model: Model) -> Column:
    """How likely a text is to be good, from 0 to 1; whole texts are read.

    Null and empty texts have no features; their score is learned from the
    labels of such texts, or else from all labels.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [mean_weights(features(part), model.weights)[:, 0] for part, _ in pieces(texts, texts)]
            found = 1 / (1 + np.exp(-np.concatenate(parts or [np.zeros(0)])))
            some = pc.fill_null(pc.not_equal(texts, ""), False).to_numpy(zero_copy_only=False)
            yield pa.array(np.where(some, found, model.empty), pa.float64())

    return scored(text)
