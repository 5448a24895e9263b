"""Differences between sources against a direct computation over dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketlens.llm import divergence, queries
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(docs, least=30, most=50):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    rows = []
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        own = {source: counts for (of, source), counts in groups.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            words = [(q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(words)[:most])):
                rows += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return rows


def test_whole_tables_with_nulls_and_repeats(spark):
    for folder in (data_dir("odd"), data_dir("sf0.001")):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
        assert sorted(map(tuple, queries.source_divergence(spark, folder).collect())) == sorted(by_hand(docs))


def test_made_up_documents(spark, monkeypatch):
    """Few terms in many small blocks; languages without terms, without kept ones, and with one source."""
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 5)
    rng = random.Random(4)
    words = ["Word", "word", "Été", "été", "a1b", "x_y", "日本", "z" * 40, *(chr(97 + i) * 3 for i in range(20))]
    docs = [(" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))), rng.choice(["a", "b", None]), rng.choice("stuvw")) for _ in range(300)]
    docs += [(None, "empty", "s"), ("?!", "empty", None), ("", "empty", "t"), ("rare", "rare", "s"), ("", "rare", "t"), *[("one", "single", "s")] * 40]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, source string, term int, value int")
    assert sorted(map(tuple, divergence.divergence(frame).collect())) == sorted(by_hand(docs))
    assert divergence.divergence(frame.limit(0)).collect() == []


def test_gaps_of_sparse_rows(monkeypatch):
    monkeypatch.setattr(divergence, "STEP", 50)
    rng = np.random.default_rng(1)
    for height, width in ((1, 1), (2, 9), (13, 40), (40, 3), (7, 0)):
        full = np.repeat(rng.integers(0, 5, height)[:, None], width + 1, axis=1)
        empty, cells = full[:, 0].copy(), rng.random((height, width)) < 0.2
        rows, columns = np.nonzero(cells)
        values = rng.integers(0, 100, len(rows))
        full[rows, columns] = values
        full = full[:, :width]
        want = np.triu(np.abs(full[:, None] - full).sum(axis=2), 1)
        assert (divergence.gaps(rows, columns, values, empty, width) == want).all()
