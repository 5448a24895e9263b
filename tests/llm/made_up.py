"""Documents that the tests make up, and the rows that any operator must survive."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, id string, other string, epoch int, plan string"


def sentence(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words)]


def text(seed: int, words: int = 80) -> str:
    return " ".join(sentence(seed, words))


#: Nulls, empty and odd texts, and a repeated row.
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "?!"), (9005, "one"), (9006, "é" * 9), (9006, "é" * 9), (None, "no id here"), (9007, "word " * 30_000)]


def documents(spark, rows):
    """Rows of (doc_id, text, lang), with columns whose names operators may use themselves."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "x", None, 7, "p") for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)
