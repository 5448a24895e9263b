"""Exact and near duplicates, components and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.exact_duplicates import exact_duplicates
from marketlens.llm.near_duplicates import near_duplicates, signatures
from marketlens.llm.repeated_passages import repeated_passages
from tests.llm.made_up import ODD, documents, sentence, text


def groups(links, nodes):
    """The least member of each node's group."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in components(spark.createDataFrame([(max(x), min(x)) for x in links], "node long, other long")).collect()}
    want = groups(links, {n for x in links for n in x})
    assert {n: got.get(n, n) for n in nodes} == {n: want[n] for n in nodes}


def test_exact_duplicates(spark):
    rows = [(1, "Same Text"), (5, "same text"), (3, "SAME TEXT"), (2, "same  text"), (4, "ÄB"), (6, "äb"), (7, text(1)), (8, text(1) + "x"), *ODD]
    found = exact_duplicates(documents(spark, rows)).collect()
    lower = {chr(c): chr(c).lower() for c in range(65, 91)}
    same = {}
    for i, t in rows:
        same.setdefault(hashlib.sha256((t or "").translate(str.maketrans(lower)).encode()).hexdigest(), []).append(i)
    assert len(found) == len(rows)
    want = {i: (max(x for x in ids if x is not None), len(ids)) for ids in same.values() for i in ids if i is not None}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_exact_duplicates_carry_columns_of_their_own_row(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "A"), (2, "c")]
    found = exact_duplicates(documents(spark, rows), also={"length": F.length("text"), "kept_text": F.col("text")})
    assert sorted((str(r.doc_id), r.kept_text, r.length) for r in found.collect()) == sorted((str(i), t, 1) for i, t in rows)


def shingles(t):
    words = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_are_the_linked_groups(spark):
    rng, rows = random.Random(5), [(i, text(i)) for i in range(40)]
    for i in range(40, 140):  # copies of the first ten with some words changed, and exact ones
        words = sentence(rng.randint(0, 9), 80)
        for _ in range(rng.choice([0, 1, 2, 4])):
            words[rng.randrange(80)] = "changed"
        rows.append((i, " ".join(words).upper() if i % 2 else " ".join(words)))
    rows += [(r[0], r[1]) for r in ODD]
    kinds = {i: shingles(t) for i, t in rows if i is not None}
    links = [
        (a, b)
        for a in kinds
        for b in kinds
        if a < b and kinds[a] and kinds[b] and sum((kinds[a] & kinds[b]).values()) >= 0.8 * sum((kinds[a] | kinds[b]).values())
    ]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == groups(links, kinds)


def test_near_duplicates_among_filled_in_forms(spark):
    """All forms share most words, but only a form and its corrected copy are near duplicates."""
    form, rows = sentence(1, 200), []
    for i in range(300):
        filled = form[: i % 140] + sentence(2000 + i, 60) + form[i % 140 + 60 :]
        corrected = filled[:150] + ["corrected"] + filled[151:]
        rows += [(i, " ".join(filled)), (1000 - i, " ".join(corrected))]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert [i for i in range(300) if got[i] != got[1000 - i]] == []
    assert len(set(got.values())) == 300


def test_near_duplicates_among_many_forms_that_are_nearly_as_alike(spark):
    """Any two forms overlap by 0.78, and a form and its corrected copy by 0.81."""
    form, rows = sentence(1, 300), []
    for i in range(1500):
        filled, corrected = sentence(10_000 + i, 33), sentence(20_000 + i, 27)
        rows += [(i, " ".join(form[:100] + filled + form[133:])), (9000 - i, " ".join(form[:100] + filled[:6] + corrected + form[133:]))]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert [i for i in range(1500) if got[i] != got[9000 - i]] == []
    assert len(set(got.values())) == 1500


#: Made up for the test: a Chinese text, with no spaces between its words.
CHINESE = "".join(chr(0x4E00 + (i * i * 7919 + i * 31) % 3000) for i in range(200))


def test_near_duplicates_in_any_script(spark):
    typed = " ".join(f"'{w}' - {w}s" for w in sentence(1, 60))
    printed = typed.replace(" '", " \u2018").replace("' ", "\u2019 ").replace(" - ", "\u00a0\u2014\u00a0")
    rows = [(1, typed), (2, printed), (3, CHINESE), (4, CHINESE[:90] + "一" + CHINESE[91:]), (5, CHINESE[::-1])]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    assert passages(spark, [(3, CHINESE), (4, CHINESE[100:] + text(1)), (5, "…".join(sentence(2, 55))), (6, " ".join(sentence(2, 55)))]) == {
        3: [(100, 200)], 4: [(0, 100)], 5: [(0, 55)], 6: [(0, 55)]
    }


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 12, 300)
    two = np.where(rng.random(300) < 0.6, one, rng.integers(0, 12, 300))
    items = np.arange(1, 301, dtype=np.uint64)
    owner = np.repeat([0, 1], [(one > 0).sum(), (two > 0).sum()])
    times = signatures(owner, np.r_[items[one > 0], items[two > 0]], np.r_[one[one > 0], two[two > 0]], 2, 8000)
    assert abs((times[0] == times[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.02


def test_repeated_passages_cover_shared_words(spark):
    shared = [sentence(1000 + i, n) for i, n in enumerate((50, 51, 70, 200, 49, 20))]
    rows = []
    for i in range(60):
        parts = [sentence(i, 30 + i), shared[i % 6], sentence(500 + i, 10)]
        rows.append((i, " ".join(w for p in parts for w in p)))
    rows += [(r[0], r[1]) for r in ODD if r[0] != 9006]
    got: dict = {}
    for r in repeated_passages(documents(spark, rows)).collect():
        got.setdefault(r.doc_id, []).append((r.start, r.end))
    want = {i: [(30 + i, 30 + i + len(shared[i % 6]))] for i in range(60) if len(shared[i % 6]) >= 50}
    assert got == want


def passages(spark, rows):
    got: dict = {}
    for r in repeated_passages(documents(spark, rows)).collect():
        got.setdefault(r.doc_id, []).append((r.start, r.end))
    return {i: sorted(spans) for i, spans in got.items()}


def test_repeated_passages_at_every_place_in_a_document(spark):
    shared = sentence(1, 60)
    often = [w for i in range(5) for w in [*sentence(10 + i, 40), *shared]]
    rows = [(1, " ".join(often)), (2, " ".join(shared + sentence(2, 30))), (3, "word " * 3000), (4, "word " * 70)]
    want = {1: [(i * 100 + 40, i * 100 + 100) for i in range(5)], 2: [(0, 60)], 3: [(0, 3000)], 4: [(0, 70)]}
    assert passages(spark, rows) == want


def test_repeated_passages_whose_end_is_in_other_documents_too(spark):
    """The first ten words of a passage are shared with one document, the others with three."""
    rows, want = [], {}
    for i in range(0, 200, 10):
        shared, more = sentence(1000 + i, 60), sentence(2000 + i, 60)
        texts = [shared[10:] + more, sentence(3000 + i, 20) + shared + more, shared[10:] + more, sentence(4000 + i, 20) + shared]
        rows += [(i + k, " ".join(t)) for k, t in enumerate(texts)]
        want |= {i: [(0, 110)], i + 1: [(20, 140)], i + 2: [(0, 110)], i + 3: [(20, 80)]}
    assert passages(spark, rows) == want
