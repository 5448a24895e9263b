"""Subword encoding against the library that the model comes from."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from marketlens.llm import queries, subwords
from tests.conftest import data_dir
from tests.llm.made_up import ODD, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.vocabulary(MODEL)


def compare(texts, library, vocabulary):
    ids = subwords.encoded(pa.array(texts, pa.string()), vocabulary)
    want = library.encode([t or "" for t in texts], add_eos=True)
    assert ids.to_pylist() == want
    assert subwords.decoded(ids, vocabulary).to_pylist() == library.decode(want)


def test_odd_texts(library, vocabulary):
    runs = [" " * n + end for n in (*range(70), 1000) for end in ("", "the", "\n ")]
    texts = [None, "", "\n", "▁x", "a▁b", "x\0y", "ﬁ", "<s></s><unk>", "<0x0A>", "a　b", "日本語テキスト", "🙂👍🏽 \U0001f9ff", "=" * 777, "the" * 99, *runs]
    compare(texts, library, vocabulary)


def test_random_texts(library, vocabulary):
    rng = random.Random(1)
    alphabets = ["ab", "abcdefghij", "aeinrst ", "  \n\tab", "=-_#* ", "0123456789abcdef", "日本語中文的一是", "abcABC äöüéèñ.,;", "ing tion er the an "]
    compare(["".join(rng.choice(a) for _ in range(rng.randint(0, 60))) for a in alphabets for _ in range(500)], library, vocabulary)


def test_texts_made_of_pieces(library, vocabulary):
    """Neighbouring pieces overlap with others in every way, so the order of joins matters."""
    rng = random.Random(2)
    names = library.id_to_piece(list(range(259, library.vocab_size())))
    compare(["".join(rng.choice(names) for _ in range(rng.randint(1, 8))) for _ in range(20_000)], library, vocabulary)


def test_very_long_words(library, vocabulary):
    rng = random.Random(3)
    compare([" " * 100_000, "word" * 20_000, "a" * 100_000, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(50_000))], library, vocabulary)


def test_any_ids_can_be_decoded(library, vocabulary):
    rng = random.Random(4)
    lists = [[1] * rng.randint(0, 1) + [rng.choice([0, 259, 28705, rng.randrange(3, 259), rng.randrange(3, 32000)]) for _ in range(rng.randint(0, 9))] for _ in range(3000)]
    assert subwords.decoded(pa.array(lists, pa.list_(pa.int32())), vocabulary).to_pylist() == [library.decode(x) for x in lists]
    assert subwords.decoded(pa.array([None, []], pa.list_(pa.int32())), vocabulary).to_pylist() == [None, ""]


def test_odd_rows(spark, library, vocabulary):
    rows = subwords.encode(documents(spark, ODD), vocabulary).withColumn("back", subwords.decode("ids", vocabulary))
    got = rows.collect()
    text = dict(ODD)
    assert sorted(map(str, (r.doc_id for r in got))) == sorted(str(i) for i, _ in ODD)
    assert all(r.ids == library.encode(text[r.doc_id] or "", add_eos=True) and r.back == r.decoded == (text[r.doc_id] or "") for r in got)
    assert rows.limit(0).collect() == []


def test_digests_of_documents(spark, library):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    folder = data_dir("odd")
    want = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_eos=True)
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, queries.encoded_documents(spark, folder).collect())) == sorted(want)
