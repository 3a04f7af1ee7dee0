"""Ids and decoded texts against the ``sentencepiece`` library."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from driverlens.llm.subword_pieces import MODEL_FILE, PieceCodec, decode_ids, encode_texts, piece_report


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def codec(model_path):
    with open(model_path, "rb") as file:
        return PieceCodec(file.read())


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def plain(library, text):
    return library.encode(text or "", add_bos=True, add_eos=True)


@pytest.mark.parametrize(
    "text",
    [None, "", " ", "▁", "the end", " " * 47, "a" * 999, "².5_x", "<s></s><0x41><unk>", "\x00\n\t", "執é́😀 Привет", "it's 1234."],
)
def test_odd_texts(codec, library, text):
    assert numbers(codec.encode(text)) == plain(library, text)
    assert codec.decode(codec.encode(text)) == library.decode(plain(library, text))


def test_random_texts_and_ids(codec, library):
    rng = random.Random(7)
    characters = "   ▁aeiotnhs thequ.,\n\tПрие執é́😀\x00<s>0x41>²_"
    for _ in range(20_000):
        text = "".join(rng.choices(characters, k=rng.randint(0, 40)))
        assert numbers(codec.encode(text)) == plain(library, text), repr(text)
        ids = [rng.choice((rng.randrange(263), rng.randrange(32_000))) for _ in range(rng.randint(0, 8))]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_long_words_take_linear_time(codec, library):
    text = "qwertyuiopasdfghjk" * 20_000
    start = time.monotonic()
    assert numbers(codec.encode(text)) == plain(library, text)
    assert time.monotonic() - start < 20


def test_columns_pass_through(spark, model_path):
    rows = spark.createDataFrame([(1, "two words", "x"), (2, None, "y")], "id int, text string, ids string")
    found = decode_ids(encode_texts(rows, model_path), model_path).orderBy("id").collect()
    assert [(r.id, r.text, r.decoded) for r in found] == [(1, "two words", "two words"), (2, None, "")]
    nothing = spark.createDataFrame([(None,)], "ids binary")
    assert decode_ids(nothing, model_path).first().decoded is None


def test_report_equals_the_library(spark, data_root, library):
    folder = f"{data_root}/sf0.001"
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = plain(library, row.text)
        expected[row.doc_id] = len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids).encode())
    found = piece_report(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
