"""SentencePiece ids and texts against the sentencepiece library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from bankfeeds.llm import piece_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    out = ["", " ", "a  b ", " a", "ﬁ ½ Ａ x　y\tz\n\r", "q\0r ​", "▁x ▁", "a" * 900, " " * 3000 + "x", "é" * 500, "日本語の文章です。" * 20,
           "👍🏽 ok", "<s> </s> <0x0A> <unk>", "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789+/") for _ in range(30_000))]
    for letters in ("thean ionrs", "ab ▁ \n\t", "aAbB  .,-=#"):
        out += ["".join(rng.choice(letters) for _ in range(200)) for _ in range(60)]
    return [*out, " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(60_000))]


def test_documents(spark, path, texts):
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*enumerate(texts), (None, None), (0, texts[0]), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    encoded = piece_bpe.encode_documents(docs, path)
    want = [(i, known.encode(t or ""), known.decode(known.encode(t or ""))) for i, t in rows]
    assert sorted(map(repr, map(tuple, piece_bpe.decode_documents(encoded, path).collect()))) == sorted(map(repr, want))
    assert piece_bpe.encode_documents(docs.limit(0), path).count() == 0


def test_long_texts_in_parts(path, texts, monkeypatch):
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    monkeypatch.setattr(piece_bpe, "SLICE_CHARS", 70)
    with open(path, "rb") as file:
        codec = piece_bpe.codec(file.read())
    for text in texts[:-1]:
        assert codec.encode_text(text).tolist() == known.encode(text)


def test_bytes_that_form_no_character(path):
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        codec = piece_bpe.codec(file.read())
    ids = [*codec.byte_ids[[0xE6, 0x97, 0x41, 0xFF, 0xC3, 0xA9]].tolist(), 0]
    assert codec.decode(piece_bpe.np.array(ids)) == known.decode(ids)
