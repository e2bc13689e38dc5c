"""Exact round trips, and the library's own encoding where nothing is dropped."""

import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import piece_codec
from quarry.llm.piece_codec import PieceCodec, Pieces, encoded_documents

TEXTS = ["", " ", "Hello world,  this is   spaced\n\n  out\tand tabbed ", "▁under▁ <s> <0x41> </s>", "漢字 😀 é é ﬁ İ\r\n\0",
         "x" * 3000, "The thion ofthere andthat " * 50]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_same_pieces_as_the_library_without_dropout(model):
    from sentencepiece import SentencePieceProcessor
    own, library = PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        if "▁" not in text and "\0" not in text:
            assert own.encode(text).tolist() == library.encode(text), text


def test_every_seed_decodes_and_cuts_differ(model):
    text, cuts = "Understanding international communication " * 5, set()
    for seed in range(4):
        codec = PieceCodec(model, 0.3, seed)
        assert codec.encode(text).tolist() == PieceCodec(model, 0.3, seed).encode(text).tolist()
        cuts.add(tuple(codec.encode(text).tolist()))
        assert [codec.decode(codec.encode(t)) for t in [*TEXTS, text]] == [*TEXTS, text]
    assert len(cuts) == 4


def test_matrix_and_agenda_cut_alike(model):
    codec = PieceCodec(model, 0.2, 5)
    for word in [" international", "unverständlich", "x漢y", "aaaaaaaaaaaaaaaaaaaa", "の", " thereofandthat"]:
        for key in range(20):
            (_, (got,)), = codec.cut_alike([word], codec_keys(key))
            assert [codec.ids.get(p, -1 - ord(p[0])) for p in codec.cut(word.replace(" ", "▁"), key)] == got.tolist()


def codec_keys(key):
    return np.array([key], dtype=np.uint64)


def test_any_text_comes_back(model):
    codec = PieceCodec(model, 0.5, 9)

    @settings(max_examples=200, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n▁<>ae"), st.characters(exclude_categories=["Cs"]))))
    def check(text):
        assert codec.decode(codec.encode(text)) == text

    check()


def test_documents(spark):
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, TEXTS[2]])] + [(None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_pieces int")
    got = encoded_documents(frame).collect()
    assert len(got) == len(rows) and all(r.lossless for r in got)
    pieces = Pieces(spark, seed=3)
    back = frame.select("text", pieces.encode("text").alias("ids")).select("text", pieces.decode("ids").alias("back"))
    assert all(r.back == r.text for r in back.collect())
    assert encoded_documents(frame.limit(0)).collect() == []


def test_a_worker_keeps_no_words_after_a_task(spark):
    texts = pd.Series(["some words to cut", None, "and some more"])
    assert [i is None for part in Pieces(spark)._encode.func(iter([texts])) for i in part] == [False, True, False]
    assert [any(codec.known) for codec in piece_codec._codecs.values()] == [False]
