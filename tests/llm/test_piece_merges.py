"""Merge-type encoding against the sentencepiece library."""

from __future__ import annotations

import os

import numpy as np
import pytest

from farelane.llm import piece_merges

RNG = np.random.default_rng(5)


@pytest.fixture(scope="module")
def vocabulary():
    return piece_merges.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_merges.MODEL))[0]


@pytest.fixture(scope="module")
def texts():
    letters = list("aeinorst   ._-0123\n\té中▁\U0001F389")
    noise = ["".join(RNG.choice(letters, n)) for n in RNG.integers(1, 300, 300)]
    words = " ".join("".join(RNG.choice(list("aeinorst"), n)) for n in RNG.integers(1, 12, 200_000))
    return [None, "", " ", "   ", "▁", "a", " a", "a ", "<s> </s> <0x41> <unk>", "\0", "x" * 50_000, " " * 3000, "é" * 1000, words, *noise, *noise[:5]]


def test_ids_and_decoded_texts_equal_the_library(spark, vocabulary, texts):
    docs = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int")
    rows = {r.doc_id or 0: r for r in piece_merges.decode(piece_merges.encode(docs)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = vocabulary.model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids and rows[i].decoded == vocabulary.model.decode(ids)


def test_no_documents_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert piece_merges.decode(piece_merges.encode(docs.where("false"))).count() == 0
    missing = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert [r.decoded for r in piece_merges.decode(missing).collect()] == [None]


def test_vocabulary_of_another_kind_is_refused(vocabulary):
    other = piece_merges.MergeVocabulary.__new__(piece_merges.MergeVocabulary)
    other.__dict__ = {**vocabulary.__dict__, "costs": {piece: -cost for piece, cost in vocabulary.costs.items()}}
    with pytest.raises(ValueError, match="ordered merges"):
        other.encode_words(["▁understanding"])
