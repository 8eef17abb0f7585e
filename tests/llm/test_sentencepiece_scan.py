import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from vitrine.llm import sentencepiece_scan
from vitrine.llm.sentencepiece_scan import PieceModel, encode_short, encode_texts, encoded_documents, path_states, prepared, trace, transfer
from vitrine.llm.tables import read_corpus_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MODEL, LIBRARY = PieceModel(FILE), SentencePieceProcessor(model_file=FILE)
TEXTS = st.lists(st.one_of(st.sampled_from(["the", "ing", "tion", " ", "  ", "\n", "aaaa", "é", "日本", "0", "s", "<s>", "==="]), st.characters(exclude_categories=["Cs"], exclude_characters="\0")), max_size=25).map("".join)


def unpacked(ids):
    return np.frombuffer(ids, np.int32).tolist()


def in_chunks(text, size):
    whole = prepared(text)
    cuts = [*range(0, len(whole), size), len(whole)]
    states = path_states([transfer(MODEL, whole, a, b) for a, b in zip(cuts, cuts[1:], strict=False)])
    return unpacked(b"".join(trace(MODEL, whole, a, b, states[k], states[k + 1]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))))


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 12))
def test_ids_equal_the_library_whole_and_in_chunks(text, size):
    expected = LIBRARY.encode(text)
    assert unpacked(encode_short(MODEL, [text])[0]) == expected
    if text:
        assert in_chunks(text, size) == expected


@pytest.mark.parametrize("chunk", [700, 32_768])
def test_sample_equals_the_library(spark, data_root, chunk):
    docs = read_corpus_table(spark, f"{data_root}/sf0.001", "documents")
    found = {r.doc_id: r.ids for r in encode_texts(docs, FILE, chunk_chars=chunk).collect()}
    assert found == {r.doc_id: LIBRARY.encode(r.text) for r in docs.collect()}


def test_few_words_are_remembered(monkeypatch):
    monkeypatch.setattr(sentencepiece_scan, "MOST_WORDS", 5)
    monkeypatch.setattr(sentencepiece_scan, "MOST_PAIRS", 5)
    model, text = PieceModel(FILE), " ".join(f"word{i % 9} {'x' * (i % 60)}" for i in range(200))
    assert unpacked(encode_short(model, [text])[0]) == LIBRARY.encode(text)
    assert not model.words and len(model.pairs) <= 5


def test_texts_read_back(spark, data_root):
    texts = {r.doc_id: r.text for r in read_corpus_table(spark, f"{data_root}/sf0.01", "documents").collect()}
    assert {r.doc_id: r.text for r in encoded_documents(spark, f"{data_root}/sf0.01").collect()} == texts


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a" * 3000), (5, "x y"), (5, "x y"), (6, "one " * 700), (6, "other" * 600)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    out = sorted((r.doc_id, r.ids) for r in encode_texts(docs, FILE, chunk_chars=500).collect())
    assert out == [(doc, LIBRARY.encode(text or "")) for doc, text in rows]
    assert encode_texts(docs.limit(0), FILE).collect() == []
