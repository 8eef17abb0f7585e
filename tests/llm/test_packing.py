import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.llm.packing import WordTokenizer, pack, pack_documents, packed_sequences, word_encoder
from vitrine.llm.tables import read_corpus_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def direct():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def words():
    return WordTokenizer(FILE, most_words=50)


def check_sequences(pieces):
    """Gapless sequences of at most 2048 tokens; each document whole; only powers of two below full length."""
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append((p.start, p.length, p.doc_tokens))
    for parts in (*by_sequence.values(), *by_doc.values()):
        at = 0
        for start, length, *_ in sorted(parts):
            assert start == at and length > 0
            at += length
        assert all(total == at for _, _, *totals in parts for total in totals)
    for parts in by_sequence.values():
        total = sum(n for _, n in parts)
        assert total <= 2048 and total & (total - 1) == 0


def test_sample_is_packed_whole(spark, data_root, direct):
    folder = f"{data_root}/sf0.01"
    pieces = packed_sequences(spark, folder).collect()
    check_sequences(pieces)
    texts = {r.doc_id: r.text for r in read_corpus_table(spark, folder, "documents").collect()}
    ids = {doc: [*direct(text), 1] for doc, text in texts.items()}
    assert {p.doc_id for p in pieces} == set(ids)
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert p.ids_crc32 == zlib.crc32(part.tobytes()) and p.doc_tokens == len(ids[p.doc_id])


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, " \n ", 5), (4, "word " * 9000, 5), (4, "word", 5)], "doc_id long, text string, length int"
    )
    out = pack_documents(docs.coalesce(1), word_encoder(FILE)).collect()
    assert sorted(p.doc_tokens for p in out if p.doc_id < 4) == [1, 1, 1]
    assert sum(p.length for p in out) == 3 + 9001 + 2
    assert pack_documents(docs.limit(0), word_encoder(FILE)).collect() == []


TEXTS = st.one_of(st.sampled_from("aB's t'LL12.,\n \u0301é<|>"), st.characters(exclude_categories=["Cs"]))


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text(alphabet=TEXTS, max_size=40))
def test_words_tokenize_as_whole_texts(words, direct, text):
    for case in (text, text + "<|endoftext|> x<|endoftext|>y"):
        assert np.frombuffer(words.encode(case.encode()), "<u4").tolist() == direct(case)


@given(st.lists(st.integers(1, 90), max_size=40))
def test_pack_covers_every_token_once(lengths):
    seen = defaultdict(int)
    for doc, _, length, _, _ in pack(lengths, 16, 1.0, 0.1):
        seen[doc] += length
    assert [seen[i] for i in range(len(lengths))] == lengths
