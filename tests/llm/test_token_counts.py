import os

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.token_counts import PieceCounter, count_tokens, pieces_of, word_piece_counts
from vitrine.llm.tables import read_corpus_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def greedy(word, first, later):
    """Longest matches from the left, piece by piece."""
    count, at = 0, 0
    while at < len(word):
        pieces = later if at else first
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return None
        count, at = count + 1, end
    return count


PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


@settings(deadline=None, max_examples=500)
@given(PIECES, PIECES, st.lists(st.text("abcd", max_size=12), max_size=20))
def test_counts_equal_greedy_matching(first, later, words):
    count = PieceCounter(first, later)
    assert [count(w) for w in words] == [greedy(w, first, later) for w in words]


def test_sample_equals_word_piece_tokenizer(spark, data_root):
    from tokenizers import Tokenizer, models, pre_tokenizers

    first, later = pieces_of(MODEL)()
    vocabulary = {"[UNK]": 0}
    for piece in [*first, *("##" + p for p in later)]:
        vocabulary.setdefault(piece, len(vocabulary))
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = {r.doc_id: r.text for r in read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect()}
    found = {r.doc_id: r.n_tokens for r in word_piece_counts(spark, f"{data_root}/sf0.001").collect()}
    assert found == {doc: len(tokenizer.encode(text).ids) for doc, text in texts.items()}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a" * 101), (5, "the the"), (5, "the the"), (6, "a-b " * 50_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_words int")
    out = {r.doc_id: tuple(r)[1:] for r in count_tokens(docs, pieces_of(MODEL)).collect()}
    first, later = map(set, pieces_of(MODEL)())
    assert {r.n_tokens for r in count_tokens(docs.where("doc_id = 4"), pieces_of(MODEL), max_word_chars=100).collect()} == {1}
    assert out == {1: (0, 0, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (1, greedy("a" * 101, first, later), 0), 5: (2, 2, 0), 6: (150_000, 150_000, out[6][2])}
    assert count_tokens(docs.limit(0), pieces_of(MODEL)).collect() == []
