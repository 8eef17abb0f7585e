"""Count greedy word pieces of texts in one pass over their characters."""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import read_corpus_table

# Longer parts of a text seldom return, so their counts are not kept.
MOST_KEPT_CHARS = 100


class PieceCounter:
    """Number of longest-match pieces of a word, from an automaton over the vocabulary's trie.

    A state stands for the part of the word since the last piece that is certain.
    Where no vocabulary entry goes on with the next character, the automaton
    follows the failure link: the pieces that the part is sure to begin with are
    counted by a number stored with the link, and the state moves to what is left
    of it. No piece is cut out or looked up again, so the time is linear.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        """``first``: pieces that begin a word; ``later``: pieces that go on with it."""
        self.next: list[dict[str, int]] = [{}, {}]  # state 0 begins a word, state 1 goes on with it
        whole = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in filter(None, pieces):
                state = root
                for char in piece:
                    state = self.next[state].setdefault(char, len(self.next))
                    if state == len(self.next):
                        self.next.append({})
                        whole.append(False)
                whole[state] = True
        self.fail = [-1] * len(self.next)  # -1: no piece fits, whatever follows
        self.popped = [0] * len(self.next)
        waiting = deque([0, 1])
        while waiting:
            state = waiting.popleft()
            for char, child in self.next[state].items():
                waiting.append(child)
                if whole[child]:
                    self.fail[child], self.popped[child] = 1, 1
                    continue
                at, popped = self.fail[state], self.popped[state]
                while at >= 0 and char not in self.next[at]:
                    at, popped = self.fail[at], popped + self.popped[at]
                if at >= 0:
                    self.fail[child], self.popped[child] = self.next[at][char], popped

    def __call__(self, word: str) -> int | None:
        """Pieces of ``word``, or None if it can't be built from the vocabulary."""
        state, count = 0, 0
        for char in word:
            while char not in self.next[state]:
                count += self.popped[state]
                state = self.fail[state]
                if state < 0:
                    return None
            state = self.next[state][char]
        while state > 1:
            count += self.popped[state]
            state = self.fail[state]
        return None if state < 0 else count


# Blanks separate words; a character that is neither letter nor digit is a word of its own.
_WORD = re.compile(r"[^\W_]+|[^\w\s]|_")


def count_tokens(
    docs: DataFrame, vocabulary: Callable[[], tuple[list[str], list[str]]], id_col: str = "doc_id", text_col: str = "text",
    max_word_chars: int | None = None, most_words: int = 500_000,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_tokens`` and ``n_unknown``.

    ``vocabulary`` returns the pieces that begin words and those that go on with
    them. A word that can't be built from them is one unknown token, and so is one
    longer than ``max_word_chars``, if that is given. Each distinct word is counted once,
    until the store of counts is full and starts afresh. Null and empty texts have
    no words. Other columns are left out.
    """
    narrow = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("_text"))
    names = ["n_words", "n_tokens", "n_unknown"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter(*vocabulary())
        known: dict[str, tuple[int, int, int]] = {}

        def count(part: str) -> tuple[int, int, int]:
            found = [None if max_word_chars and len(w) > max_word_chars else pieces(w) for w in _WORD.findall(part)]
            unknown = found.count(None)
            counts = len(found), sum(filter(None, found)) + unknown, unknown
            if len(part) <= MOST_KEPT_CHARS:
                if len(known) >= most_words:
                    known.clear()
                known[part] = counts
            return counts

        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                counts = [known.get(part) or count(part) for part in (text or "").split()]
                rows.append(tuple(map(sum, zip(*counts, strict=True))) if counts else (0, 0, 0))
            columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *names])

    return narrow.mapInArrow(run, T.StructType([narrow.schema[id_col], *(T.StructField(n, T.LongType()) for n in names)]))


def pieces_of(model_file: str) -> Callable[[], tuple[list[str], list[str]]]:
    """Vocabulary for :func:`count_tokens` from a SentencePiece model: its pieces with and without a word start."""
    def read() -> tuple[list[str], list[str]]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        return [p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if p[0] != "▁"]

    return read


def word_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_corpus_table(spark, tables_dir, "documents"), pieces_of(file))
