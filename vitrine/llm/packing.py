"""Pack token sequences of documents into training sequences of equal length and similar cost."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import read_corpus_table, text_bytes

SEQUENCE_TOKENS = 2048
END_ID = 1
# Tokens that are packed together at most, unless one document has more: 16 MB of ids.
GROUP_TOKENS = 4_000_000


class WordTokenizer:
    """Ids of a tokenizer that never joins characters across blanks.

    Each distinct word is tokenized once and its ids are kept as little-endian
    32-bit bytes. Both caches start afresh when they are full. Words of ASCII
    characters go straight to the model, after the lower-casing and splitting
    that the tokenizer's file describes; all others take the whole pipeline.
    """

    _PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")

    def __init__(self, path: str, most_words: int = 500_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.most_words = most_words
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _ids_of_piece(self, piece: str) -> bytes:
        if len(self.pieces) >= self.most_words:
            self.pieces.clear()
        found = np.array([t.id for t in self.tokenizer.model.tokenize(piece)], "<u4").tobytes()
        self.pieces[piece] = found
        return found

    def _ids_of_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.isprintable() and not any(t in text for t in self.added):
            pieces = self._PIECE.findall(text.lower())
            return b"".join(self.pieces.get(p) or self._ids_of_piece(p) for p in pieces)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        ids = list(map(self.words.get, words))
        if None in ids:
            if len(self.words) >= self.most_words:
                self.words.clear()
            for at, found in enumerate(ids):
                if found is None:
                    word = words[at]
                    ids[at] = self.words[word] = self.words.get(word) or self._ids_of_word(word)
        return b"".join(ids)


def sequence_sizes(tokens: int, size: int) -> list[int]:
    """Lengths of sequences that hold exactly ``tokens``: full ones, then powers of two for the rest."""
    full, rest = divmod(tokens, size)
    return [size] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(lengths: list[int], size: int, linear: float, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for every piece of every document.

    Documents longer than a sequence first fill whole ones. Then, by descending
    cost, each goes to the cheapest sequence with room for it, or is cut over the
    roomiest ones where none has. The cost of a piece is linear in its length
    plus quadratic, as attention within it is.
    """
    room = np.array(sequence_sizes(sum(lengths), size), np.int64)
    used = np.zeros(len(room), np.int64)
    cost = np.zeros(len(room))

    def put(doc: int, start: int, length: int, at: int) -> tuple[int, int, int, int, int]:
        offset = int(used[at])
        used[at] += length
        room[at] -= length
        cost[at] = np.inf if room[at] == 0 else cost[at] + linear * length + quadratic * length * length
        return doc, start, length, at, offset

    rest, at = [], 0
    for doc, length in enumerate(lengths):
        whole = length // size
        for k in range(whole):
            yield put(doc, k * size, size, at)
            at += 1
        if length % size:
            rest.append((length % size, doc, whole * size))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))  # the cost rises with the length
    for length, doc, start in rest:
        while length:
            best = int(np.where(room >= length, cost, np.inf).argmin())
            if room[best] < length:
                best = int(room.argmax())
            part = min(length, int(room[best]))
            yield put(doc, start, part, best)
            start, length = start + part, length - part


def pack_documents(
    docs: DataFrame, encoder: Callable[[], Callable[[bytes], bytes]], id_col: str = "doc_id", text_col: str = "text",
    size: int = SEQUENCE_TOKENS, end_id: int = END_ID, linear: float = 1.0, quadratic: float = 1 / 1024,
) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``size`` tokens without padding.

    ``encoder`` makes, once per task, a function from UTF-8 text to ids as
    little-endian 32-bit bytes; ``end_id`` follows each document. Each task packs
    its own rows in groups of bounded size, so nothing is shuffled. Only the last
    sequences of a group are shorter than ``size``; their lengths are powers of two.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (the bytes), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. A null text counts as empty and yields the end id
    alone. Repeated rows are packed as often as they occur. Other columns are left out.
    """
    narrow = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("_text"))
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_id], "<u4").tobytes()

    def packed(ids: pa.Array, tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = list(pack([len(t) // 4 for t in tokens], size, linear, quadratic))
        doc, start, length, sequence, offset = np.array(pieces, np.int64).T
        parts = [tokens[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
        totals = np.array([len(t) // 4 for t in tokens], np.int64)[doc]
        columns = [start, length, totals, first + sequence, offset]
        batch = pa.RecordBatch.from_arrays(
            [ids.take(pa.array(doc)), pa.array(parts, pa.binary()), *map(pa.array, columns)], names=[id_col, "ids", *names],
        )
        return batch, int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        next_id = TaskContext.get().partitionId() << 36
        held: list[pa.Array] = []
        tokens: list[bytes] = []
        total = 0
        for batch in batches:
            done = 0
            for row, text in enumerate(text_bytes(batch.column(1))):
                tokens.append(encode(text or b"") + end)
                total += len(tokens[-1]) // 4
                if total >= GROUP_TOKENS:
                    out, used = packed(pa.concat_arrays([*held, batch.column(0)[done : row + 1]]), tokens, next_id)
                    yield from _slices(out)
                    next_id, held, tokens, total, done = next_id + used, [], [], 0, row + 1
            held.append(batch.column(0)[done:])
        if tokens:
            yield from _slices(packed(pa.concat_arrays(held), tokens, next_id)[0])

    schema = T.StructType([narrow.schema[id_col], T.StructField("ids", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in names)])
    return narrow.mapInArrow(run, schema).select(id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def _slices(batch: pa.RecordBatch, rows: int = 2048) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def word_encoder(tokenizer_file: str) -> Callable[[], Callable[[bytes], bytes]]:
    """Encoder for :func:`pack_documents` from a tokenizer file whose tokens never span blanks."""
    def make() -> Callable[[bytes], bytes]:
        return WordTokenizer(tokenizer_file).encode

    return make


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048, with a checksum of each piece's ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_corpus_table(spark, tables_dir, "documents"), word_encoder(file))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
