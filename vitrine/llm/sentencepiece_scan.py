"""Encode texts with a SentencePiece BPE model, long ones in chunks that run in parallel.

The encoding of a text is the only sequence of pieces in which every neighbouring
pair is the encoding of its own text. That makes encoding a search for a path, which
can be cut anywhere: a chunk is summed up by a matrix that says which piece across its
start can lead to which piece across its end, with weight 0 for a possible path and
minus infinity otherwise. Matrices of neighbouring chunks combine by the max-plus product,
pair by pair until one is left; the piece across each cut is then found on the way back.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import read_corpus_table, written

CHUNK_CHARS = 32_768
# Entries of each cache of a Python worker, at about 250 bytes each: 40 MB for words, 20 MB for pairs.
MOST_WORDS, MOST_PAIRS = 80_000, 80_000
# Texts that are encoded or decoded together.
TEXTS_TOGETHER = 256
# Merging takes time with the square of a word's length, the search for a path in proportion to it.
SHORT_WORD = 48
BLANK = "▁"
NEVER = -1e30


class PieceModel:
    """Pieces of a BPE model and the pairs of them that may stand side by side."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.library = model
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.begun = {p[:n] for p in self.ids for n in range(2, len(p) + 1)}
        self.text = [b"" if i in special else model.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        for value, i in enumerate(self.bytes):
            self.text[i] = bytes([value])
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.ids = {p: i for p, i in self.ids.items() if self.merged(p) == [p]}  # others never come out of merging
        if any(BLANK in p.lstrip(BLANK) or "\n" in p or "\t" in p for p in self.ids):
            raise ValueError("pieces that go on after a blank or hold line ends or tabs are not supported")

    def merged(self, text: str) -> list[str]:
        """Characters of a short text joined by the best-scored pair, again and again."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores:
            best = max(scores)
            if best == NEVER:
                break
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces side by side stay as they are."""
        if right[0] == BLANK != left[-1]:
            return True
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return found

    def following(self, text: str, at: int) -> Iterator[str]:
        """Pieces that start at a place: entries of the model, and the character itself."""
        yield text[at]
        for end in range(at + 2, len(text) + 1):
            piece = text[at:end]
            if piece not in self.begun:
                return
            if piece in self.ids:
                yield piece

    def word(self, text: str) -> list[int]:
        """Ids of a text without blanks inside: merged if it is short, else by the search with a single start."""
        if len(text) <= SHORT_WORD:
            return self.numbered(self.merged(text))
        last: list[str | None] = [""] + [None] * len(text)
        for at in range(len(text)):
            before = last[at]
            if before is not None:
                for piece in self.following(text, at):
                    if not before or self.fits(before, piece):
                        last[at + len(piece)] = piece
        pieces, at = [], len(text)
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        return self.numbered(pieces[::-1])

    def numbered(self, pieces: list[str]) -> list[int]:
        out = []
        for piece in pieces:
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return out


# A word with the blanks before it. Line ends and tabs, which no piece of a model holds, stand alone.
_PART = re.compile(f"{BLANK}+[^{BLANK}\n\t]*|[^{BLANK}\n\t]+|[\n\t]")


_START = re.compile(f"[^{BLANK}]{BLANK}")


def prepared(text: str) -> str:
    return BLANK + text.replace(" ", BLANK) if text else ""


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The model with all that it has learned of words and pairs, kept for a worker's next task."""
    return PieceModel(model_file)


def encode_words(model: PieceModel, texts: list[str]) -> list[bytes]:
    """Ids of each of these prepared texts, which start where words do; words are looked up or searched together."""
    parts = [_PART.findall(text) for text in texts]
    new = {part: model.older_words.get(part) for part in set().union(*parts) if part not in model.words}
    # The library starts every text with a blank, as most words here do, and is quick with many words at once.
    unknown = [part for part, ids in new.items() if ids is None and part[0] == BLANK != part and "\0" not in part]
    if unknown:
        ids = model.library.encode([part[1:].replace(BLANK, " ") for part in unknown], num_threads=1)
        new |= zip(unknown, map(packed, ids), strict=True)
    new |= {part: packed(model.word(part)) for part, ids in new.items() if ids is None}
    model.words |= new
    out = [b"".join(map(model.words.__getitem__, found)) for found in parts]
    if len(model.words) > MOST_WORDS:
        model.older_words, model.words = model.words, {}
    return out


def packed(ids: list[int]) -> bytes:
    """Ids as 32-bit numbers, which take a tenth of the room of a list."""
    return array("i", ids).tobytes()


def id_lists(texts: list[bytes]) -> pa.ListArray:
    """Packed ids of each text as an Arrow column."""
    ends = np.cumsum([0, *map(len, texts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(texts), np.int32)))


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which bound what a worker holds at a time."""
    return (batch.slice(at, TEXTS_TOGETHER) for batch in batches for at in range(0, batch.num_rows, TEXTS_TOGETHER))


def encode_short(model: PieceModel, texts: list[str | None]) -> list[bytes]:
    """Ids of each text, packed; some hundred texts are taken at a time."""
    groups = (texts[at : at + TEXTS_TOGETHER] for at in range(0, len(texts), TEXTS_TOGETHER))
    return [ids for group in groups for ids in encode_words(model, [prepared(text or "") for text in group])]


def word_starts(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The first and the last place within a chunk where a word starts, which no piece reaches across."""
    first = _START.search(text, start, end)
    if first is None:
        return None
    last = text.rindex(BLANK, first.end() - 1, end)
    while text[last - 1] == BLANK:
        last -= 1
    return first.end() - 1, last


State = tuple[int, str]  # how far a piece reaches past a cut, and the piece


def states_at(model: PieceModel, text: str, cut: int) -> list[State]:
    """Every piece that could hold the character before ``cut``."""
    if cut == 0:
        return [(0, "")]
    return [
        (start + len(piece) - cut, piece)
        for start in range(max(0, cut - model.longest), cut) for piece in model.following(text, start) if start + len(piece) >= cut
    ]


def reach(model: PieceModel, text: str, start: int, end: int, entries: list[State]) -> list[dict[str, dict[int, str]]]:
    """For each place after ``start``: the last piece before it, and by entry the piece before that one."""
    span = end - start + model.longest + 1
    places: list[dict[str, dict[int, str]]] = [{} for _ in range(span)]
    for number, (past, piece) in enumerate(entries):
        places[past].setdefault(piece, {})[number] = ""
    for at in range(end - start):
        for before, paths in places[at].items():
            for piece in model.following(text, start + at):
                if not before or model.fits(before, piece):
                    onward = places[at + len(piece)].setdefault(piece, {})
                    for number in paths:
                        onward[number] = before
    return places


def transfer(model: PieceModel, text: str, start: int, end: int) -> list[tuple[State, State]]:
    """The finite entries of a chunk's matrix: pieces across its start and end that a path connects."""
    words = word_starts(text, start, end)
    if words:  # what comes before the first word and after the last start don't depend on each other
        heads = {before for before, _ in transfer(model, text, start, words[0])}
        tails = _leaving(model, text, words[1], end, [(0, "")])
        return [(before, after) for before in heads for _, after in tails]
    return _leaving(model, text, start, end, states_at(model, text, start))


def _leaving(model: PieceModel, text: str, start: int, end: int, entries: list[State]) -> list[tuple[State, State]]:
    places = reach(model, text, start, end, entries)
    return [
        (entries[number], (past, piece))
        for past in range(model.longest + 1) if end - start + past < len(places)
        for piece, paths in places[end - start + past].items() if past < len(piece) for number in paths
    ]


Matrix = list[tuple[State, State]]


def product(left: Matrix, right: Matrix) -> Matrix:
    """The matrix of two neighbouring chunks together."""
    onward: dict[State, set[State]] = {}
    for middle, after in right:
        onward.setdefault(middle, set()).add(after)
    reached: dict[State, set[State]] = {}
    for before, middle in left:
        reached.setdefault(before, set()).update(onward.get(middle, ()))
    return [(before, after) for before, found in reached.items() for after in found]


def path_states(matrices: list[Matrix]) -> list[State]:
    """The piece across each cut on the one path through all chunks, which ends where the text does."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        parts = levels[-1]
        levels.append([product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)])
    states = [(0, ""), next(after for before, after in levels[-1][0] if before == (0, "") and after[0] == 0)]
    for parts in levels[-2::-1]:
        cuts = states[:1]
        for i, leave in enumerate(states[1:]):
            if 2 * i + 1 < len(parts):
                ways_out = {middle for middle, after in parts[2 * i + 1] if after == leave}
                cuts.append(next(middle for before, middle in parts[2 * i] if before == states[i] and middle in ways_out))
            cuts.append(leave)
        states = cuts
    return states


def trace(model: PieceModel, text: str, start: int, end: int, entry: State, leave: State) -> bytes:
    """Ids of a chunk between the pieces across its start and its end; the latter belongs to it."""
    words = word_starts(text, start, end)
    if words:
        (_, last), = _leaving(model, text, start, words[0], [entry])
        head = trace(model, text, start, words[0], entry, last)
        return head + encode_words(model, [text[words[0] : words[1]]])[0] + trace(model, text, words[1], end, (0, ""), leave)
    places = reach(model, text, start, end, [entry])
    at, piece, pieces = end - start + leave[0], leave[1], []
    while (at, piece) != entry:
        pieces.append(piece)
        at, piece = at - len(piece), places[at][piece][0]
    return packed(model.numbered(pieces[::-1]))


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document: its id and ``ids``, as SentencePiece encodes its text with this model.

    Texts longer than ``chunk_chars`` are cut into chunks that are encoded in
    tasks of their own: each chunk yields its matrix, the matrices of a text are
    combined in order, and each chunk is then traced back between the pieces found
    across its ends. A text's matrices meet in one row, which is shorter than the
    text. Null and empty texts have no ids. Rows that repeat an id are encoded each
    for itself. Other columns are left out.
    """
    narrow = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    key = narrow.schema["id"]
    ids_type = T.StructField("ids", T.ArrayType(T.IntegerType()))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in in_parts(batches):
            ids = id_lists(encode_short(model, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])

    brief = narrow.where(~is_long).mapInArrow(short, T.StructType([key, ids_type]))

    # Each chunk goes with as much text on both sides as a piece can take.
    margin = 64
    whole = F.concat(F.lit(BLANK), F.translate("text", " ", BLANK)).alias("text")
    cuts = F.posexplode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))).alias("chunk", "start")
    row = F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id")  # fixed as soon as the chunks are written
    long_texts = narrow.where(is_long).select(row, whole)
    chunks = written(
        long_texts.select("id", "text", cuts).select(
            "id", "chunk", F.least("start", F.lit(margin)).alias("from"), F.least(F.lit(chunk_chars), F.length("text") - F.col("start")).alias("size"),
            F.expr(f"substring(text, greatest(start - {margin}, 0) + 1, least(start, {margin}) + {chunk_chars + margin})").alias("text"),
        ).repartition("id", "chunk"), "sentencepiece-chunks",
    )
    state, kind = "struct<past:int,piece:string>", pa.struct([("past", pa.int32()), ("piece", pa.string())])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            found = [
                [{"a": dict(zip(("past", "piece"), a, strict=True)), "b": dict(zip(("past", "piece"), b, strict=True))}
                 for a, b in transfer(model, r["text"], r["from"], r["from"] + r["size"])] for r in batch.to_pylist()
            ]
            matrices = pa.array(found, pa.list_(pa.struct([("a", kind), ("b", kind)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), matrices], names=["id", "chunk", "matrix"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.to_pylist()):
                matrices = [[((m["a"]["past"], m["a"]["piece"]), (m["b"]["past"], m["b"]["piece"])) for m in c["matrix"]] for c in row["chunks"]]
                found = path_states(matrices)
                entry, leave = ([{"past": a, "piece": b} for a, b in part] for part in (found[:-1], found[1:]))
                chunk = pa.array(range(len(entry)), pa.int32())
                ids = batch.column(0).slice(at, 1).take(pa.array([0] * len(entry)))
                yield pa.RecordBatch.from_arrays([ids, chunk, pa.array(entry, kind), pa.array(leave, kind)], names=["id", "chunk", "entry", "leave"])

    def trace_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            ids = [
                trace(model, r["text"], r["from"], r["from"] + r["size"], tuple(r["entry"].values()), tuple(r["leave"].values()))
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), id_lists(ids)], names=["id", "chunk", "ids"])

    id_type = long_texts.schema["id"].dataType.simpleString()
    matrices = chunks.mapInArrow(sum_up, f"id {id_type}, chunk int, matrix array<struct<a:{state},b:{state}>>")
    paths = matrices.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("chunk", "matrix"))).alias("chunks")).mapInArrow(
        connect, f"id {id_type}, chunk int, entry {state}, leave {state}")
    traced = chunks.join(paths, ["id", "chunk"]).mapInArrow(trace_back, f"id {id_type}, chunk int, ids array<int>")
    joined = traced.groupBy("id").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))
    return brief.union(joined.select("id.id", "ids")).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per document: its id, ``ids`` and the ``text`` that they stand for; null ids give an empty text."""
    narrow = encoded.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{ids_col}`").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = piece_model(model_file).text
        for batch in in_parts(batches):
            column = batch.column(1)
            ids, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            # One text's ids at a time: as Python numbers they take ten times the room.
            whole = [b"".join(map(text.__getitem__, ids[a:b].tolist())).removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(whole, pa.string())], names=[id_col, "ids", "text"])

    return narrow.mapInArrow(run, T.StructType([*narrow.schema.fields, T.StructField("text", T.StringType())]))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids and the text read back from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_ids(encode_texts(read_corpus_table(spark, tables_dir, "documents"), file), file)
