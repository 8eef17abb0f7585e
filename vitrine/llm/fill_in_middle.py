"""Turn texts into fill-in-the-middle examples, cut at line borders, and back."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import read_corpus_table, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
SPAN = 16  # links of a lane that one link of the lane above spans
ADDED = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint"


class LineSkipList:
    """The lines of a text under express lanes, to find where the k-th line ends.

    Lane 0 has one link per line, with its width in lines (1) and in code points.
    A link of a higher lane spans ``SPAN`` links of the lane below and carries the
    sums of their widths.
    """

    def __init__(self, text: str):
        chars = [len(line) + 1 for line in text.split("\n")]
        chars[-1] -= 1  # no line feed ends the last line
        if not chars[-1]:
            chars.pop()
        self.lanes = [([1] * len(chars), chars)]
        while len(chars) > SPAN:
            self.lanes.append(tuple([sum(w[i : i + SPAN]) for i in range(0, len(w), SPAN)] for w in self.lanes[-1]))
            chars = self.lanes[-1][1]
        self.n = sum(self.lanes[-1][0])

    def chars_before(self, lines: int) -> int:
        """Code points in the first ``lines`` lines: walk along each lane while a whole link fits, then descend."""
        at = passed = 0
        for units, chars in reversed(self.lanes):
            at *= SPAN
            while at < len(units) and units[at] <= lines:
                lines -= units[at]
                passed += chars[at]
                at += 1
        return passed


def rearrange(text: str, draws: tuple[int, int, int, int], fim_percent: int, spm_percent: int) -> tuple:
    """(new text, lines, form, code points of the prefix, of the middle), as the four numbers drawn say."""
    lines = LineSkipList(text)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= fim_percent:
        return text, lines.n, "plain", None, None
    start, end = (lines.chars_before(cut) for cut in sorted(draw % (lines.n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < spm_percent:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", lines.n, "spm", start, end - start
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", lines.n, "psm", start, end - start


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fim_percent: int = 100, spm_percent: int = 50, seed: int = SEED,
) -> DataFrame:
    r"""``docs`` with texts rearranged so that a model learns to write a missing middle.

    A text of n lines, each with its ``\n``, is cut after two of the borders 0 to
    n. The parts follow each other as prefix, suffix, middle (``form`` psm) or
    suffix, prefix, middle (spm), each behind its mark. Which borders and which
    form is drawn from a hash of the seed and the document's id, so it doesn't
    change between runs; rows that repeat an id draw the same, null ids as ''.

    Empty texts, those that hold one of the marks already, and all but
    ``fim_percent`` of the rest stay as they are (plain, without lengths). A null
    text becomes ''. The added columns ``n_units``, ``form``, ``prefix_chars`` and
    ``middle_chars`` replace input columns of these names; others stay.
    :func:`original_text` gives the text back.
    """
    added = T.StructType.fromDDL(ADDED)
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added.names])
    names = [*rows.columns, *added.names]
    id_at, text_at = names.index(id_col), names.index(text_col)
    types = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for key, text in zip(batch.column(id_at).to_pylist(), text_bytes(batch.column(text_at)), strict=True):
                digest = sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                draws = tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
                new, *rest = rearrange((text or b"").decode("utf-8", "surrogateescape"), draws, fim_percent, spm_percent)
                made.append((new.encode("utf-8", "surrogateescape"), *rest))
            columns = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(types)]
            given = batch.columns
            given[text_at] = columns[0].cast(pa.string(), safe=False)
            yield pa.RecordBatch.from_arrays([*given, *columns[1:]], names=names)

    return rows.mapInArrow(apply, T.StructType([*rows.schema.fields, *added.fields]))


def original_text(text: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged into ``text``; no part of it holds a mark."""
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text)


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, form, lengths, and SHA-256 of the rearranged and of the restored text."""
    made = fill_in_middle(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
