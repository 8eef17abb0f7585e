"""Drop lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.shared_units import units_to_drop
from vitrine.llm.tables import read_corpus_table, rewrite_texts

MIN_CHARS = 40
MIN_DOCS = 5


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without blanks at its ends and without ASCII case; None if it is short."""
    line = line.strip().lower()  # of bytes: ASCII blanks and letters only
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return blake2b(line, digest_size=16).digest()


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, report: bool = True,
) -> DataFrame:
    r"""``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines end at ``\n`` and compare equal without ``[\x20\x09-\x0D]`` at their
    ends and in any ASCII case. A shared line stays, with all its occurrences, in
    the document with the largest id that holds it. Lines under ``min_chars``
    code points always stay. What is left keeps its order, joined by ``\n``.

    With ``report``, the columns ``n_lines`` and ``n_dropped`` are added and
    replace input columns of those names. A null text stays null and counts as
    one line; an empty text is one empty line. Documents with a null id are left
    as they are. Rows that repeat an id count as one document.
    """
    def keys(text: bytes) -> Iterator[bytes]:
        return filter(None, (_key(line, min_chars) for line in text.split(b"\n")))

    def rewrite(text: bytes | None, marks: list[bytes] | None) -> tuple:
        lines = [] if text is None else text.split(b"\n")
        kept = lines
        if marks:
            dropped = set(marks)
            kept = [line for line in lines if _key(line, min_chars) not in dropped]
        new = text if len(kept) == len(lines) else b"\n".join(kept)
        return (new, max(1, len(lines)), len(lines) - len(kept))[: 3 if report else 1]

    marks = units_to_drop(docs, id_col, text_col, keys, "max", min_docs, "line-dedup")
    return rewrite_texts(docs, id_col, text_col, marks, rewrite, "n_lines bigint, n_dropped bigint" if report else "")


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them were dropped, and the SHA-256 of what is left."""
    cleaned = drop_shared_lines(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    left = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", left.alias("kept_sha256"))
