"""Remove passages that an earlier document already has, keeping their offsets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.shared_units import units_to_drop
from vitrine.llm.tables import read_corpus_table, rewrite_texts

MIN_UNIT_WORDS = 4
MIN_RUN_WORDS = 15
# Where no word marks an end, as in a text that repeats two or three words, a unit ends after so many.
MOST_UNIT_WORDS = 19

# Units end with lines and sentences: passages are often pasted into the middle of a line.
_UNIT_END = re.compile(r"[.!?]+\s+|\n\s*")


def _cuts(sentences: list[list[str]], least: int) -> dict[int, list[int]]:
    """Where to cut each sentence: after words whose hash is the lowest among those up to ``least - 1`` places away.

    That depends on nearby words alone, so equal passages are cut alike whatever
    surrounds them. No part has fewer than ``least`` words.
    """
    sizes = np.fromiter(map(len, sentences), np.int64, len(sentences))
    total = int(sizes.sum())
    if not total or sizes.max() < 2 * least:
        return {}
    words = " ".join([word for words in sentences for word in words]).encode("utf-8", "replace").split(b" ")
    marks = np.fromiter(map(crc32, words), np.int64, total)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    lowest = (place >= least) & (sizes[sentence] - place >= least)
    for k in range(1, min(least, total)):
        apart, lower = sentence[k:] != sentence[:-k], marks[k:] < marks[:-k]
        lowest[k:] &= lower | apart
        lowest[:-k] &= ~lower | apart
    cuts: dict[int, list[int]] = {int(i): [] for i in np.flatnonzero(sizes >= MOST_UNIT_WORDS + least)}
    for i, cut in zip(sentence[lowest].tolist(), place[lowest].tolist(), strict=True):
        cuts.setdefault(i, []).append(cut)
    for i, found in cuts.items():
        if len(sentences[i]) >= MOST_UNIT_WORDS + least:
            last, cuts[i] = 0, []
            for cut in [*found, len(sentences[i])]:
                while cut - last >= MOST_UNIT_WORDS + least:
                    last += MOST_UNIT_WORDS
                    cuts[i].append(last)
                cuts[i].append(cut)
                last = cut
            cuts[i].pop()
    return cuts


def _units(text: str, least: int) -> list[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each unit."""
    ends = [match.end() for match in _UNIT_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    starts = [0, *ends[:-1]]
    sentences = [text[start:end].lower().split() for start, end in zip(starts, ends, strict=True)]
    cuts, found = _cuts(sentences, least), []
    for i, (start, end, words) in enumerate(zip(starts, ends, sentences, strict=True)):
        last = 0
        for cut in cuts.get(i, ()):
            middle = end - len(text[start:end].split(None, cut - last)[-1])
            found.append((start, middle, words[last:cut]))
            start, last = middle, cut
        found.append((start, end, words[last:]))
    return found if text else []


def units(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each unit; together they cover the whole text."""
    return ((start, end) for start, end, _ in _units(text, MIN_UNIT_WORDS))


def _digests(parts: list[tuple[int, int, list[str]]], least: int) -> Iterator[tuple[int, int, bytes]]:
    """First unit, last unit and digest of the words from each unit on: its own, and with a short one those after it."""
    for first, (_, _, words) in enumerate(parts):
        last = first
        if words:
            while len(words) < least and last + 1 < len(parts):
                last += 1
                words = words + parts[last][2]
            if len(words) >= least:
                yield first, last, blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8).digest()


def repeated_spans(text: str, held_earlier: set[bytes], min_unit_words: int, min_run_words: int) -> list[tuple[int, int]]:
    """Spans of ``text`` whose units an earlier document, or an earlier place here, has."""
    parts = _units(text, min_unit_words)
    repeated, seen = [False] * len(parts), set()
    for first, last, key in _digests(parts, min_unit_words):
        if key in held_earlier or key in seen:
            repeated[first : last + 1] = [True] * (last + 1 - first)
        seen.add(key)
    spans = []
    start = end = None
    run = pending = 0
    for (a, b, words), again in zip(parts, repeated, strict=True):
        if again:
            start, run = (a, len(words)) if start is None else (start, run + pending + len(words))
            end, pending = b, 0
        elif len(words) < min_unit_words:
            pending += len(words)  # too short to tell: goes with a run that goes on after it
        else:
            if start is not None and run >= min_run_words:
                spans.append((start, end))
            start, pending = None, 0
    if start is not None and run >= min_run_words:
        spans.append((start, end))
    return spans


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_unit_words: int = MIN_UNIT_WORDS, min_run_words: int = MIN_RUN_WORDS, report: bool = True,
) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id also has.

    A text is cut into lines and sentences. Units of ``min_unit_words`` words or
    more compare equal in any case and spacing; the first occurrence, by document
    id and then by place, stays. Repeated units are removed where a run of them
    holds ``min_run_words`` words or more, so that a stock phrase alone stays.
    Shorter units go with the run that surrounds them.

    With ``report``, the column ``removed`` lists the removed spans as start and
    length in code points of the original text, in order; it replaces an input
    column of that name. A null text stays null, with nothing removed. Documents
    with a null id lose only what they repeat themselves.
    """
    def keys(text: bytes) -> Iterator[bytes]:
        parts = _units(text.decode("utf-8", "replace"), min_unit_words)
        return (key for _, _, key in _digests(parts, min_unit_words))

    def rewrite(text: bytes | None, marks: list[bytes] | None) -> tuple:
        spans = []
        if text:
            whole = text.decode("utf-8", "replace")
            spans = repeated_spans(whole, set(marks or ()), min_unit_words, min_run_words)
            if spans:
                edges = [0, *(edge for span in spans for edge in span), len(whole)]
                text = "".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).encode()
        return (text, [{"start": a, "length": b - a} for a, b in spans])[: 2 if report else 1]

    marks = units_to_drop(docs, id_col, text_col, keys, "min", 2, "substring-dedup")
    return rewrite_texts(
        docs, id_col, text_col, marks, rewrite, "removed array<struct<start:int,length:int>>" if report else "",
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and the original offsets of what was removed."""
    return drop_repeated_passages(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
