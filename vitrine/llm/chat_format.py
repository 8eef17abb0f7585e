"""Render conversations as training text that reads back to exactly the same turns."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening and closing strings by role. Any other role is named in its own opening.
TEMPLATE = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER_OPEN, OTHER_BREAK, OTHER_CLOSE = "[ROLE]", "[SAYS]", "[/ROLE]"

# A control string inside a text gets a backslash after its first character; one that has some gets one more.
_INSIDE = r"(?=<SYS>>|</SYS>>|INST\]|/INST\]|s>|/s>|ROLE\]|SAYS\]|/ROLE\])"
_CONTROL = re.compile(r"([<\[])(\\*)" + _INSIDE)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _INSIDE)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    start: int = 0  # where the escaped text lies in the rendered conversation
    end: int = 0


def parse(rendered: str) -> list[Turn]:
    """Turns of a rendered conversation; ValueError if it doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        for role, (opening, closing) in TEMPLATE.items():
            if rendered.startswith(opening, at):
                start = at + len(opening)
                break
        else:
            if not rendered.startswith(OTHER_OPEN, at):
                raise ValueError(f"no turn opens at {at}")
            stop = rendered.index(OTHER_BREAK, at)
            role, closing = unescape(rendered[at + len(OTHER_OPEN) : stop]), OTHER_CLOSE
            start = stop + len(OTHER_BREAK)
        end = rendered.index(closing, start)
        turns.append(Turn(role, unescape(rendered[start:end]), start, end))
        at = end + len(closing)
    return turns


def _render(turns: list[tuple[str, str]], escaped: set[int]) -> str:
    out = []
    for i, (role, text) in enumerate(turns):
        if i in escaped:
            role, text = (role if role in TEMPLATE else escape(role)), escape(text)
        if role in TEMPLATE:
            out += TEMPLATE[role][0], text, TEMPLATE[role][1]
        else:
            out += OTHER_OPEN, role, OTHER_BREAK, text, OTHER_CLOSE
    return "".join(out)


def render(turns: list[tuple[str, str]]) -> str:
    """The conversation as text that :func:`parse` reads back identically.

    Rendered as it is at first; where the parser recovers other turns, the first
    turn that differs is escaped, until nothing differs.
    """
    escaped: set[int] = set()
    while True:
        rendered = _render(turns, escaped)
        try:
            found = [(t.role, t.text) for t in parse(rendered)]
        except ValueError:
            found = None
        if found == turns:
            return rendered
        wrong = {i for i, turn in enumerate(turns) if turn != _alone(turn)} - escaped
        if not wrong:
            raise ValueError("the conversation can't be read back")
        escaped |= wrong


def _alone(turn: tuple[str, str]) -> tuple[str, str] | None:
    """What the parser recovers of a turn rendered by itself, without escapes."""
    try:
        found = parse(_render([turn], set()))
    except ValueError:
        return None
    return (found[0].role, found[0].text) if len(found) == 1 else None


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``rendered`` and ``loss_spans``.

    Turns are ordered by ``turn_col``, nulls first, ties by role and text. A null
    role or text counts as empty. ``loss_spans`` lists start and length, in code
    points of ``rendered``, of every assistant text: the part to train on. Rows
    with a null id form one conversation. Other columns are left out.
    """
    said = F.struct(
        F.col(f"`{turn_col}`").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))],
    )
    whole = turns.select(F.col(f"`{id_col}`").alias("id"), said.alias("said")).groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [render([(t["role"], t["text"]) for t in said]) for said in batch.column(1).to_pylist()]
            spans = [[{"start": t.start, "length": t.end - t.start} for t in parse(r) if t.role == "assistant"] for r in rendered]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rendered, pa.string()), pa.array(spans, kind)], names=["id", "rendered", "loss_spans"])

    schema = f"id {whole.schema['id'].dataType.simpleString()}, rendered string, loss_spans array<struct<start:int,length:int>>"
    return whole.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what reads back from its rendered text: turns, trained-on text and lengths."""
    formatted = format_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rendered, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found = parse(rendered)
                loss = "".join(unescape(rendered[s["start"] : s["start"] + s["length"]]) for s in spans)
                told = "".join(f"{t.role}\n{t.text}\n" for t in found)
                rows.append((len(found), sha256(told.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(rendered)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    key = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
