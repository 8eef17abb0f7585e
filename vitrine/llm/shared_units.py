"""Which parts of a text other documents hold too, told by digests of those parts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import text_bytes, written


def unit_digests(docs: DataFrame, id_col: str, text_col: str, digests_of: Callable[[bytes], Iterable[bytes]]) -> DataFrame:
    """(id, unit): every distinct digest that ``digests_of`` makes of a document's text."""
    narrow = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, units = [], []
            for row, text in enumerate(text_bytes(batch.column(1))):
                found = set(digests_of(text))
                units += found
                rows += [row] * len(found)
            ids = batch.column(0).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(units, pa.binary())], names=["id", "unit"])

    return narrow.mapInArrow(explode, T.StructType([narrow.schema["id"], T.StructField("unit", T.BinaryType())]))


def units_to_drop(
    docs: DataFrame, id_col: str, text_col: str, digests_of: Callable[[bytes], Iterable[bytes]],
    keeper: Literal["min", "max"], min_docs: int, job: str,
) -> DataFrame:
    """(id, marks): per document, the digests that it loses to another document.

    A digest found in ``min_docs`` documents or more stays only in the one with
    the smallest or largest id. Digests are counted with map-side combining. The
    list of shared ones is written before the join that carries it back, so that
    both sides are dealt out for that join and Spark can split a hot digest.
    """
    units = written(unit_digests(docs, id_col, text_col, digests_of), f"{job}-units")
    counts = [F.min("id").alias("first"), F.max("id").alias("last")]
    if min_docs > 2:
        counts.append(F.count_distinct("id").alias("n"))
    grouped = units.groupBy("unit").agg(*counts).where("first < last" if min_docs <= 2 else f"n >= {min_docs}")
    shared = written(grouped.select("unit", F.col("first" if keeper == "min" else "last").alias("holder")), f"{job}-shared")
    return (
        units.join(shared, "unit").where("id != holder")
        .groupBy("id").agg(F.collect_set("unit").alias("marks"))
    )
