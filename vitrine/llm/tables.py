"""Reading corpus tables, cutting lineage and rewriting texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.plans.snapshots import new_output_dir, write_table


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    A lost executor then recomputes from these files, the result is computed
    once however often it is read, and Spark knows its size when it picks joins.
    """
    return write_table(df, new_output_dir(df.sparkSession, job))


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def rewrite_texts(
    docs: DataFrame, id_col: str, text_col: str, marks: DataFrame, rewrite: Callable, report: str = "",
) -> DataFrame:
    """``docs`` with each text rewritten by what ``marks`` says of its document.

    ``marks`` has the columns ``id`` and ``marks``, with one row per document at
    most. ``rewrite`` maps (text bytes, marks) to (new text bytes, *values); the
    values fill the columns that the DDL string ``report`` declares, which
    replace input columns of the same name. Other input columns pass unchanged.
    Marks grow with the input, so both sides are dealt out by id at every size.
    """
    added = T.StructType.fromDDL(report) if report else T.StructType()
    kept = [c for c in docs.columns if c not in added.names]
    joined = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{text_col}`").alias("text"),
        F.struct(F.lit(0).alias("-"), *[F.col(f"`{c}`") for c in kept if c not in (id_col, text_col)]).alias("others"),
    ).join(marks.hint("shuffle_merge"), "id", "left").select("id", "text", "others", "marks")
    types = [pa.binary(), *(to_arrow_type(f.dataType) for f in added)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.column(3).to_pylist()
            rows = [rewrite(text, marks) for text, marks in zip(text_bytes(batch.column(1)), marked, strict=True)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), columns[0].cast(pa.string()), batch.column(2), *columns[1:]],
                names=["id", "text", "others", *added.names],
            )

    schema = T.StructType([*joined.schema.fields[:3], *added.fields])
    own = {id_col: F.col("id"), text_col: F.col("text")}
    return joined.mapInArrow(apply, schema).select(
        *[own.get(c, F.col("others").getField(c)).alias(c) for c in kept], *added.names
    )
