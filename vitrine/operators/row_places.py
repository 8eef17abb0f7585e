"""Pick one row of each group without moving the rows: decide by keys and places in the files.

Captured bodies and pages are large, while replays and repeated calls are few. So the
groups are found on their keys and on where each row lies. Only groups of several rows
are joined back, to tell which of their rows stays. Spark sends that small list to all
tasks while it is below its broadcast limit, and then no body is shuffled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_places(table: DataFrame) -> bool:
    """Whether the rows come straight from files, so that their places are known."""
    try:
        table.select("_metadata.row_index")
        return True
    except AnalysisException:
        return False


def one_row_each(table: DataFrame, by: tuple[str, ...], order: Column | None = None, **counts: Column) -> DataFrame:
    """The rows of ``table`` without all but one of each group with equal ``by``.

    The row with the greatest ``order`` stays; without it, the rows of a group must be
    copies, and any stays. Each of ``counts`` adds a column with an aggregate of the
    group, which must be 1 for a group of one row. NULL keys equal each other.
    """
    order = F.lit(0) if order is None else order
    if not has_places(table):
        chosen = table.groupBy(*by).agg(F.max_by(F.struct(*table.columns), order).alias("_row"), *[c.alias(n) for n, c in counts.items()])
        return chosen.select("_row.*", *counts)
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = table.select("*", place.alias("_place"))
    several = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(
        F.max_by("_place", F.struct(order, F.col("_place"))).alias("_chosen"), F.count("*").alias("_rows"), *[c.alias(n) for n, c in counts.items()]
    ).where("_rows > 1")
    same = F.lit(True)
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = placed.join(several, same, "left").where(F.col("_rows").isNull() | (F.col("_place") == F.col("_chosen")))
    return joined.select(*table.columns, *[F.coalesce(F.col(n), F.lit(1)).alias(n) for n in counts])
