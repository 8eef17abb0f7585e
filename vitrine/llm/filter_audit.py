"""How five document filters interact: what each removes in every order of application."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import read_corpus_table, text_bytes, written

# A: few words. B: few different words. C: many capitals. D: markup signs. E: same text as an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SIGNS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no code point
COUNTS = ("docs", "good", "toxic")


def failed_filters(text: bytes) -> int:
    """Bit i is set if the text fails filter i of A to D."""
    words = text.split()  # of bytes: at ASCII blanks only
    few = len(words) < MIN_WORDS
    repeated = 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    loud = 100 * capitals > MAX_CAPITAL_PERCENT * len(text.translate(None, CONTINUATION))
    signs = len(text.translate(None, SIGNS)) < len(text)
    return few | repeated << 1 | loud << 2 | signs << 3


def removal_intervals(n: int) -> Iterator[tuple[int, int, int, int]]:
    """(mask, step, first, end): in the orders ranked first to end - 1, documents failing ``mask`` go at ``step``.

    Orders of ``n`` filters are ranked lexicographically. A document goes at the
    first filter that it fails, so its step depends only on how an order begins:
    with filters it passes, then one it fails. All orders with the same beginning
    are neighbours; the Lehmer code of the beginning gives the first one's rank.
    """
    for mask in range(1, 1 << n):
        passed = [i for i in range(n) if not mask >> i & 1]
        for step in range(1, len(passed) + 2):
            for before in permutations(passed, step - 1):
                for failed in (i for i in range(n) if mask >> i & 1):
                    begin = (*before, failed)
                    smaller_left = (x - sum(y < x for y in begin[:at]) for at, x in enumerate(begin))
                    first = sum(digit * factorial(n - 1 - at) for at, digit in enumerate(smaller_left))
                    yield mask, step, first, first + factorial(n - step)


def _counts_by_mask(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """(part, mask, docs, good, toxic): documents of each part by the set of filters that they fail."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in text_bytes(batch.column(2))]
            same = pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
            masks = pa.array(map(failed_filters, texts), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), same, masks], names=["id", "part", "same", "mask"])

    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        F.col(f"`{text_col}`").alias("text"),
    )
    schema = T.StructType([*texts.schema.fields[:2]]).add("same", "binary").add("mask", "integer")
    marked = labels.groupBy(F.col(f"`{id_col}`").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    facts = written(
        texts.mapInArrow(judge, schema).join(marked, "id", "left").select(
            "id", "part", "same", "mask", F.lit(1).alias("docs"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
        ), "filter-facts",
    )
    # All documents count as copies first; then the earliest of each text is moved to where it belongs.
    earliest = facts.groupBy("same").agg(F.min(F.struct(F.col("id").isNull(), "id", "part", "mask", *COUNTS)).alias("f")).select("f.*")
    as_copy = F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask")
    counted = facts.select("part", as_copy, *COUNTS).unionByName(earliest.select("part", "mask", *COUNTS)).unionByName(
        earliest.select("part", as_copy, *[(-F.col(c)).alias(c) for c in COUNTS])
    )
    return counted.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def filter_interactions(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
) -> DataFrame:
    """What every filter removes at each step of all 120 orders, per part of the corpus.

    One row per part, ``filter_order`` and ``step``, with documents of the part:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter,
    gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, so labelled), and ``shapley`` (removed by the
    filter over all orders together).

    Each document is read once. A set of failed filters decides the step at which
    its documents go for whole intervals of orders, so counts are added where an
    interval begins, taken off where it ends, and summed along the orders.

    A null text is empty, a null part is ''. Of equal texts the one with the
    smallest id is no copy, a null id counting as the largest; of rows that repeat
    that id with the same text, one is none. Documents without a label are neither
    good nor toxic; of labels that repeat an id, each mark counts if one has it.
    No documents give no rows.
    """
    spark, n = docs.sparkSession, len(FILTERS)
    counts = written(_counts_by_mask(docs, labels, id_col, text_col, part_col), "filter-counts")
    ends = [row for mask, step, first, end in removal_intervals(n) for row in ((mask, step, first, 1), (mask, step, end, -1))]
    changes = counts.join(spark.createDataFrame(ends, "mask int, step int, rank int, sign int"), "mask").select(
        "part", "step", "rank", *[(F.col(c) * F.col("sign")).alias(c) for c in COUNTS]
    )

    def failing(only: bool) -> F.Column:
        tests = [F.col("mask") == 1 << i if only else F.col("mask").bitwiseAND(F.lit(1 << i)) > 0 for i in range(n)]
        return F.array(*[F.sum(F.when(test, F.col("docs")).otherwise(0)) for test in tests])

    parts = counts.groupBy("part").agg(F.sum("docs").alias("all"), failing(False).alias("failing"), failing(True).alias("only"))
    steps = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    nothing = steps.select("*", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    at_rank = changes.unionByName(nothing).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])

    along = Window.partitionBy("part", "step").orderBy("rank")
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    removed = at_rank.select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS]).where(F.col("rank") < factorial(n)).select(
        "*", F.element_at(orders, F.col("rank") + 1).alias("filter_order")
    ).withColumn("filter", F.instr(F.lit(FILTERS), F.col("filter_order").substr(F.col("step"), F.lit(1))))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return removed.join(parts, "part").select(
        "part", "filter_order", "step",
        (F.col("all") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"),
        (F.element_at("failing", F.col("filter")) - F.col("docs")).alias("redundant"),
        F.element_at("only", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filter's removals in all 120 orders, for each source of the corpus."""
    return filter_interactions(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "labels"))
