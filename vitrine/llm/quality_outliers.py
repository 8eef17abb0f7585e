"""Reject documents by fixed rules and as outliers among texts of their language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.tables import read_corpus_table, text_bytes, written

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in SYMBOLS)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
# The transformed statistics, in steps of 1/1024 so that their sums are exact in any order.
STATISTICS = ["log word length", "root of symbol share", "root of capital share", "root of mark share"]
SCALE = 1024
# Differences of this size in a statistic are never unusual, however alike a source's texts are.
TOLERANCE = 0.04
CORE_SHARE = 0.75
STEPS = 4
MIN_GROUP = 50
# Of the chi-squared distribution with four degrees of freedom: the median, and what one in a million exceeds.
CHI2_MEDIAN, CHI2_CUTOFF = 3.357, 33.38
# A group's rows are joined with its estimate in so many parts, so that a large source is spread out.
PARTS = 64


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    often = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(often)] |= often
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def of(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    code_points = len(text.decode("utf-8", "replace"))
    return (
        len(words), code_points - of(BLANKS), of(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), of(CAPITALS), of(MARKS),
    )


def count_words(docs: DataFrame, id_col: str, text_col: str, group_cols: tuple[str, ...]) -> DataFrame:
    """(id, group_0, ..., counts): what the rules need of each text."""
    names = [f"group_{i}" for i in range(len(group_cols))]
    narrow = docs.select(
        F.col(f"`{id_col}`").alias("id"), *[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(group_cols, names, strict=True)],
        F.col(f"`{text_col}`").alias("text"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t) for t in text_bytes(batch.column("text"))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts.T)], names=["id", *names, *COUNTS])

    return narrow.mapInArrow(count, T.StructType([*narrow.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def _statistics() -> Column:
    share = [F.sqrt(F.col(c) / F.col("word_chars")) for c in ("n_symbols", "n_capitals", "n_marks")]
    return F.array(*[F.round(SCALE * x).cast("long") for x in (F.log(F.col("word_chars") / F.col("n_words")), *share)])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` by the matrix ``inverse``."""
    k = len(STATISTICS)
    off = [F.col("x")[i] / SCALE - F.col("centre")[i] for i in range(k)]
    return sum((F.col("inverse")[i * k + j] * off[i] * off[j] for i in range(k) for j in range(k)), F.lit(0.0))


def _step_of(distance: Column) -> Column:
    """Distances on a logarithmic scale of 32 steps a doubling: a few hundred values in all."""
    return F.floor(32 * F.log2(1 + distance)).cast("int")


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Per group, medians and quartile ranges of each statistic, counted over its values."""
    values = rows.select("group", F.posexplode("x").alias("k", "value")).groupBy("group", "k", "value").count()
    upto = Window.partitionBy("group", "k").orderBy("value")
    ranked = values.withColumn("share", F.sum("count").over(upto) / F.sum("count").over(Window.partitionBy("group", "k")))
    at = [F.min(F.when(F.col("share") >= q, F.col("value"))).alias(n) for q, n in ((0.25, "low"), (0.5, "middle"), (0.75, "high"))]
    spread = F.pow((F.col("high") - F.col("low")) / SCALE / 1.349, 2) + TOLERANCE**2
    per_statistic = ranked.groupBy("group", "k").agg(*at).withColumn("spread", spread)
    listed = per_statistic.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("k", "middle", "spread"))).alias("s"))
    k = len(STATISTICS)
    inverse = [1 / F.col("s")[i]["spread"] if i == j else F.lit(0.0) for i in range(k) for j in range(k)]
    return listed.select("group", F.array(*[F.col("s")[i]["middle"] / SCALE for i in range(k)]).alias("centre"), F.array(*inverse).alias("inverse"))


def _near_estimate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Each row with the estimate of its group."""
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    return rows.join(estimate.select("*", part), ["group", "part"])


def _core(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Mean and covariance of the rows nearest to the estimate, as the next estimate."""
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    moments = [F.count("*").alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(k)],
               *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}{j}") for i, j in pairs]]
    by_step = _near_estimate(rows, estimate).withColumn("step", _step_of(_distance())).groupBy("group", "step").agg(*moments)
    before = Window.partitionBy("group").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    inner = by_step.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn(
        "all", F.sum("n").over(Window.partitionBy("group"))).where(F.col("before") < CORE_SHARE * F.col("all"))
    names = ["n", *[f"s{i}" for i in range(k)], *[f"p{i}{j}" for i, j in pairs]]
    totals = inner.groupBy("group").agg(*[F.sum(F.col(n).cast("double")).alias(n) for n in names])

    def estimates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centres, inverses = [], []
            for row in frame.to_dict("records"):
                centre = np.array([row[f"s{i}"] for i in range(k)]) / row["n"]
                spread = np.empty((k, k))
                for i, j in pairs:
                    spread[i, j] = spread[j, i] = row[f"p{i}{j}"] / row["n"] - centre[i] * centre[j]
                centres.append(centre / SCALE)
                inverses.append(np.linalg.inv(spread / SCALE**2 + TOLERANCE**2 * np.eye(k)).ravel())
            yield pd.DataFrame({"group": frame["group"], "centre": centres, "inverse": inverses})

    return totals.mapInPandas(estimates, estimate.select("group", "centre", "inverse").schema)


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source"),
) -> DataFrame:
    """One row per document: its id, counts of its text, ``base_failed``, ``distance`` and ``kept``.

    The base rules reject texts under 50 words and texts in which more than half
    of the words lie in repeated three-word windows. The others are compared with
    all texts of their language and source: the mean and covariance of the densest
    three quarters (a minimum-covariance-determinant estimate, by concentration
    steps over all rows) give each a Mahalanobis distance, and those are rejected
    that lie further out than one ordinary text in a million.

    A source with fewer than ``MIN_GROUP`` texts is judged with the other small
    sources of its language; if those are fewer too, with such remainders of all
    languages; and if even these are fewer, by an estimate from all texts. Nulls
    in language and source form groups of their own. A null text has no words.
    """
    counted = written(count_words(docs, id_col, text_col, group_cols), "quality-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = [f"group_{i}" for i in range(len(group_cols))]
    sizes = counted.where(~failed).groupBy(*names).count()
    own = F.struct(*[F.coalesce(F.concat(F.lit("="), n), F.lit("")).alias(n) for n in names])
    pooled = F.struct(own[names[0]].alias(names[0]), F.lit("*").alias(names[1]))
    rest = F.struct(F.lit("*").alias(names[0]), F.lit("*").alias(names[1]))

    def large(pool: str) -> Column:
        return F.sum("count").over(Window.partitionBy(pool)) >= MIN_GROUP

    pools = sizes.withColumn("group", F.when(F.col("count") >= MIN_GROUP, own).otherwise(pooled))
    pools = written(
        pools.withColumn("group", F.when(large("group"), F.col("group")).otherwise(rest)).select(own.alias("own"), "group", "count"), "quality-pools",
    )
    left = pools.where(F.col("group") == rest).agg(F.sum("count")).first()[0]
    groups = pools.select("own", "group", F.lit(True).alias("judged"))
    if left and left < MIN_GROUP:  # too few for an estimate of their own: the others' texts shape it too
        groups = groups.union(pools.where(F.col("group") != rest).select("own", rest.alias("group"), F.lit(False)))
    part = F.pmod(F.xxhash64("id", "word_chars"), F.lit(PARTS)).cast("int").alias("part")
    parts = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    rows = written(
        counted.where(~failed).select("id", "word_chars", own.alias("own"), _statistics().alias("x"), part)
        .join(parts, ["own", "part"]).select("id", "group", "part", "x", "judged"),
        "quality-statistics",
    )
    estimate = written(_first_estimate(rows), "quality-estimate")
    for _ in range(STEPS):
        estimate = written(_core(rows, estimate), "quality-estimate")

    measured = written(_near_estimate(rows, estimate).select("id", "group", "part", "judged", _distance().alias("distance")), "quality-distances")
    steps = measured.groupBy("group", _step_of(F.col("distance")).alias("step")).count()
    share = F.sum("count").over(Window.partitionBy("group").orderBy("step")) / F.sum("count").over(Window.partitionBy("group"))
    middle = steps.withColumn("share", share).where("share >= 0.5").groupBy("group").agg(F.min("step").alias("step"))
    usual = F.greatest(F.lit(1.0), (F.pow(2.0, (F.col("step") + 0.5) / 32) - 1) / CHI2_MEDIAN)
    spread = written(middle.select("group", usual.alias("usual")), "quality-spread")
    far = _near_estimate(measured.where("judged"), spread).select("id", (F.col("distance") / F.col("usual")).alias("distance"))
    judged = counted.join(far.groupBy("id").agg(F.max("distance").alias("distance")), "id", "left")
    kept = ~failed & (F.coalesce("distance", F.lit(0.0)) <= CHI2_CUTOFF)
    return judged.select(F.col("id").alias(id_col), *COUNTS[:5], failed.alias("base_failed"), "distance", kept.alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(read_corpus_table(spark, tables_dir, "documents"))
