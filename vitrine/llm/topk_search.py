"""Exact nearest vectors by inner product, skipping blocks whose bound is too low."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import read_corpus_table, written

SCALE = 1024
BLOCK_ROWS = 256
# What one task holds at a time: blocks of vectors on one side, queries on the other.
SHARD_BLOCKS, GROUP_QUERIES = 64, 2048


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _width(vectors: pa.Array) -> int:
    return int(np.diff(vectors.offsets.to_numpy()).max(initial=0))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_blocks(query: np.ndarray, own: int, blocks: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows: blocks by falling bound, until the next can't reach the k-th score."""
    ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in np.argsort(-bounds, kind="stable"):
        if len(ids) == k and bounds[at] < scores[-1]:
            break
        block_ids, vectors = blocks[at]
        found, other = vectors @ query, block_ids != own
        if len(ids) == k:
            other &= found >= scores[-1]
        if other.any():
            ids, scores = _best(np.concatenate([ids, block_ids[other]]), np.concatenate([scores, found[other]]), k)
    return ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row, the ``k`` other rows with the highest inner product.

    Components are taken as floor(1024 x), so scores are exact integers; ties go
    to the smaller id. Vectors that are null or hold a null, NaN or infinite
    component take no part, nor do null ids. Shorter vectors count as filled up
    with zeros. Of rows that repeat an id, the one with the smallest vector counts.

    Rows are sorted so that vectors with the same leading components lie in the
    same block. A block knows the largest and smallest value of each component,
    which bounds its inner product with any query. Each task matches some blocks
    with some queries, and the best of all tasks are ranked at the end.
    """
    value = F.col(f"`{vector_col}`")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(value, lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    rows = vectors.withColumn("-query", is_query).where(value.isNotNull() & ~odd & F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), whole.alias("v"), F.col("-query").alias("query")
    )
    rows = written(rows.groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query")), "topk-rows")

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1), max(1, _width(batch.column(1))))
            code = np.zeros(len(matrix), np.int64)
            for at in np.argsort(-np.abs(matrix), 1, "stable")[:, :3].T:
                code = code * 65536 + 2 * (at % 32768) + (matrix[np.arange(len(matrix)), at] < 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(code)], names=["id", "v", "code"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 36
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                one = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays([part.column(i)])) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *one], names=["block", "ids", "vectors"])
                block += 1

    coded = rows.select("id", "v").mapInArrow(lead, "id long, v array<long>, code long")
    blocks = written(
        coded.repartitionByRange("code", "id").sortWithinPartitions("code", "id")
        .mapInArrow(cut, "block long, ids array<long>, vectors array<array<long>>"), "topk-blocks",
    )
    queries = rows.where("query").select("id", "v")
    shards, groups = -(-blocks.count() // SHARD_BLOCKS) or 1, -(-queries.count() // GROUP_QUERIES) or 1

    def dealt(df: DataFrame, key: str, parts: int, others: int, own: str, other: str) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def match(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and asked.num_rows:
            lists = [c.combine_chunks() for c in (held["vectors"], asked["v"])]
            lists = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in lists]
            width = max(1, _width(lists[0].flatten()), _width(lists[1]))
            blocks = [(np.array(ids), _matrix(v.values, width)) for ids, v in zip(held["ids"].to_pylist(), lists[0], strict=True)]
            highest, lowest = (np.stack([f(v, 0) for _, v in blocks]) for f in (np.max, np.min))
            wanted = _matrix(lists[1], width)
            for own, query in zip(asked["id"].to_pylist(), wanted, strict=True):
                bounds = highest @ np.maximum(query, 0) + lowest @ np.minimum(query, 0)
                ids, scores = search_blocks(query, own, blocks, bounds, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    left = dealt(blocks, "block", shards, groups, "shard", "group").groupBy("shard", "group")
    right = dealt(queries, "id", groups, shards, "group", "shard").groupBy("shard", "group")
    best = left.cogroup(right).applyInArrow(match, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return top_k(read_corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
