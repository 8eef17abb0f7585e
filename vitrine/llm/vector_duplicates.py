"""Groups of near-identical vectors, found by sorting them along random hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.components import connected_components
from vitrine.llm.tables import read_corpus_table, written

MIN_COSINE = 0.98
# Random planes, one bit each: on which side of it a vector lies.
BITS = 512
# Orders in which the vectors are sorted; each starts its keys at another plane.
PASSES = 16
# Neighbours before it that a vector is compared with in each order.
WINDOW = 64
# Standard deviations by which two vectors' bits may differ beyond what the cosine leads to expect.
SLACK = 3.5
# Vectors of a region that are compared with as many others at a time.
BLOCK_ROWS = 1024


@cache
def _planes(width: int) -> np.ndarray:
    return np.random.default_rng([20260301, width]).standard_normal((width, BITS))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest component, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def most_different_bits(min_cosine: float) -> int:
    """Bits in which vectors of this cosine differ at most, but for about one pair in 4,000."""
    share = np.arccos(min_cosine) / np.pi
    return int(BITS * share + SLACK * np.sqrt(BITS * share * (1 - share)))


def lowest_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest label in each row's component; rows with the same label are linked, and so are rows ``a`` and ``b``."""
    values, at = np.unique(labels, return_inverse=True)
    root, a, b = np.arange(len(values)), at[a], at[b]
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return values[root[at]]
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _signed(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, v) with ``kind`` (hash of label and width), ``same`` (digest) and ``bits``.

    All three are null for vectors that link with nothing.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, bits = [None] * batch.num_rows, [None] * batch.num_rows
            by_width: dict[int, list[int]] = {}
            numbers = batch.column(2).values.to_numpy(zero_copy_only=False).astype(float) + 0.0  # null becomes NaN, -0.0 becomes 0.0
            vectors = np.split(numbers, batch.column(2).offsets.to_numpy())[1:-1]
            known = pc.and_(batch.column(1).is_valid(), batch.column(2).is_valid()).to_pylist()
            for at, v in enumerate(vectors):
                if known[at] and v.any() and np.isfinite(v).all():
                    by_width.setdefault(len(v), []).append(at)
                    same[at] = blake2b(v.tobytes(), digest_size=16).digest()
            for width, places in by_width.items():
                sides = unit(np.stack([vectors[at] for at in places])) @ _planes(width) > 0
                for at, row in zip(places, np.packbits(sides, 1), strict=True):
                    bits[at] = row.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(same, pa.binary()), pa.array(bits, pa.binary())], names=["id", "label", "v", "same", "bits"])

    signed = rows.mapInArrow(sign, T.StructType(rows.schema.fields[:]).add("same", "binary").add("bits", "binary"))
    return signed.withColumn("kind", F.when(F.col("same").isNotNull(), F.xxhash64("label", F.size("v"))))


def _near_in_order(classes: DataFrame, most_bits: int) -> DataFrame:
    """(a, b): vectors that stand near each other in one of the orders and have similar bits.

    Of all such pairs in a stretch of rows, as many are returned as connect them.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, BITS // 8)
            for order in range(PASSES):
                first = np.roll(bits, -order * BITS // 8 // PASSES, 1)[:, :8]
                key = np.ascontiguousarray(first).view(">i8").ravel().astype(np.int64)
                orders = pa.array(np.full(len(key), order, np.int32))
                yield pa.RecordBatch.from_arrays([orders, batch.column(1), pa.array(key), batch.column(0), batch.column(2)], names=["order", "kind", "key", "id", "bits"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            order, kind, ids = (batch.column(i).to_numpy() for i in (0, 1, 3))
            bits = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64).reshape(-1, BITS // 64)
            now = [order, kind, ids, bits, ids.copy()]
            order, kind, ids, bits, labels = now if held is None else [np.concatenate(pair) for pair in zip(held, now, strict=True)]
            later, earlier = [], []
            for reach in range(1, min(WINDOW, len(ids) - 1) + 1):
                alike = (order[reach:] == order[:-reach]) & (kind[reach:] == kind[:-reach])
                at = np.flatnonzero(alike)
                at = at[np.bitwise_count(bits[at + reach] ^ bits[at]).sum(1) <= most_bits]
                later.append(at + reach)
                earlier.append(at)
            if later:
                found = lowest_labels(labels.copy(), np.concatenate(later), np.concatenate(earlier))
                new = np.flatnonzero(found != labels)
                # A new row's label is its id; a row held over has been linked to its label before.
                yield pa.RecordBatch.from_arrays([pa.array(labels[new]), pa.array(found[new])], names=["a", "b"])
                labels = found
            held = [column[-WINDOW:] for column in (order, kind, ids, bits, labels)]

    by = ["order", "kind", "key", "id"]
    rows = classes.select("id", "kind", "bits").mapInArrow(keys, "order int, kind long, key long, id long, bits binary")
    return rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(near, "a long, b long").distinct()


def _links_in_regions(members: DataFrame, min_cosine: float) -> DataFrame:
    """(id, links, linked): vectors linked with each one, and the smallest id that a comparison connects it with.

    ``members`` has id, copies (rows with this vector), region, kind and v. All vectors
    of a region are compared, block by block, each pair of blocks as a group of its own.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        vectors = unit(np.stack([np.asarray(v, float) for v in table["v"].to_numpy()]))
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        close = vectors[left] @ vectors[right].T >= min_cosine
        links = np.zeros(len(ids), np.int64)
        if table["one"][0].as_py():
            np.fill_diagonal(close, False)
            links[left] = close @ copies
        elif block.min() != block.max():
            links[left], links[right] = close @ copies[right], close.T @ copies[left]
        else:
            close[:] = False  # the other block is empty
        a, b = np.nonzero(close)
        return pa.table({"id": ids, "links": links, "linked": lowest_labels(ids.copy(), left[a], right[b])})

    sizes = members.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1")
    placed = members.join(sizes, "region", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    dealt = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "region", "kind", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "id", "copies", "block", (F.col("block") == F.col("other")).alias("one"), "v",
    )
    return dealt.groupBy("region", "kind", "low", "high").applyInArrow(compare, "id long, links long, linked long")


def near_vector_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """(id, n_links, component_id, kept): groups of vectors with the same label and a cosine of ``min_cosine`` or more.

    Vectors are sorted several times, each time by other random hashes of their
    direction, and compared with their neighbours by these hashes. Pairs that may
    be similar are united over all passes into regions; within a region every
    vector is compared with every other by exact cosine. So a window bounds only
    how regions are found, never how many links a vector has.

    Two vectors that are alone in their region and differ by just the angle allowed
    have, among a million of the same label, a chance of about one in 3,000 to stand
    apart in all passes; closer ones and larger groups have less.

    Null ids are left out; of rows that repeat an id, the smallest label and vector
    count. Vectors link with nothing if they or their label are null, if all their
    components are zero, or if one is null, NaN or infinite; nor do vectors of
    different widths link. Equal vectors are compared once, however many there are.
    """
    rows = vectors.where(F.col(f"`{id_col}`").isNotNull()).groupBy(F.col(f"`{id_col}`").cast("long").alias("id")).agg(
        F.min(F.struct(F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("v"))).alias("r")
    )
    signed = written(_signed(rows.select("id", "r.label", "r.v")), "vectors-signed")
    equal = ["label", "kind", "same"]
    classes = written(
        signed.where("same is not null").groupBy(*equal).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bits").alias("bits")),
        "vectors-classes",
    )
    regions = connected_components(_near_in_order(classes, most_different_bits(min_cosine)))
    members = classes.select("id", "copies", "kind").join(regions.withColumnRenamed("component", "region"), "id").join(signed.select("id", "v"), "id")
    compared = written(_links_in_regions(members, min_cosine), "vectors-compared")
    linked = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.where("id != linked").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    found = classes.join(linked, "id", "left").join(components, "id", "left").where("copies > 1 or links > 0").select(
        *equal, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return signed.select("id", *equal).join(found, equal, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each embedding: how many others of its label are nearly the same, and their group."""
    return near_vector_groups(read_corpus_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
