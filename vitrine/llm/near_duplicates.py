"""Groups of near-identical documents, found with MinHash bands and confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.components import connected_components
from vitrine.llm.tables import read_corpus_table, text_bytes, written

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Documents meet where all MinHashes of a band are equal. Of pairs with a similarity of 0.8, one in 20 million never does.
BANDS, BAND_HASHES = 32, 4
# Members from which on the pairs of a bucket are found by their shingles instead of being listed.
CROWDED = 16
# Pairs of documents that are compared first between the same two groups. While those don't join
# the groups, the others follow, each time this many times more.
BETWEEN_GROUPS = 8

_RANDOM = np.random.default_rng(20240501)
_OF_PLACE = _RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_OF_HASH = _RANDOM.integers(0, 2**31, BANDS * BAND_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_OF_BAND = _RANDOM.integers(0, 2**63, (BANDS, BAND_HASHES), np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Distinct word shingles of a text as sorted 64-bit hashes."""

    def __init__(self, words: int, most_words: int = 400_000):
        self.words, self.most_words = words, most_words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: bytes | None) -> np.ndarray:
        parts = (text or b"").lower().split()
        if not parts:
            return np.empty(0, np.uint64)
        hashes = list(map(self.known.get, parts))
        if None in hashes:
            if len(self.known) >= self.most_words:
                self.known.clear()
            for at, found in enumerate(hashes):
                if found is None:
                    digest = blake2b(parts[at], digest_size=8).digest()
                    hashes[at] = self.known[parts[at]] = int.from_bytes(digest, "little")
        of_word = np.array(hashes, np.uint64)
        width = min(self.words, len(parts))
        total = np.full(len(parts) - width + 1, width, np.uint64)
        for k in range(width):
            total += of_word[k : len(parts) - width + 1 + k] * _OF_PLACE[k]
            total ^= total >> np.uint64(29)
        return np.unique(total)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band: a digest of its MinHashes and its number."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_OF_HASH), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, (short[start : start + 512, None] * _OF_HASH).min(0), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_HASHES):
        keys = (keys ^ least.reshape(BANDS, BAND_HASHES)[:, k]) * _OF_BAND[:, k]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, n, same, bands): the size, a digest and the band keys of each document's shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(shingle_words)
        for batch in batches:
            n, same, bands = [], [], []
            for text in text_bytes(batch.column(1)):
                found = shingle(text)
                n.append(len(found))
                same.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(band_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n", "same", "bands"],
            )

    return docs.mapInArrow(sign, T.StructType([docs.schema["id"]]).add("n", "long").add("same", "binary").add("bands", T.ArrayType(T.LongType())))


def _hubs(shared: DataFrame) -> DataFrame:
    """(a, b): each document with the central one that it shares most buckets with.

    A bucket's central document is the one that meets most others in all of its
    buckets, so that copies with few changes stand between those with many.
    """
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = shared.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("centre"))
    met = shared.join(centres, "bucket").select("id", F.col("centre.id").alias("hub")).where("id != hub").groupBy("id", "hub").count()
    return met.groupBy("id").agg(F.max(F.struct("count", "hub")).alias("best")).select(F.col("id").alias("a"), F.col("best.hub").alias("b"))


def _crowd_pairs(crowd: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(a, b, label_a, label_b): the pairs with different labels in ``crowd`` (id, label, n) that may be similar enough.

    All shingles are put in one order, those found under a single label first, then
    the rarest. What two documents have in common starts at some place in each, and
    no more than what follows there can be shared. So only pairs are listed whose first
    common shingle comes early enough in both, however many others are in the crowd.
    """
    rows = texts.join(crowd, "id").select("id", "label", "text")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(shingle_words)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingle(text) for text in text_bytes(part.column(2))]
                row = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), part.column(1).take(row), pa.array(np.concatenate(sets).view(np.int64))], names=["id", "label", "shingle"]
                )

    schema = T.StructType([rows.schema["id"], rows.schema["label"]]).add("shingle", "long")
    units = written(rows.mapInArrow(explode, schema), "near-duplicates-shingles")
    peers = crowd.groupBy("label").agg(F.count("*").alias("peers"))
    spread = units.join(peers, "label").groupBy("shingle").agg(
        F.count("*").alias("found"), F.min("label").alias("low"), F.max("label").alias("high"), F.max(F.struct("peers", "label")).alias("main")
    ).where("low != high").select("shingle", "found", F.col("main.label").alias("main"))
    common = units.join(written(spread, "near-duplicates-common"), "shingle")
    # Shingles from this one on, in the order of all.
    left = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("found"), F.desc("shingle")))
    early = common.withColumn("left", left).join(crowd.select("id", "n"), "id").where(f"100 * left >= {min_percent} * n")
    early = written(early.select("shingle", "main", "id", "label", "n", "left"), "near-duplicates-early")
    a, b = (early.select("shingle", "main", *[F.col(c).alias(f"{c}_{end}") for c in ("id", "label", "n", "left")]) for end in "ab")
    # Of two labels one isn't the main one of a shingle, so pairs within that one are never gone through.
    pairs = a.where("label_a != main").join(b.drop("main"), "shingle").where(
        f"label_a != label_b AND (label_b = main OR id_a < id_b) AND {100 + min_percent} * least(left_a, left_b) >= {min_percent} * (n_a + n_b)"
    )
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "label_a", "label_b")


def _left_to_compare(shared: DataFrame, labelled: DataFrame, sizes: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(a, b, label_a, label_b, met): all pairs that share a bucket, have different labels and may be similar enough."""
    placed = written(shared.join(labelled, "id"), "near-duplicates-placed")
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket")
    apart = written(placed.join(mixed, "bucket"), "near-duplicates-apart")
    crowd = written(apart.where(F.col("size") >= CROWDED).select("id", "label").distinct().join(sizes, "id"), "near-duplicates-crowd")
    few = apart.where(F.col("size") < CROWDED).join(crowd.select("id", F.lit(True).alias("crowded")), "id", "left")
    a, b = (few.select("bucket", *[F.col(c).alias(f"{c}_{end}") for c in ("id", "label", "crowded")]) for end in "ab")
    pairs = a.join(b, "bucket").where("label_a < label_b AND (crowded_a IS NULL OR crowded_b IS NULL)")
    pairs = pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "label_a", "label_b").union(_crowd_pairs(crowd, texts, shingle_words, min_percent))
    ends = [F.struct(F.col(end).alias("id"), F.col(f"label_{end}").alias("label")) for end in "ab"]
    return pairs.groupBy(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).agg(F.count("*").alias("met")).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b"), "met"
    )


def _ranked(pairs: DataFrame) -> DataFrame:
    """``pairs`` with their ``rank`` among those between the same two labels, those that met most often first."""
    groups = Window.partitionBy(F.least("label_a", "label_b"), F.greatest("label_a", "label_b"))
    return pairs.withColumn("rank", F.row_number().over(groups.orderBy(F.desc("met"), "a", "b")))


def _relabelled(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """``pairs`` with the components that their labels are in now, without those inside one component."""
    for end in ("label_a", "label_b"):
        pairs = pairs.join(joined.toDF(end, "component"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return pairs.where("label_a != label_b")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(a, b): the labels of the pairs whose whole shingle sets are similar enough."""
    key = pairs.schema["a"].dataType

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(shingle_words)
        for batch in batches:
            keep = []
            for left, right in zip(text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b")), strict=True):
                a, b = shingle(left), shingle(right)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= min_percent * (len(a) + len(b) - common))
            yield batch.select(["label_a", "label_b"]).rename_columns(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return both.select("label_a", "label_b", "text_a", "text_b").mapInArrow(compare, T.StructType().add("a", key).add("b", key)).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of distinct word shingles have a
    Jaccard similarity of ``min_percent`` or more; a component is what links
    connect, named by its smallest id. Words are told apart by blanks and compare
    without ASCII case. A text with fewer words than a shingle is one shingle.
    Null, empty and blank texts have none and stand alone, as do null ids.

    Documents with equal sets count as one from the start, however many there
    are. The others meet in buckets, one for each band of MinHashes. First each is
    compared on full sets with a central document of its buckets. Then all pairs
    that share a bucket but no component yet are compared, the most promising first,
    until their components are joined or no pair is left. In large buckets, pairs are
    spared only if their rarest shingles prove that they aren't similar enough.
    """
    narrow = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    signed = written(_signed(narrow, shingle_words), "near-duplicates-signed")
    classes = written(
        signed.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands")),
        "near-duplicates-classes",
    )
    members = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = written(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "near-duplicates-buckets")
    shared = written(members.join(buckets, "bucket"), "near-duplicates-shared")
    sizes = written(classes.join(shared.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("n").alias("n")), "near-duplicates-sizes")
    # The list of ids grows with the input, so texts are dealt out by id at every size.
    texts = written(narrow.join(sizes.select("id").hint("shuffle_merge"), "id", "left_semi"), "near-duplicates-texts")

    labelled = sizes.select("id", F.col("id").alias("label"))
    waiting, most, all_listed = _hubs(shared).select("*", F.col("a").alias("label_a"), F.col("b").alias("label_b"), F.lit(1).alias("met")), BETWEEN_GROUPS, False
    while True:
        ranked = written(_ranked(waiting), "near-duplicates-candidates")
        links = written(_confirmed(ranked.where(F.col("rank") <= most), texts, shingle_words, min_percent), "near-duplicates-links")
        waiting = ranked.where(F.col("rank") > most).drop("rank")
        if not links.isEmpty():
            joined = written(connected_components(links).toDF("label", "component"), "near-duplicates-joined")
            labelled = written(labelled.join(joined, "label", "left").select("id", F.coalesce("component", "label").alias("label")), "near-duplicates-labels")
            waiting = _relabelled(waiting, joined)
        if not all_listed:
            waiting, all_listed = _left_to_compare(shared, labelled, sizes, texts, shingle_words, min_percent), True
        elif waiting.isEmpty():
            break
        else:
            most *= BETWEEN_GROUPS

    groups = written(classes.select("same", "id").join(labelled, "id", "left").select("same", F.coalesce("label", "id").alias("component")), "near-duplicates-groups")
    return signed.select("id", "n", "same").join(groups, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group over shingles of four words, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
