"""Jobs over the product table: merges, embedding updates, scans and vectors."""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import vectors as VEC
from vitrine.operators import embed as EMB
from vitrine.operators import images as IMG
from vitrine.operators import store as S
from vitrine.plans.product_store import ProductStore
from vitrine.plans.snapshots import new_output_dir, write_table
from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_store")


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """A one-row JSON report next to a job's output."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").coalesce(1).write.text(path)


def merge_batch(spark: SparkSession, store: DataFrame, batch: DataFrame, ts: Column,
                out_root: str | None = None, p: SiteProfile = DEFAULT_PROFILE, order_col: str = "ord") -> DataFrame:
    """Reject keyless rows and merge the rest into the product table under ``out_root``.

    Where that folder holds no table yet, one is made from ``store``. Writes
    ``rejects`` (with a reason) and a report of the incoming and saved rows;
    returns the table afterwards.
    """
    root = out_root or new_output_dir(spark, "product_store")
    label = f"{time.time_ns():020d}"
    rejected, saved = Observation(), Observation()
    batch.where(~S.has_key(batch)).withColumn("reason", F.lit("empty_key")).observe(rejected, F.count("*").alias("n")) \
        .write.parquet(f"{root}/rejects/batch={label}")
    keyed = batch.where(S.has_key(batch)).observe(saved, F.count("*").alias("n"))
    table = ProductStore.open(spark, root, store, p=p)
    done = table.merge(keyed, ts, order_col)
    write_report(spark, f"{root}/report-{label}", done | {"incoming": saved.get["n"] + rejected.get["n"], "saved": saved.get["n"]})
    return table.read()


def upsert_products(spark: SparkSession, store: DataFrame, batch: DataFrame, ts: Column,
                    out_root: str | None = None) -> DataFrame:
    """Merge a batch (product columns + ``ord``) into the store; see ``merge_batch``."""
    return merge_batch(spark, store, batch, ts, out_root)


def update_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the latest embedding update per id to every stored row with that id."""
    store = _store(spark, tables_dir)
    updates = read_table(spark, tables_dir, "embedding_updates")
    out = new_output_dir(spark, "update_embeddings")
    updated = S.update_embeddings(store, updates)
    written = write_table(updated, out + "/snapshot")
    write_report(spark, out + "/report", {"unmatched_updates": S.unmatched_updates(store, updates).count()})
    return written.select("source", "product_url", "id", "embedding", "matched")


def scan_products(spark: SparkSession, tables_dir: str, source: str = "scraper",
                  category: str | None = None) -> DataFrame:
    """Stored rows of one source (and optionally one category), projected."""
    return S.scan(_store(spark, tables_dir), source, category)


def embedding_text(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The labelled text each stored product is embedded from, or NULL when too short."""
    store = _store(spark, tables_dir).dropDuplicates(list(S.KEY))
    text = VEC.embedding_text(F.col("title"), F.col("description"), F.col("category"), F.col("gender"),
                              F.col("brand"), profile.min_embedding_text)
    return store.select("source", "product_url", text.alias("text"))


def fit_dimension(spark: SparkSession, tables_dir: str, width: int = 768) -> DataFrame:
    """Every update vector zero-padded or truncated to ``width``."""
    updates = read_table(spark, tables_dir, "embedding_updates")
    return updates.select("id", "computed_at", VEC.fit_dimension(F.col("embedding"), width).alias("embedding"))


def embed_text(spark: SparkSession, tables_dir: str, encoder_factory=None,
               profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """A text embedding per stored product from a caller-supplied encoder (NULL on failure)."""
    texts = embedding_text(spark, tables_dir, profile)
    return texts.select(
        "source", "product_url", "text",
        EMB.text_embedding(F.col("text"), encoder_factory, profile.embedding_width).alias("embedding"),
    )


def resolve_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First successful candidate download for each stored image URL."""
    store = _store(spark, tables_dir)
    fetches = read_table(spark, tables_dir, "image_captures")
    return IMG.resolve_images(store, fetches)


def _with_vectors(images: DataFrame, encoder_factory, decoder, profile: SiteProfile) -> DataFrame:
    """``images`` with ``embedding`` in place of ``content``: of unit length and the profile's width, NULL on failure."""
    vec = EMB.image_embedding(F.col("content"), encoder_factory, decoder, profile.embedding_width)
    fitted = VEC.fit_dimension(VEC.l2_normalize(F.col("_raw")), profile.embedding_width)
    return images.withColumn("_raw", vec).withColumn("embedding", fitted).drop("_raw", "content")


def embed_images(spark: SparkSession, tables_dir: str, encoder_factory=None, decoder=None,
                 profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Resolve, decode and encode each product's image; unit length, fitted to the width."""
    store = _store(spark, tables_dir).dropDuplicates(list(S.KEY))
    fetches = read_table(spark, tables_dir, "image_captures")
    fitted = _with_vectors(IMG.resolve_images(store, fetches), encoder_factory, decoder, profile)
    return store.select("source", "product_url", "image_url").join(fitted, "image_url", "left").select(
        "source", "product_url", "image_url", "resolved_url", "embedding"
    )


def image_embedding_refresh(spark: SparkSession, tables_dir: str, since: str = "2026-05-01T00:00:00Z", encoder_factory=None, decoder=None,
                            out_root: str | None = None, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Encode the product images that are new or have changed since the last refresh, and merge the vectors into the product table.

    One row per product: the URL its image comes from now, what was done and the
    vector afterwards. ``action`` is ``encode`` for products without a vector and for
    those whose image has other bytes than at ``since``, ``keep`` for other products
    with an image and ``none`` for those without. An image that several products share
    is encoded once. Where it can't be, the stored vector stays. The product table is
    kept under ``out_root``; where there is none yet, it starts as product_store.
    """
    root = out_root or new_output_dir(spark, "image_embedding_refresh")
    work = f"{root}/work/images-{time.time_ns():020d}"
    fetches = read_table(spark, tables_dir, "store_image_captures")
    table = ProductStore.open(spark, root, _store(spark, tables_dir), p=profile)
    stored = table.read().select(*S.KEY, "image_url", "embedding")

    digest = F.sha2("content", 256)
    now = IMG.resolve_images(stored, fetches, profile).select("image_url", "resolved_url", digest.alias("digest"))
    before = IMG.resolve_images(stored, fetches.where(F.col("fetched_at") <= F.lit(since).cast("timestamp")), profile)
    images = write_table(now.join(before.select("image_url", digest.alias("digest_before")), "image_url", "left"), work + "/resolved")
    changed = F.col("embedding").isNull() | ~F.col("digest").eqNullSafe(F.col("digest_before"))
    action = F.when(F.col("resolved_url").isNull(), "none").when(changed, "encode").otherwise("keep")
    products = stored.join(images, "image_url", "left").withColumn("action", action)

    # Only the bytes of images to encode are moved, once for each different image.
    wanted = products.where("action = 'encode'").select("digest").distinct()
    contents = fetches.where("status = 200").select(digest.alias("digest"), "content").join(wanted, "digest", "left_semi")
    vectors = write_table(
        _with_vectors(contents.groupBy("digest").agg(F.first("content").alias("content")), encoder_factory, decoder, profile)
        .select(F.col("digest").alias("encoded"), F.col("embedding").alias("vector")), work + "/vectors",
    )
    refreshed = products.join(vectors, (F.col("action") == "encode") & (F.col("digest") == F.col("encoded")), "left")
    seen = Observation()
    made = F.col("vector").isNotNull()
    batch = refreshed.select(*S.KEY, "action", "vector").observe(
        seen, F.count_if(made).alias("encoded"), F.count_if(F.col("action") == "keep").alias("kept"),
        F.count_if((F.col("action") == "encode") & ~made).alias("failed"),
    ).where(made & S.has_key(refreshed)).select(*S.KEY, F.col("vector").alias("embedding"), F.lit(0).alias("ord"))
    done = table.merge(batch, F.lit(None).cast("timestamp"))
    write_report(spark, f"{work}/report", seen.get | {"buckets": done["buckets"]})
    return refreshed.select(*S.KEY, "resolved_url", "action", F.coalesce("vector", "embedding").alias("embedding"))


# DuckDB SQL that states the same results over the raw tables, for tests.
IMAGE_REFRESH_ACTIONS_SQL = """
WITH ok AS (
  SELECT image_url AS url, fetched_at, content FROM store_image_captures
  WHERE status = 200 AND (starts_with(hex(content), 'FFD8FF') OR starts_with(hex(content), '89504E470D0A1A0A'))),
times AS (SELECT 'now' AS moment, TIMESTAMPTZ '9999-01-01 00:00:00Z' AS upto UNION ALL SELECT 'before', TIMESTAMPTZ '2026-05-01 00:00:00Z'),
tried AS (
  SELECT image_url, unnest([0, 1, 2, 3]) AS candidate,
         unnest([image_url, replace(image_url, '_prod1', '_model1'), replace(image_url, '_prod1', ''),
                 replace(image_url, '//img.example.com/', '//img2.example.com/')]) AS url
  FROM (SELECT DISTINCT image_url FROM product_store WHERE image_url <> '')),
found AS (
  SELECT DISTINCT ON (moment, image_url) moment, image_url, url, content FROM tried JOIN ok USING (url) JOIN times ON fetched_at <= upto
  ORDER BY moment, image_url, candidate, fetched_at DESC, content DESC)
SELECT DISTINCT p.source, p.product_url, n.url AS resolved_url,
       CASE WHEN n.url IS NULL THEN 'none' WHEN p.embedding IS NULL OR n.content IS DISTINCT FROM b.content THEN 'encode' ELSE 'keep' END AS action
FROM product_store p LEFT JOIN found n ON n.image_url = p.image_url AND n.moment = 'now'
LEFT JOIN found b ON b.image_url = p.image_url AND b.moment = 'before'
"""

SCAN_PRODUCTS_SQL = """
SELECT id, source, product_url, title, price FROM product_store WHERE source = 'scraper'
"""

EMBEDDING_TEXT_SQL = """
SELECT source, product_url, CASE WHEN length(trim(t)) >= 10 THEN t END AS text
FROM (
  SELECT DISTINCT source, product_url, concat_ws('. ',
    CASE WHEN title <> '' THEN 'Title: ' || title END,
    CASE WHEN description <> '' THEN 'Description: ' || description END,
    CASE WHEN category <> '' THEN 'Category: ' || category END,
    CASE WHEN gender <> '' THEN 'Gender: ' || gender END,
    CASE WHEN brand <> '' THEN 'Brand: ' || brand END) AS t
  FROM product_store)
"""

FIT_DIMENSION_SQL = """
SELECT id, computed_at,
       CASE WHEN embedding IS NOT NULL THEN
         list_concat(embedding, list_transform(range(768), lambda i: CAST(0 AS FLOAT)))[1:768] END AS embedding
FROM embedding_updates
"""

UPDATE_EMBEDDINGS_SQL = """
WITH u AS (
  SELECT id, embedding FROM (
    SELECT id, embedding,
           row_number() OVER (PARTITION BY id ORDER BY computed_at DESC, embedding DESC NULLS LAST) AS rn
    FROM embedding_updates) WHERE rn = 1)
SELECT DISTINCT p.source, p.product_url, p.id,
       CASE WHEN u.id IS NOT NULL THEN u.embedding ELSE p.embedding END AS embedding,
       u.id IS NOT NULL AS matched
FROM product_store p LEFT JOIN u ON u.id = p.id
"""
