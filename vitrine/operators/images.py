"""Product images: the first candidate download that succeeded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.profile import DEFAULT_PROFILE, SiteProfile

JPEG_MAGIC = bytes.fromhex("ffd8ff")
PNG_MAGIC = bytes.fromhex("89504e470d0a1a0a")


def candidates(url: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Original, _prod1 → _model1, _prod1 removed, alternate host; in that order."""
    host = p.image_host.replace(".", r"\.")
    return F.array(
        url,
        F.replace(url, F.lit("_prod1"), F.lit("_model1")),
        F.replace(url, F.lit("_prod1"), F.lit("")),
        F.regexp_replace(url, rf"^(https?://){host}(?=[/:?#]|$)", "$1" + p.alternate_image_host),
    )


def is_decodable(content: Column) -> Column:
    """JPEG or PNG by signature."""
    return F.coalesce(
        (F.substring(content, 1, 3) == F.lit(JPEG_MAGIC)) | (F.substring(content, 1, 8) == F.lit(PNG_MAGIC)),
        F.lit(False),
    )


def resolve_images(image_urls: DataFrame, fetches: DataFrame, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """For each distinct image_url: candidate index, resolved_url and content of the
    first candidate with a successful, decodable fetch (NULLs when none).

    The winner is chosen on URLs alone; only the winners' bytes are joined in.
    """
    urls = image_urls.select("image_url").where(F.col("image_url").isNotNull() & (F.col("image_url") != "")).distinct()
    ok = fetches.where((F.col("status") == 200) & is_decodable(F.col("content")))
    ok_urls = ok.select(F.col("image_url").alias("resolved_url")).distinct()
    cands = urls.select("image_url", F.posexplode(candidates(F.col("image_url"), p)).alias("candidate", "resolved_url"))
    hits = cands.join(ok_urls, "resolved_url", "inner")
    best = hits.groupBy("image_url").agg(F.min(F.struct("candidate", "resolved_url")).alias("b")).select(
        "image_url", F.col("b.candidate").cast("int").alias("candidate"), F.col("b.resolved_url").alias("resolved_url")
    )
    winners = best.select(F.col("resolved_url").alias("image_url")).distinct()
    content = ok.join(winners, "image_url", "left_semi").groupBy(F.col("image_url").alias("resolved_url")).agg(
        F.max_by(F.col("content"), F.struct(F.col("fetched_at"), F.col("content"))).alias("content")
    )
    chosen = best.join(content, "resolved_url", "left")
    return urls.join(chosen, "image_url", "left").select("image_url", "candidate", "resolved_url", "content")
