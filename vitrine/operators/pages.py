"""Captured pages: the parse pass, product links of listing pages and the
product record of product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import html_fields as H
from vitrine.functions import variant as V
from vitrine.functions.urls import canonical_url, category_id_from_url, first_query_value, is_product_url
from vitrine.functions.variant import apply_stages
from vitrine.operators.html_pass import page_features
from vitrine.profile import DEFAULT_PROFILE, SiteProfile

PAGE_COLUMNS = ("page_id", "run_id", "captured_at", "url", "final_url", "status", "page_kind")


def read_pages(captures: DataFrame, p: SiteProfile = DEFAULT_PROFILE, groups: tuple[str, ...] = ("links",),
               kind: str | None = None, ok_only: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each distinct page once; add the feature struct ``f``.

    Filters run before the parse so only wanted pages reach Python; replays
    are dropped after it, on the small feature rows rather than on raw HTML.
    ``keep`` names further columns of ``captures`` to carry along (facts a
    caller computed from the raw row, so the HTML never needs joining back).
    """
    pages = captures
    if kind is not None:
        pages = pages.where(F.col("page_kind") == kind)
    if ok_only:
        pages = pages.where(F.col("status") == 200)
    parsed = pages.select(*PAGE_COLUMNS, *keep, page_features(F.col("html"), p, groups).alias("f"))
    return parsed.dropDuplicates(["page_id"])


def anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href: page_id, pos (0-based among them), href, canonical."""
    rows = pages.select(
        "page_id", "run_id", "captured_at", "url",
        F.posexplode(F.filter(F.col("f.anchors"), lambda a: a["href"].isNotNull())).alias("pos", "a"),
    )
    return rows.select(
        "page_id", "run_id", "captured_at", "url", F.col("pos").cast("int").alias("pos"),
        F.col("a.href").alias("href"), canonical_url(F.col("url"), F.col("a.href")).alias("canonical"),
    )


def product_links(pages: DataFrame, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Ordered, distinct product URLs per listing page.

    Tier 1 is the page's anchors resolved against the page URL; only where no
    anchor qualifies, tier 2 is the data-product-url values resolved against the
    storefront base. Columns: page_id, run_id, captured_at, pos, url.
    """
    keys = ("page_id", "run_id", "captured_at")
    base = F.lit(p.base_url)
    if p.compat:
        raw = F.posexplode(F.col("f.anchors")).alias("o", "a")
        t1 = pages.select(*keys, "url", raw).where(
            F.col("a.href").contains("/p/") & ~F.col("a.href").contains("category")
        ).select(*keys, F.lit(1).alias("tier"), "o", F.col("url").alias("base"), F.col("a.href").alias("href"))
        t2a = pages.select(*keys, raw).where(
            F.lower(F.col("a.href")).contains("/p/") & ~F.lower(F.col("a.href")).contains("category")
        ).select(*keys, F.lit(2).alias("tier"), "o", base.alias("base"), F.col("a.href").alias("href"))
        t2b = pages.select(*keys, F.posexplode(F.col("f.product_url_attrs")).alias("o", "href")).where(
            F.col("href").contains("/p/")
        ).select(*keys, F.lit(2).alias("tier"), (F.col("o") + (1 << 30)).alias("o"), base.alias("base"), "href")
        raw_cands = t1.unionByName(t2a).unionByName(t2b)
    else:
        t1 = pages.select(*keys, "url", F.posexplode(F.col("f.anchors")).alias("o", "a")).select(
            *keys, F.lit(1).alias("tier"), "o", F.col("url").alias("base"), F.col("a.href").alias("href")
        )
        t2 = pages.select(*keys, F.posexplode(F.col("f.product_url_attrs")).alias("o", "href")).select(
            *keys, F.lit(2).alias("tier"), "o", base.alias("base"), "href"
        )
        raw_cands = t1.unionByName(t2)
    # One resolution over both tiers: each candidate carries its own base.
    cands = raw_cands.select(*keys, "tier", "o", canonical_url(F.col("base"), F.col("href")).alias("link"))
    if p.compat:
        good = cands.where(F.col("link").isNotNull())
        page_w = Window.partitionBy("page_id")
        chosen = good.withColumn("_t1", F.max((F.col("tier") == 1).cast("int")).over(page_w)).where(
            (F.col("tier") == 1) | (F.col("_t1") == 0)
        ).where(is_product_url(F.col("link")))
    else:
        good = cands.where(F.col("link").isNotNull() & is_product_url(F.col("link")))
        page_w = Window.partitionBy("page_id")
        chosen = good.withColumn("_t1", F.max((F.col("tier") == 1).cast("int")).over(page_w)).where(
            (F.col("tier") == 1) | (F.col("_t1") == 0)
        )
    first = chosen.groupBy(*keys, F.col("link").alias("url")).agg(F.min(F.struct("tier", "o")).alias("_o"))
    ordered = Window.partitionBy("page_id").orderBy("_o")
    return first.select(*keys, (F.row_number().over(ordered) - 1).cast("int").alias("pos"), "url")


def listing_keys(pages: DataFrame) -> DataFrame:
    """Add category_id and start from a listing page's URL query."""
    return pages.withColumn("category_id", category_id_from_url(F.col("url"))).withColumn(
        "start", first_query_value(F.col("url"), "start").try_cast("int")
    )


def product_records(pages: DataFrame, p: SiteProfile = DEFAULT_PROFILE, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Product pages (parsed with the 'product' group) → product records."""
    f = F.col("f")
    staged = apply_stages(pages, H.price_stages(f, p))
    fields = {
        "title": H.title(f),
        "description": H.description(f),
        "image_url": H.image_url(f, p),
        "gender": H.gender(f, F.col("url"), p),
        "category": H.category(f),
        "size": H.sizes(f, p),
    }
    staged = staged.select("*", *[c.alias(k) for k, c in fields.items()])
    ld = F.try_element_at(F.filter(f["scripts"], lambda s: (s["type"] == "application/ld+json") & V.parse_json(s["content"]).isNotNull()), F.lit(1))["content"]
    meta = H.metadata(
        {
            "url": F.col("url"), "title": F.col("title"), "price": F.col("price"),
            "currency": F.when(F.col("_h_price.price").isNotNull() | F.col("_h_s3"), F.col("currency")),
            "description": F.col("description"), "category": F.col("category"),
            "gender": F.col("gender"), "size": F.col("size"),
        },
        ld,
    )
    return staged.select(
        *keep,
        F.col("url").alias("product_url"),
        F.md5(F.encode(F.col("url"), "UTF-8")).alias("id"),
        "title", "price", "currency", "image_url", "description", "gender", "category", "size",
        F.lit(p.brand).alias("brand"), F.lit(p.source).alias("source"), F.lit(p.second_hand).alias("second_hand"),
        meta.alias("metadata"),
    )
