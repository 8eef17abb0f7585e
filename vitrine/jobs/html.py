"""Jobs over captured HTML pages (listing and product pages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import html_fields as H
from vitrine.functions.variant import apply_stages
from vitrine.operators import pages as PG
from vitrine.operators.row_places import one_row_each
from vitrine.plans.snapshots import new_output_dir, write_table
from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.sources.tables import read_table


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "html_captures")


def _listing(spark: SparkSession, tables_dir: str, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return PG.read_pages(_captures(spark, tables_dir), p, ("links",), kind="listing", ok_only=True)


def _product_pages(spark: SparkSession, tables_dir: str, p: SiteProfile = DEFAULT_PROFILE,
                   groups: tuple[str, ...] = ("product",)) -> DataFrame:
    return PG.read_pages(_captures(spark, tables_dir), p, groups, kind="product", ok_only=True)


def canonical_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor resolved against its page and reduced to scheme://host/path."""
    pages = PG.read_pages(_captures(spark, tables_dir), groups=("links",))
    return PG.anchors(pages).select("page_id", "pos", "href", "canonical")


def filter_product_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors whose canonical URL is a product URL (contains /p/, no 'category')."""
    pages = PG.read_pages(_captures(spark, tables_dir), groups=("links",))
    a = PG.anchors(pages)
    return a.where(a.canonical.contains("/p/") & ~F.lower(a.canonical).contains("category")).select(
        "page_id", "pos", "canonical"
    )


def extract_product_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered distinct product URLs of each listing page."""
    return PG.product_links(_listing(spark, tables_dir)).select("page_id", "pos", "url")


def extract_product_links_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product links as the original scraper found them (raw href tested for 'category')."""
    p = DEFAULT_PROFILE.with_compat()
    return PG.product_links(_listing(spark, tables_dir, p), p).select("page_id", "pos", "url")


def first_links_per_page(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Preview: the first ``n`` product links of each listing page."""
    links = PG.product_links(_listing(spark, tables_dir))
    return links.where(F.col("pos") < n).select("page_id", "pos", "url")


def link_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: anchors, anchors with an href, anchors whose href contains /p/."""
    pages = PG.read_pages(_captures(spark, tables_dir), groups=("links",))
    a = F.col("f.anchors")
    return pages.select(
        "page_id",
        F.coalesce(F.size(a), F.lit(0)).cast("int").alias("anchors"),
        F.coalesce(F.size(F.filter(a, lambda x: x["href"].isNotNull())), F.lit(0)).cast("int").alias("with_href"),
        F.coalesce(F.size(F.filter(a, lambda x: F.coalesce(x["href"].contains("/p/"), F.lit(False)))), F.lit(0))
        .cast("int").alias("product_links"),
    )


def flag_blocked_pages(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per page: title, visible text length, redirect flag and bot-block flag."""
    pages = PG.read_pages(_captures(spark, tables_dir), profile, groups=("text",))
    text = F.lower(F.coalesce(F.col("f.text"), F.lit("")))
    blocked = None
    for w in profile.block_words:
        hit = text.contains(w)
        blocked = hit if blocked is None else blocked | hit
    return pages.select(
        "page_id", F.col("f.title").alias("title"),
        F.coalesce(F.length(F.col("f.text")), F.lit(0)).cast("int").alias("text_length"),
        F.coalesce(F.col("final_url").isNotNull() & (F.col("final_url") != F.col("url")), F.lit(False)).alias("redirected"),
        blocked.alias("blocked"),
    )


def extract_embedded_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five inline scripts per page that mention category or exceed 500 characters."""
    pages = PG.read_pages(_captures(spark, tables_dir), groups=("scripts",))
    kept = F.filter(
        F.col("f.scripts"),
        lambda s: ~s["has_src"] & (s["content"].contains("category") | (F.length(s["content"]) > 500)),
    )
    rows = pages.select("page_id", F.posexplode(F.slice(kept, 1, 5)).alias("pos", "s"))
    c = F.col("s.content")
    return rows.select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        F.when(F.length(c) > 200, F.concat(F.substring(c, 1, 200), F.lit("..."))).otherwise(c).alias("snippet"),
    )


def selector_coverage(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Pages and elements each candidate product selector matches."""
    pages = _product_pages(spark, tables_dir, profile, ("coverage",))
    sel = F.array(*[F.lit(s) for s in profile.coverage_selectors])
    rows = pages.select(F.explode(F.arrays_zip(sel.alias("selector"), F.col("f.coverage").alias("n"))).alias("z"))
    agg = rows.groupBy(F.col("z.selector").alias("selector")).agg(
        F.count_if(F.col("z.n") > 0).alias("pages"), F.sum(F.col("z.n").cast("long")).alias("elements")
    )
    names = spark.createDataFrame([(s,) for s in profile.coverage_selectors], "selector string")
    return names.join(agg, "selector", "left").select(
        "selector", F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("elements", F.lit(0)).alias("elements")
    )


def _product_field(spark: SparkSession, tables_dir: str, cols: dict, p: SiteProfile = DEFAULT_PROFILE,
                   staged: bool = False) -> DataFrame:
    pages = _product_pages(spark, tables_dir, p)
    if staged:
        pages = apply_stages(pages, H.price_stages(F.col("f"), p))
    return pages.select("page_id", *[c.alias(k) for k, c in cols.items()])


def html_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title from title selectors, else og:title, else 'Unknown Product'."""
    return _product_field(spark, tables_dir, {"title": H.title(F.col("f"))})


def html_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and currency from markup, page-text patterns or JSON-LD offers."""
    return _product_field(spark, tables_dir, {"price": F.col("price"), "currency": F.col("currency")}, staged=True)


def html_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency of the price chosen on each product page."""
    return _product_field(spark, tables_dir, {"currency": F.col("currency")}, staged=True)


def html_image_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image from og:image, else image selectors, else the first product-like img."""
    return _product_field(spark, tables_dir, {"image_url": H.image_url(F.col("f"))})


def html_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description from description selectors, else og:description, else NULL."""
    return _product_field(spark, tables_dir, {"description": H.description(F.col("f"))})


def html_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender from the URL path, else breadcrumb words, else OTHER."""
    return _product_field(spark, tables_dir, {"gender": H.gender(F.col("f"), F.col("url"))})


def html_gender_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender as the original scraper derived it ('men' inside 'women' counts as MAN)."""
    p = DEFAULT_PROFILE.with_compat()
    return _product_field(spark, tables_dir, {"gender": H.gender(F.col("f"), F.col("url"), p)}, p)


def html_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the last link in the first breadcrumb."""
    return _product_field(spark, tables_dir, {"category": H.category(F.col("f"))})


def html_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes offered, nested markup counted once."""
    return _product_field(spark, tables_dir, {"size": H.sizes(F.col("f"))})


def html_sizes_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes as the original scraper joined them, nested markup repeated."""
    p = DEFAULT_PROFILE.with_compat()
    return _product_field(spark, tables_dir, {"size": H.sizes(F.col("f"), p)}, p)


def extract_html_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product page parsed into the product record."""
    return PG.product_records(_product_pages(spark, tables_dir))


def html_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON bundle of the extracted fields plus the first parseable JSON-LD block."""
    return extract_html_products(spark, tables_dir).select("page_id", "metadata")


def parsed_listing_pages(captures: DataFrame, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Fetched listing pages parsed once, with category_id, start and the next-offset text test.

    The text test runs on the raw row, before the parse, so raw HTML never
    crosses a shuffle.
    """
    keyed = PG.listing_keys(captures)
    nxt = F.concat(F.lit("start="), (F.col("start") + p.page_size).cast("string"))
    keyed = keyed.withColumn("_next_in_text", F.coalesce(F.col("html").contains(nxt), F.lit(False)))
    return PG.read_pages(keyed, p, ("links",), kind="listing", ok_only=True,
                         keep=("category_id", "start", "_next_in_text"))


def listing_page_facts(pages: DataFrame, links: DataFrame) -> DataFrame:
    """One row per parsed listing page with its product-link count and next-page signal."""
    counts = links.groupBy("page_id").agg(F.count("*").cast("int").alias("links"))
    return pages.join(counts, "page_id", "left").select(
        "page_id", "run_id", "captured_at", "url", "category_id", "start",
        F.coalesce("links", F.lit(0)).alias("links"),
        (F.col("f.has_next_control") | F.col("_next_in_text")).alias("has_next"),
    )


def cutoff_pages(facts: DataFrame, runs: DataFrame, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Listing pages a sequential crawl reads: it stops at an empty page, after a short one
    or one without a next control, at the run's page limit and after the last offset."""
    pages = facts.where(
        F.col("category_id").isNotNull() & (F.col("start") >= 0) & (F.col("start") % p.page_size == 0)
    )
    dedup = pages.groupBy("run_id", "category_id", "start").agg(
        F.max_by(F.struct("page_id", "links", "has_next"), F.struct("captured_at", "page_id")).alias("c")
    ).select("run_id", "category_id", "start", "c.*")
    w = Window.partitionBy("run_id", "category_id").orderBy("start")
    idx = (F.col("start") / p.page_size).cast("int")
    bad = ~((F.col("links") == p.page_size) & F.col("has_next"))
    scanned = dedup.join(runs.select("run_id", "max_pages"), "run_id", "left").select(
        "*",
        (F.row_number().over(w) - 1 == idx).alias("_contiguous"),
        F.coalesce(F.sum(bad.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_bad"),
        F.coalesce(F.sum((F.col("links") == 0).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("_empty"),
    )
    kept = scanned.where(
        F.col("_contiguous") & (F.col("_bad") == 0) & (F.col("_empty") == 0) & (F.col("links") > 0)
        & (F.col("start") <= p.last_offset) & (F.col("max_pages").isNull() | (idx < F.col("max_pages")))
    )
    return kept.select("run_id", "category_id", "start", "page_id", "links")


def listing_pages(spark: SparkSession, tables_dir: str, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Listing pages with their link count and next-page signal, one row per page."""
    pages = parsed_listing_pages(_captures(spark, tables_dir), p)
    return listing_page_facts(pages, PG.product_links(pages, p))


def listing_page_cutoff(spark: SparkSession, tables_dir: str, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Listing pages a sequential crawl reads (see ``cutoff_pages``)."""
    return cutoff_pages(listing_pages(spark, tables_dir, p), read_table(spark, tables_dir, "crawl_runs"), p)


def distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product URLs per run in first-seen order across its listing pages."""
    links = PG.product_links(_listing(spark, tables_dir))
    return links.groupBy("run_id", "url").agg(
        F.min(F.struct("captured_at", "page_id", "pos")).alias("first"), F.count("*").alias("seen")
    ).select("run_id", "url", F.col("first.page_id").alias("first_page_id"),
             F.col("first.pos").alias("first_pos"), "seen")


def _product_page_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, url) → the latest status-200 product page."""
    caps = _captures(spark, tables_dir).where((F.col("page_kind") == "product") & (F.col("status") == 200))
    return caps.groupBy("run_id", "url").agg(
        F.max_by("page_id", F.struct("captured_at", "page_id")).alias("product_page_id")
    )


def join_product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured product page of each discovered link, in discovery order."""
    links = PG.product_links(_listing(spark, tables_dir))
    idx = _product_page_index(spark, tables_dir)
    return links.join(idx, ["run_id", "url"], "inner").select(
        "run_id", F.col("page_id").alias("listing_page_id"), "pos", "url", "product_page_id"
    )


def _path_of(url):
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def html_capture_ingest_frame(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct pages with ``reason``: failed, empty or blocked (first that applies), NULL when clean.

    A bot check is a redirect to another path or a page naming a challenge.
    """
    pages = one_row_each(captures, ("page_id",))
    low = F.lower(F.col("html"))
    blocked = _path_of(F.col("final_url")) != _path_of(F.col("url"))
    for w in profile.ingest_block_words:
        blocked = blocked | low.contains(w)
    reason = (
        F.when((F.col("status") != 200) | F.col("final_url").isNull(), F.lit("failed"))
        .when(F.coalesce(F.col("html"), F.lit("")).rlike(r"^(?U)\s*$"), F.lit("empty"))
        .when(blocked, F.lit("blocked"))
    )
    return pages.withColumn("reason", reason)
