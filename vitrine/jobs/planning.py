"""Jobs that turn seeds and category navigation into units of work and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.operators import pages as PG
from vitrine.operators import paging as P
from vitrine.operators import planning as PL
from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.sources.tables import read_table


def resolve_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds with a categoryId as single units; other seeds expanded to their subcategories."""
    seeds = read_table(spark, tables_dir, "seed_urls")
    nav = read_table(spark, tables_dir, "category_nav")
    return PL.resolve_seeds(seeds, nav)


def recrawl_plan(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Categories that an API run was to read but didn't finish, with the offset to go on from and why."""
    runs = read_table(spark, tables_dir, "crawl_runs").where(F.col("mode") == "api")
    seeds = runs.select("run_id", F.explode("seed_urls").alias("seed_url")).distinct()
    units = PL.resolve_seeds(seeds, read_table(spark, tables_dir, "category_nav"), of="run_id").select("run_id", "category_id").distinct()
    planned = units.join(runs.select("run_id", "max_pages"), "run_id").select(
        "run_id", "category_id", F.explode(PL.offsets(F.col("max_pages"), profile)).alias("start")
    )
    pages = P.choose_page_calls(P.call_facts(read_table(spark, tables_dir, "api_captures"), profile))
    return P.scan_gaps(planned, pages, profile)


def plan_api_requests(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The catalog request URL for every discovered subcategory and page offset."""
    nav = read_table(spark, tables_dir, "category_nav").select(
        "seed_url", "subcat_pos", "category_id", "default_facet"
    ).dropDuplicates(["seed_url", "subcat_pos", "category_id"])
    plan = PL.plan_api_requests(nav, profile)
    return plan.select("seed_url", "subcat_pos", "category_id", "start", "rows", "facet", "request_url")


def plan_listing_requests(spark: SparkSession, tables_dir: str, max_pages: int | None = None) -> DataFrame:
    """Listing page URLs per subcategory and offset (0 to 990), up to ``max_pages``."""
    return PL.plan_listing_requests(read_table(spark, tables_dir, "category_nav"), max_pages)


def category_id_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category id carried in each category link's query string."""
    nav = read_table(spark, tables_dir, "category_nav")
    return nav.select("seed_url", "subcat_pos", "url", U.category_id_from_url(F.col("url")).alias("category_id_from_url"))


def resolve_category_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category id of each subcategory link: query value, else slug map, else ''."""
    nav = read_table(spark, tables_dir, "category_nav")
    slugs = read_table(spark, tables_dir, "category_slugs")
    return PL.resolve_category_ids(nav, slugs).select("seed_url", "subcat_pos", "url", "resolved")


def _section_link(href, compat: bool):
    """Links into a gender section. The default matches '/mens' and 'mens-' only at the
    start of a path segment, so women's links do not count as men's."""
    if compat:
        return href.contains("/mens") | href.contains("mens-")
    return href.rlike(r"(^|/)mens([/?#-]|$)")


def _category_links(spark: SparkSession, tables_dir: str, profile: SiteProfile, selectors: tuple[str, ...]) -> DataFrame:
    """Links that ``selectors`` find, with the id in the query, the link's own data or the nearest element around it."""
    pages = PG.read_pages(read_table(spark, tables_dir, "html_captures"), profile, ("nav",), ok_only=True)
    found = pages.select("page_id", F.col("url").alias("page_url"), F.posexplode("f.nav_links").alias("pos", "l")).where(F.col("l.selector").isin(*selectors))
    ids = [U.category_id_from_url(F.col("l.href")), *[F.nullif(f"l.{c}", F.lit("")) for c in ("data_category_id", "data_id", "ancestor_category_id")]]
    return found.select(
        "page_id", "page_url", F.col("pos").cast("int").alias("pos"), "l.selector", "l.href", "l.text", F.coalesce(*ids).alias("category_id")
    )


def extract_category_nav(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Navigation links of pages with selector, href, text and category id; plus a flag for
    gender section links."""
    section = F.coalesce(_section_link(F.col("href"), profile.compat), F.lit(False))
    return _category_links(spark, tables_dir, profile, profile.nav_selectors).drop("page_url").withColumn("section_link", section)


def discover_subcategories(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Subcategory links anywhere on captured pages: first occurrence per link, with id and name.

    Keeps links with a category id in the query and those with a path segment that
    starts with mens- or womens-; drops product links and links with a run of eight
    or more digits. The id comes from the query, the link's data attributes, the
    nearest element around it with a data-category-id, the slug map (for /mens-
    links), else ''.
    """
    href = F.col("href")
    section = href.rlike(r"/(mens|womens)-[^/]")
    keep = ~href.contains("/p/") & ~href.rlike(r"[0-9]{8,}") & (section | (href.contains("categoryId=") & F.col("category_id").isNotNull()))
    links = _category_links(spark, tables_dir, profile, profile.subcategory_selectors).where(keep)
    sel_pos = F.array_position(F.array(*[F.lit(s) for s in profile.subcategory_selectors]), F.col("selector"))
    first = links.groupBy("href").agg(
        F.min_by(F.struct("page_id", "page_url", "text", "category_id", "selector"), F.struct(sel_pos, "page_id", "pos")).alias("f")
    ).select("href", "f.*").withColumn("link", U.canonical_url(F.col("page_url"), href))
    slugs = read_table(spark, tables_dir, "category_slugs")
    resolved = PL.resolve_category_ids(first, slugs, url_col="href")
    name = F.coalesce(F.nullif(F.col("text"), F.lit("")), PL.last_segment(F.col("href")))
    cid = F.coalesce(F.nullif(F.col("category_id"), F.lit("")), F.nullif(F.col("resolved"), F.lit("")), F.lit(""))
    return resolved.select("page_id", "href", F.col("link").alias("url"), cid.alias("category_id"), name.alias("name"), "selector")


# DuckDB SQL that states the same results over the raw tables, for tests.
_CATEGORY_ID_OF = (
    "list_filter(list_transform(list_filter(string_split(regexp_extract({u}, '^[^?#]*\\?([^#]*)', 1), '&'), "
    "lambda p: starts_with(p, 'categoryId=')), lambda p: url_decode(substr(p, 12))), lambda v: trim(v) <> '')[1]"
)

CATEGORY_ID_FROM_URL_SQL = f"""
SELECT seed_url, subcat_pos, url, {_CATEGORY_ID_OF.format(u='url')} AS category_id_from_url
FROM category_nav
"""

RESOLVE_SEEDS_SQL = f"""
WITH s AS (SELECT seed_pos, seed_url, {_CATEGORY_ID_OF.format(u='seed_url')} AS cid FROM seed_urls),
     nav AS (SELECT DISTINCT seed_url, subcat_pos, url, category_id FROM category_nav)
SELECT seed_pos, CAST(NULL AS INTEGER) AS subcat_pos, cid AS category_id, seed_url AS url FROM s WHERE cid IS NOT NULL
UNION ALL
SELECT s.seed_pos, n.subcat_pos, n.category_id, n.url FROM s JOIN nav n ON n.seed_url = s.seed_url WHERE s.cid IS NULL
"""

PLAN_LISTING_REQUESTS_SQL = f"""
WITH n AS (SELECT DISTINCT seed_url, subcat_pos, url, category_id FROM category_nav),
     o AS (SELECT unnest(range(0, 991, 90)) AS start)
SELECT seed_url, subcat_pos, CAST(o.start AS INTEGER) AS start,
       regexp_extract(url, '^([^?#]*)', 1) || '?categoryId=' || coalesce({_CATEGORY_ID_OF.format(u='url')}, category_id)
       || '&filtered=true&rows=90&start=' || CAST(o.start AS VARCHAR) AS listing_url
FROM n, o
"""

RESOLVE_CATEGORY_IDS_SQL = f"""
WITH m AS (SELECT slug, min(nullif(category_id, '')) AS slug_id FROM category_slugs GROUP BY slug)
SELECT n.seed_url, n.subcat_pos, n.url,
       coalesce({_CATEGORY_ID_OF.format(u='n.url')}, CASE WHEN contains(n.url, '/mens-') THEN m.slug_id END, '') AS resolved
FROM category_nav n
LEFT JOIN m ON m.slug = regexp_extract(regexp_extract(n.url, '^([^?#]*)', 1), '([^/]*)$', 1)
"""
