"""Crawl reports, discovery checks against the store, and capture ingestion.

Reports compute small per-call facts in a narrow pass and drop replays on
those facts, so response bodies never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.jobs.api import PRODUCT_ELEMENTS_SQL
from vitrine.functions import variant as V
from vitrine.operators import elements as E
from vitrine.jobs.html import html_capture_ingest_frame
from vitrine.operators import pages as PG
from vitrine.operators import store as S
from vitrine.plans.snapshots import new_output_dir, write_table
from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.sources.tables import read_table


def _api_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_runs").where(F.col("mode") == "api")


def run_summary(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per API run: catalog calls, failed calls, valid products, unique URLs, products without URL."""
    caps = read_table(spark, tables_dir, "api_captures").where(E.catalog_call_filter(F.col("request_url"), profile))
    doc = F.when(F.col("status") == 200, V.parse_json(F.col("body")))
    calls = caps.select("capture_id", "run_id", ((F.col("status") != 200) | doc.isNull()).alias("failed")) \
        .dropDuplicates(["capture_id"]) \
        .groupBy("run_id").agg(F.count("*").alias("calls"), F.count_if("failed").alias("failed"))
    elems = E.element_url_facts(read_table(spark, tables_dir, "api_captures"), profile).where(F.col("valid")).groupBy("run_id").agg(
        F.count("*").alias("products"),
        F.count_distinct(F.when(F.col("product_url") != "", F.col("product_url"))).alias("unique_products"),
        F.count_if(F.col("path") == "").alias("no_url"),
    )
    runs = _api_runs(spark, tables_dir).select("run_id")
    out = runs.join(calls, "run_id", "left").join(elems, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("calls", "failed", "products", "unique_products", "no_url")])


def crawl_quality_report(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per API run: replayed, other-endpoint, blocked, failed, fallback, non-JSON, empty and late calls."""
    runs = _api_runs(spark, tables_dir).select("run_id", "finished_at")
    caps = read_table(spark, tables_dir, "api_captures")
    catalog = E.is_catalog_call(F.col("request_url"), profile)
    doc = F.when(F.col("status") == 200, V.parse_json(F.col("body")))
    arr = E.product_array(doc, profile)
    facts = caps.select(
        "run_id", "capture_id", "captured_at", catalog.alias("catalog"), "status",
        (F.col("transport") == "http").alias("fallback"),
        ((F.col("status") == 200) & doc.isNull()).alias("bad_json"),
        ((F.col("status") == 200) & doc.isNotNull() & arr.isNull()).alias("empty"),
    )
    per_run_rows = facts.groupBy("run_id").agg(F.count("*").alias("rows"))
    distinct = facts.dropDuplicates(["capture_id"]).join(runs, "run_id", "inner")
    c = F.col("catalog")
    late = c & F.col("finished_at").isNotNull() & (F.col("captured_at") > F.col("finished_at"))
    agg = distinct.groupBy("run_id").agg(
        F.count("*").alias("distinct_calls"),
        F.count_if(~c).alias("other_endpoint"),
        F.count_if(c & (F.col("status") == 403)).alias("blocked"),
        F.count_if(c & (F.col("status") != 200) & (F.col("status") != 403)).alias("failed"),
        F.count_if(c & F.col("fallback")).alias("fallback"),
        F.count_if(c & F.col("bad_json")).alias("bad_json"),
        F.count_if(c & F.col("empty")).alias("empty"),
        F.count_if(late).alias("late"),
    )
    out = runs.join(per_run_rows, "run_id", "left").join(agg, "run_id", "left")
    def z(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return out.select(
        "run_id", z("rows").alias("rows"), (z("rows") - z("distinct_calls")).alias("replays"),
        *[z(n).alias(n) for n in ("other_endpoint", "blocked", "failed", "fallback", "bad_json", "empty", "late")],
        F.col("finished_at").isNull().alias("unfinished"),
    )


def _discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.element_url_facts(read_table(spark, tables_dir, "api_captures")).where(F.col("product_url") != "")


def products_exist(spark: SparkSession, tables_dir: str, source: str = "scraper") -> DataFrame:
    """Each product URL a run discovered, flagged when the store already holds it."""
    found = _discovered(spark, tables_dir).select("run_id", "product_url").distinct()
    known = S.stored_urls(read_table(spark, tables_dir, "product_store"), source).withColumn("exists", F.lit(True))
    return found.join(known, "product_url", "left").select(
        "run_id", "product_url", F.coalesce(F.col("exists"), F.lit(False)).alias("exists")
    )


def new_products_per_run(spark: SparkSession, tables_dir: str, source: str = "scraper") -> DataFrame:
    """Product URLs a run found that the store does not hold, with the category first seen."""
    found = _discovered(spark, tables_dir).groupBy("run_id", "product_url").agg(
        F.min_by(F.col("category_id"), F.struct("captured_at", "capture_id", "pos")).alias("category_id")
    )
    known = S.stored_urls(read_table(spark, tables_dir, "product_store"), source)
    return found.join(known, "product_url", "left_anti").select("run_id", "product_url", "category_id")


def approx_unique_products(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct product URLs per category over all runs.

    The sketch merges across partitions, so a category holding a third of all
    rows costs no more than any other; replays and repeats cannot inflate it.
    """
    found = _discovered(spark, tables_dir)
    return found.groupBy("category_id").agg(
        F.approx_count_distinct("product_url", rsd).cast("double").alias("approx_unique")
    )


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feed of product URLs per run from API responses and HTML listing pages."""
    api = _discovered(spark, tables_dir).select(
        "run_id", F.lit("api").alias("feed"), F.col("capture_id").alias("item_id"),
        F.col("pos").cast("int").alias("pos"), F.col("product_url").alias("url"), "captured_at",
    )
    pages = PG.read_pages(read_table(spark, tables_dir, "html_captures"), groups=("links",), kind="listing", ok_only=True)
    html = PG.product_links(pages).select(
        "run_id", F.lit("html").alias("feed"), F.col("page_id").alias("item_id"), "pos", "url", "captured_at"
    )
    return api.unionByName(html)


def _clean_rows(flagged: DataFrame, job: str, columns: list[str]) -> DataFrame:
    """Write every row once, in a folder per outcome and run, and return the clean ones.

    ``reason`` says why a row is no good; folders of other outcomes than ``clean`` are
    the quarantine.
    """
    sorted_out = flagged.withColumn("outcome", F.coalesce("reason", F.lit("clean"))).drop("reason")
    written = write_table(sorted_out, new_output_dir(flagged.sparkSession, job), partition_by=("outcome", "run_id"))
    return written.where("outcome = 'clean'").select(*columns)


def capture_ingest(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clean catalog captures (one per capture_id, partitioned by run) and a quarantine with reasons."""
    reason = (
        F.when(~E.is_catalog_call(F.col("request_url"), profile), F.lit("not_catalog"))
        .when(F.col("status") != 200, F.lit("bad_status"))
        .when(V.parse_json(F.col("body")).isNull(), F.lit("bad_json"))
    )
    flagged = E.with_page_keys(E.distinct_captures(read_table(spark, tables_dir, "api_captures")).withColumn("reason", reason))
    return _clean_rows(flagged, "capture_ingest", ["capture_id", "run_id", "captured_at", "category_id", "start", "body"])


def html_capture_ingest(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clean fetched pages (one per page_id, partitioned by run) and a quarantine of
    failed, empty and bot-check pages."""
    flagged = html_capture_ingest_frame(read_table(spark, tables_dir, "html_captures"), profile)
    return _clean_rows(flagged, "html_capture_ingest", ["page_id", "run_id", "captured_at", "url", "page_kind", "html"])


def _nonempty_array_sql(path: str) -> str:
    return (f"coalesce(json_type(jbody, '{path}') = 'ARRAY' AND json_array_length(jbody, '{path}') > 0, false)")


# DuckDB SQL that states the same result over the raw tables, for tests.
CRAWL_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT capture_id, run_id, captured_at, request_url, status, transport, body FROM api_captures),
j AS (SELECT d.*, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jbody FROM d),
f AS (
  SELECT j.*, starts_with(request_url, 'https://shop.example.com/api/storefront/catalog?') AS cat,
         status = 200 AND (body IS NULL OR NOT coalesce(json_valid(body), false)) AS bad_json,
         status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false) AND NOT (
           {_nonempty_array_sql('$.data.category.products')} OR {_nonempty_array_sql('$.data.category.productList')}
           OR {_nonempty_array_sql('$.data.category.items')} OR {_nonempty_array_sql('$.data.products')}) AS empty
  FROM j),
r AS (SELECT run_id, count(*) AS n_rows FROM api_captures GROUP BY run_id),
a AS (
  SELECT f.run_id, count(*) AS n,
         count(*) FILTER (WHERE NOT cat) AS other_endpoint,
         count(*) FILTER (WHERE cat AND status = 403) AS blocked,
         count(*) FILTER (WHERE cat AND status <> 200 AND status <> 403) AS failed,
         count(*) FILTER (WHERE cat AND transport = 'http') AS fallback,
         count(*) FILTER (WHERE cat AND bad_json) AS bad_json,
         count(*) FILTER (WHERE cat AND empty) AS empty,
         count(*) FILTER (WHERE cat AND c.finished_at IS NOT NULL AND f.captured_at > c.finished_at) AS late
  FROM f JOIN crawl_runs c ON c.run_id = f.run_id GROUP BY f.run_id)
SELECT c.run_id, coalesce(r.n_rows, 0) AS rows, coalesce(r.n_rows, 0) - coalesce(a.n, 0) AS replays,
       coalesce(a.other_endpoint, 0) AS other_endpoint, coalesce(a.blocked, 0) AS blocked,
       coalesce(a.failed, 0) AS failed, coalesce(a.fallback, 0) AS fallback, coalesce(a.bad_json, 0) AS bad_json,
       coalesce(a.empty, 0) AS empty, coalesce(a.late, 0) AS late, c.finished_at IS NULL AS unfinished
FROM crawl_runs c LEFT JOIN r ON r.run_id = c.run_id LEFT JOIN a ON a.run_id = c.run_id
WHERE c.mode = 'api'
"""

RUN_SUMMARY_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL},
calls AS (
  SELECT DISTINCT capture_id, run_id, status, body FROM api_captures
  WHERE starts_with(request_url, 'https://shop.example.com/api/storefront/catalog?')
),
cs AS (
  SELECT run_id, count(*) AS calls,
         count(*) FILTER (WHERE status <> 200 OR body IS NULL OR NOT coalesce(json_valid(body), false)) AS failed
  FROM calls GROUP BY run_id
),
es AS (
  SELECT run_id, count(*) AS products,
         count(DISTINCT CASE WHEN product_url <> '' THEN product_url END) AS unique_products,
         count(*) FILTER (WHERE path = '') AS no_url
  FROM e WHERE title_string IS NOT NULL OR path <> '' GROUP BY run_id
)
SELECT r.run_id AS run_id, coalesce(cs.calls, 0) AS calls, coalesce(cs.failed, 0) AS failed,
       coalesce(es.products, 0) AS products, coalesce(es.unique_products, 0) AS unique_products,
       coalesce(es.no_url, 0) AS no_url
FROM crawl_runs r LEFT JOIN cs ON cs.run_id = r.run_id LEFT JOIN es ON es.run_id = r.run_id
WHERE r.mode = 'api'
"""

PRODUCTS_EXIST_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL},
d AS (SELECT DISTINCT run_id, product_url FROM e WHERE product_url <> ''),
s AS (SELECT DISTINCT product_url FROM product_store WHERE source = 'scraper')
SELECT d.run_id AS run_id, d.product_url AS product_url, s.product_url IS NOT NULL AS "exists"
FROM d LEFT JOIN s ON s.product_url = d.product_url
"""

NEW_PRODUCTS_PER_RUN_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT run_id, product_url, arg_min({{'c': category_id}}, (captured_at, capture_id, pos)).c AS category_id
FROM e
WHERE product_url <> '' AND NOT EXISTS (
  SELECT 1 FROM product_store s WHERE s.source = 'scraper' AND s.product_url = e.product_url)
GROUP BY run_id, product_url
"""
