"""What the catalog API and the rendered product pages say about the same products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import variant as V
from vitrine.functions.urls import canonical_url
from vitrine.jobs.html import html_capture_ingest_frame
from vitrine.operators import elements as E
from vitrine.operators import pages as PG
from vitrine.plans.snapshots import new_output_dir, write_table
from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.sources.tables import read_table

COMPARED = ("title", "price", "currency", "category", "gender", "size")
CENT_HALF = 0.005


def _differs(name: str) -> Column:
    """Whether the two records' values differ; outer white space, and rounding of prices, don't count."""
    api, page = F.col(f"api.{name}"), F.col(f"page.{name}")
    if name == "price":
        return ~F.coalesce(F.abs(api - page) < CENT_HALF, api.isNull() & page.isNull())
    api, page = (F.regexp_replace(F.coalesce(x, F.lit("")), r"(?U)^\s+|\s+\z", "") for x in (api, page))
    return api != page


def _one_per_url(records: DataFrame, side: str, order: Column) -> DataFrame:
    """Per run and canonical URL (NULL for what is none) the record with the smallest ``order``.

    Records are first grouped by the URL as it stands, so that fewer URLs need reducing.
    """
    record = F.struct(order.alias("order"), *COMPARED)
    as_found = records.groupBy("run_id", "product_url").agg(F.min_by(record, order).alias(side))
    reduced = as_found.withColumn("product_url", canonical_url(F.lit(""), F.col("product_url")))
    return reduced.groupBy("run_id", "product_url").agg(F.min_by(side, f"{side}.order").alias(side))


def feed_comparison(spark: SparkSession, tables_dir: str, out_root: str | None = None, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each product of a daily run as the API and as its page describe it, with the names of the fields that differ.

    A product counts by its URL without query. Of several API records the first in
    crawl order is compared, and of several pages the latest. ``differs`` is NULL for
    products that only one feed has. Failed calls and failed, empty or bot-check pages
    are written under ``out_root`` with a reason and take no part.
    """
    root = out_root or new_output_dir(spark, "feed_comparison")
    captures = read_table(spark, tables_dir, "daily_captures")
    reason = F.when(F.col("status") != 200, "bad_status").when(V.parse_json(F.col("body")).isNull(), "bad_json")
    calls = captures.where(E.catalog_call_filter(F.col("request_url"), profile)).select("capture_id", "run_id", "request_url", reason.alias("reason"))
    calls.where("reason IS NOT NULL").dropDuplicates(["capture_id"]).write.parquet(root + "/quarantine/calls")
    pages = html_capture_ingest_frame(read_table(spark, tables_dir, "daily_pages"), profile)
    pages.where("reason IS NOT NULL").select("page_id", "run_id", "url", "reason").write.parquet(root + "/quarantine/pages")

    place = ("run_id", "captured_at", "capture_id", "pos")
    listed = E.normalize_products(E.catalog_elements(captures, profile, drop_replays=False), profile, keep=place)
    api = _one_per_url(listed, "api", F.struct("captured_at", "capture_id", "pos"))
    parsed = PG.read_pages(pages.where("reason IS NULL"), profile, ("product",), kind="product", ok_only=True)
    shown = PG.product_records(parsed, profile, keep=("run_id", "captured_at", "page_id"))
    page = _one_per_url(shown, "page", F.struct(-F.unix_micros("captured_at"), -F.col("page_id")))

    both = write_table(api.join(page, ["run_id", "product_url"], "full"), root + "/records").where("product_url IS NOT NULL")
    found_in = F.when(F.col("page").isNull(), "api").when(F.col("api").isNull(), "page").otherwise("both")
    differing = F.array_compact(F.array(*[F.when(_differs(name), name) for name in COMPARED]))
    return both.select(
        "run_id", "product_url", found_in.alias("found_in"), *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in ("title", "price") for side in ("api", "page")],
        F.when(found_in == "both", differing).alias("differs"),
    )
