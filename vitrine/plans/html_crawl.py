"""The whole HTML job for one crawl run.

listing pages → pages a sequential crawl reads → product links, distinct in
first-seen order → the captured product page of each link → product records →
text embedding → merge into the product table. Failed, empty and bot-check pages
are quarantined with a reason. The refresh of the table uses none of them: such a
listing page ends its category's scan, and such a product page gives no record.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.jobs import html as HJ
from vitrine.operators import embed as EMB
from vitrine.operators import pages as PG
from vitrine.operators.ranking import position_in_group
from vitrine.plans.api_refresh import write_summary
from vitrine.plans.product_store import ProductStore
from vitrine.plans.snapshots import new_output_dir, write_table
from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.sources.tables import read_table


def _run_captures(spark: SparkSession, tables_dir: str, run_id: int | None) -> tuple[DataFrame, DataFrame]:
    """The manifest row of an HTML run (default: the latest) and its captured pages."""
    runs = read_table(spark, tables_dir, "crawl_runs").where(F.col("mode") == "html")
    if run_id is None:
        run_id = runs.agg(F.max("run_id")).first()[0]
    own = F.col("run_id") == F.lit(run_id)
    return runs.where(own), read_table(spark, tables_dir, "html_captures").where(own)


def html_catalog_crawl_job(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                           out_root: str | None = None, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Product records of one run, from all of its pages; see ``crawl_records``."""
    root = out_root or new_output_dir(spark, "html_catalog_crawl")
    run, caps = _run_captures(spark, tables_dir, run_id)
    attempt = f"{root}/attempt={time.time_ns():020d}"
    clean = HJ.html_capture_ingest_frame(caps, p)
    clean.where(F.col("reason").isNotNull()).select("page_id", "run_id", "url", "reason").write.parquet(attempt + "/quarantine")
    return crawl_records(caps, run, attempt, p)


def html_catalog_refresh_job(spark: SparkSession, tables_dir: str, run_id: int | None = None, ts: Column | None = None,
                             encoder_factory=None, out_root: str | None = None, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Merge one run's product records into the product table under ``out_root`` and return the table.

    Where there is no table yet, it starts as product_store. Only pages that are
    neither failed, empty nor bot checks count. A product whose text can't be encoded
    is merged without a vector.
    """
    root = out_root or new_output_dir(spark, "html_catalog_refresh")
    run, caps = _run_captures(spark, tables_dir, run_id)
    attempt = f"{root}/crawl/attempt={time.time_ns():020d}"
    pages = write_table(
        HJ.html_capture_ingest_frame(caps, p).withColumn("outcome", F.coalesce("reason", F.lit("clean"))).drop("reason"),
        attempt + "/pages", partition_by=("outcome",),
    )
    records = crawl_records(pages.where("outcome = 'clean'").drop("outcome"), run, attempt, p)
    begun = run.select("run_id", "started_at").first()
    when = ts if ts is not None else F.lit(begun.started_at).cast("timestamp")
    table = ProductStore.open(spark, root, read_table(spark, tables_dir, "product_store"), p=p)
    done = table.merge(records, when, encode=lambda text: EMB.text_embedding(text, encoder_factory, p.embedding_width))
    write_summary(spark, root, begun.run_id, done)
    return table.read()


def crawl_records(caps: DataFrame, run: DataFrame, root: str, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One record per distinct product link of a run that has a product page, written under ``root``.

    ``caps`` are the run's pages, ``run`` its manifest row. ``ord`` ranks the links
    as a crawl through the listing pages would find them.
    """
    # Each step's result is written and read back: the listing pages are parsed
    # once for both the cutoff and the links, a lost executor recomputes from
    # these files rather than from raw pages, and the later joins do not
    # re-plan the parse several times over.
    listing = write_table(HJ.parsed_listing_pages(caps, p), root + "/listing_pages")
    links = write_table(PG.product_links(listing, p), root + "/listing_links")
    kept = HJ.cutoff_pages(HJ.listing_page_facts(listing, links), run, p).select("page_id")
    firsts = links.join(kept, "page_id", "left_semi").groupBy("run_id", "url").agg(
        F.min(F.struct("captured_at", "page_id", "pos")).alias("o"))
    first_seen = write_table(firsts.select("run_id", "url", "o.captured_at", "o.page_id", "o.pos"),
                             root + "/first_seen")
    ranked = write_table(
        position_in_group(first_seen, "run_id", ["captured_at", "page_id", "pos"]).drop("captured_at", "page_id", "pos"),
        root + "/links",
    )

    product_caps = caps.where((F.col("page_kind") == "product") & (F.col("status") == 200))
    index = product_caps.groupBy("run_id", "url").agg(
        F.max_by("page_id", F.struct("captured_at", "page_id")).alias("page_id")
    )
    matched = ranked.join(index, ["run_id", "url"], "inner").select("run_id", "ord", "page_id")
    pages = PG.read_pages(product_caps.join(matched.select("page_id"), "page_id", "left_semi"), p, ("product",),
                          kind="product", ok_only=True)
    records = PG.product_records(pages, p).join(matched, "page_id")
    out = records.select(
        "run_id", "ord", "page_id", "product_url", "id", "title", "price", "currency", "image_url", "description",
        "gender", "category", "size", "brand", "source", "second_hand", "metadata",
    )
    return write_table(out, root + "/records")
