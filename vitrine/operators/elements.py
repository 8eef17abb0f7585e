"""Catalog calls, their product lists and the normalized product record.

The body of a call is parsed once into VARIANT; every product field is then a
native expression over the exploded element, so the whole JSON path runs in
whole-stage code generation without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import api_fields as A
from vitrine.functions import variant as V
from vitrine.functions.variant import apply_stages
from vitrine.functions.urls import first_query_value
from vitrine.operators.row_places import one_row_each
from vitrine.profile import DEFAULT_PROFILE, SiteProfile


def distinct_captures(captures: DataFrame, key: str = "capture_id") -> DataFrame:
    """Drop replayed calls. Replays are whole-row copies, so any copy may stay."""
    return one_row_each(captures, (key,))


def is_catalog_call(request_url: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """True for a catalog call, False otherwise (also for a NULL URL); for use as a value."""
    return F.coalesce(request_url.startswith(p.catalog_prefix), F.lit(False))


def catalog_call_filter(request_url: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The same test for ``where``: a plain prefix match, which the Parquet scan can push down."""
    return request_url.startswith(p.catalog_prefix)


def page_variables(request_url: Column) -> Column:
    """The form-encoded ``variables`` JSON of a catalog call, as VARIANT."""
    return V.parse_json(first_query_value(request_url, "variables"))


def with_page_keys(calls: DataFrame) -> DataFrame:
    """Add ``category_id`` and ``start`` from the call's variables."""
    variables = page_variables(F.col("request_url"))
    return calls.withColumn("_vars", variables).select(
        "*",
        V.text_of(V.field(F.col("_vars"), "categoryId")).alias("category_id"),
        V.text_of(V.field(F.col("_vars"), "start")).try_cast("int").alias("start"),
    ).drop("_vars")


def with_document(calls: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed body of a status-200 call, NULL for anything else."""
    return calls.withColumn(
        "doc", F.when(F.col("status") == 200, V.parse_json(F.col("body")))
    )


def product_array(doc: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The first non-empty product list among the known locations."""
    return V.first_nonempty_array(doc, p.product_list_paths)


def catalog_elements(captures: DataFrame, p: SiteProfile = DEFAULT_PROFILE,
                     objects_only: bool = True, keep: tuple[str, ...] = (),
                     drop_replays: bool = True) -> DataFrame:
    """One row per product element of every distinct, successful catalog call.

    Columns: capture_id, run_id, captured_at, category_id, start, pos, item
    (VARIANT), plus ``keep``. ``pos`` is the element's index in its list; with
    ``objects_only`` elements that are not JSON objects are dropped but keep
    their numbering.

    Dropping replays costs a pass over the capture ids. A caller whose own
    grouping already collapses identical rows (a first-per-key pick ordered by
    capture_id and pos) passes ``drop_replays=False`` and saves that pass.
    """
    catalog = captures.where(catalog_call_filter(F.col("request_url"), p) & (F.col("status") == 200))
    calls = catalog.select("capture_id", "run_id", "captured_at", "request_url", "body", *keep)
    if drop_replays:
        calls = distinct_captures(calls)
    calls = with_page_keys(calls)
    docs = with_document(calls.withColumn("status", F.lit(200)))
    exploded = docs.select(
        "capture_id", "run_id", "captured_at", "category_id", "start", *keep,
        F.posexplode(product_array(F.col("doc"), p)).alias("pos", "item"),
    )
    if objects_only:
        exploded = exploded.where(V.is_object(F.col("item")))
    return exploded


def has_title_or_url(x: Column, p: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Validity of one element inside a higher-order function (no prepared view there)."""
    checks = []
    for key in (*p.title_aliases, *p.url_aliases):
        member = V.field(x, key)
        checks.append(F.coalesce((V.json_type(member) == "STRING") & (F.length(V.as_string(member)) > 0), F.lit(False)))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def element_facts(elements: DataFrame, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add title_string, path, product_url and valid to each element."""
    def build(view):
        return [], [
            A.title_string(view, p).alias("title_string"),
            A.url_path(view, p).alias("path"),
            A.product_url(view, p).alias("product_url"),
            A.is_valid(view, p).alias("valid"),
        ]

    return A.apply_rules(elements, build, p)


def field_stages(view, p: SiteProfile = DEFAULT_PROFILE) -> list[dict]:
    """The product fields in two projections, each small enough to compile to one method."""
    gender = F.lit("MAN") if p.compat else A.gender(view, p)
    return [
        {
            "_url": A.product_url(view, p),
            "_title": A.title(view, p),
            "_raw_id": A.raw_id(view, p),
            "_description": A.description(view, p),
        },
        {
            "_image_url": A.image_url(view, p),
            "_category": A.category(view),
            "_gender": gender,
            "_size": A.sizes(view),
        },
    ]


def normalized_columns(p: SiteProfile = DEFAULT_PROFILE, item: str = "item") -> list[Column]:
    """The product record, in the written column order, from the staged fields."""
    url, name = F.col("_url"), F.col("_title")
    return [
        A.product_id(F.col("_raw_id"), url, name).alias("id"),
        F.lit(p.source).alias("source"),
        url.alias("product_url"),
        F.lit(None).cast("string").alias("affiliate_url"),
        F.col("_image_url").alias("image_url"),
        F.lit(p.brand).alias("brand"),
        name.alias("title"),
        F.col("_description").alias("description"),
        F.col("_category").alias("category"),
        F.col("_gender").alias("gender"),
        F.col("_price").alias("price"),
        F.lit(p.currency).alias("currency"),
        F.col("_size").alias("size"),
        F.lit(p.second_hand).alias("second_hand"),
        F.to_json(F.col(item)).alias("metadata"),
    ]


def normalize_products(elements: DataFrame, p: SiteProfile = DEFAULT_PROFILE,
                       keep: tuple[str, ...] = ("capture_id", "pos"), with_validity: bool = False) -> DataFrame:
    """Valid elements → product records (invalid elements give no row).

    With ``with_validity`` every element gives a row and a ``valid`` column
    says which are products, so one pass over the elements can feed both the
    records and the quarantine of invalid elements.
    """
    prepared, view = A.prepare(elements, p)
    if with_validity:
        rows = prepared.withColumn("_valid", A.is_valid(view, p))
        extra = [F.col("_valid").alias("valid")]
    else:
        rows, extra = prepared.where(A.is_valid(view, p)), []
    price = A.price_compat_stages(view, p, "_price") if p.compat else A.price_stages(view, p, "_price")
    return apply_stages(rows, [*field_stages(view, p), *price]).select(*keep, *normalized_columns(p), *extra)


def element_url_facts(captures: DataFrame, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Small per-element facts (no JSON), replays removed after the projection.

    Columns: capture_id, run_id, captured_at, category_id, start, pos,
    title_string, path, product_url, valid. Dropping replays here moves only
    these few columns through the shuffle instead of whole response bodies.
    """
    calls = captures.where(catalog_call_filter(F.col("request_url"), p) & (F.col("status") == 200))
    calls = with_page_keys(calls.select("capture_id", "run_id", "captured_at", "request_url", "status", "body"))
    elems = with_document(calls).select(
        "capture_id", "run_id", "captured_at", "category_id", "start",
        F.posexplode(product_array(F.col("doc"), p)).alias("pos", "item"),
    ).where(V.is_object(F.col("item")))
    facts = element_facts(elems, p).drop("item")
    return facts.dropDuplicates(["capture_id", "pos"])
