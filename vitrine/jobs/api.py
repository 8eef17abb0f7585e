"""Jobs over captured catalog-API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import api_fields as A
from vitrine.functions import variant as V
from vitrine.functions.urls import absolute_product_url as absolute_url
from vitrine.operators import elements as E
from vitrine.operators import paging as P
from vitrine.operators.row_places import one_row_each
from vitrine.plans.snapshots import new_output_dir, write_table
from vitrine.profile import DEFAULT_PROFILE, SiteProfile
from vitrine.sources.tables import read_table


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_captures")


def _elements(spark: SparkSession, tables_dir: str, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return E.catalog_elements(_captures(spark, tables_dir), p)


def explode_api_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product object of each distinct successful catalog call, as JSON text."""
    return _elements(spark, tables_dir).select(
        "capture_id", F.col("pos").cast("int").alias("pos"), F.to_json("item").alias("raw_json")
    )


def normalize_api_products(spark: SparkSession, tables_dir: str,
                           profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every valid raw product mapped onto the fixed product record."""
    recs = E.normalize_products(_elements(spark, tables_dir, profile), profile)
    return recs.select(
        "capture_id", F.col("pos").cast("int").alias("pos"), "id", "title", "description", "product_url",
        "price", "image_url", "category", "gender", "size", "currency", "brand", "source",
        "second_hand", "affiliate_url", "metadata",
    )


def filter_valid_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every product element; rejected ones are also written with their reason."""
    facts = E.element_facts(_elements(spark, tables_dir))
    flagged = facts.select(
        "capture_id", F.col("pos").cast("int").alias("pos"), "valid",
        F.when(~F.col("valid"), F.lit("no_title_or_url")).alias("reason"),
        F.to_json("item").alias("raw_json"),
    )
    out = new_output_dir(spark, "filter_valid_products")
    written = write_table(flagged, out + "/elements")
    written.where(~F.col("valid")).write.parquet(out + "/rejects")
    return written.select("capture_id", "pos", "valid", "reason")


def filter_api_captures(spark: SparkSession, tables_dir: str,
                        profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Catalog-endpoint calls; bodies kept only for 200, 200s that are not JSON dropped."""
    caps = _captures(spark, tables_dir).where(F.col("request_url").contains(profile.catalog_path))
    ok200 = F.col("status") == 200
    is_json = V.parse_json(F.col("body")).isNotNull()
    return E.distinct_captures(caps).where(~ok200 | is_json).select(
        "capture_id", "run_id", "status", F.when(ok200, F.col("body")).alias("body")
    )


def _element_urls(spark: SparkSession, tables_dir: str, p: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return E.element_url_facts(_captures(spark, tables_dir), p)


def dedup_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First element per exact absolute product URL within each run, in crawl order."""
    facts = _element_urls(spark, tables_dir).where(F.col("product_url") != "")
    order = F.struct("captured_at", "capture_id", "pos")
    first = facts.groupBy("run_id", "product_url").agg(
        F.min_by(F.struct("capture_id", "pos"), order).alias("f")
    )
    return first.select("run_id", "product_url", "f.capture_id", F.col("f.pos").cast("int").alias("pos"))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and category: product rows, unique product URLs and rows without a URL."""
    facts = _element_urls(spark, tables_dir).where(F.col("valid"))
    return facts.groupBy("run_id", "category_id").agg(
        F.count("*").alias("total"),
        F.count_distinct(F.when(F.col("product_url") != "", F.col("product_url"))).alias("unique_urls"),
        F.count_if(F.col("product_url") == "").alias("no_url"),
    )


def profile_payloads(spark: SparkSession, tables_dir: str,
                     profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Census of response shapes: key sets per level with call and product counts."""
    caps = _captures(spark, tables_dir).where(
        E.catalog_call_filter(F.col("request_url"), profile) & (F.col("status") == 200)
    )
    doc = V.parse_json(F.col("body"))
    shaped = caps.select("capture_id", doc.alias("doc")).where(V.is_object(F.col("doc")))
    d = F.col("doc")
    arr = E.product_array(d, profile)
    keys = shaped.select(
        "capture_id",
        V.sorted_keys(d).alias("root_keys"),
        V.sorted_keys(V.path(d, "$.data")).alias("data_keys"),
        V.sorted_keys(V.path(d, "$.data.category")).alias("category_keys"),
        V.sorted_keys(F.try_element_at(arr, F.lit(1))).alias("product_keys"),
        F.coalesce(F.size(arr), F.lit(0)).alias("n"),
    ).dropDuplicates(["capture_id"])
    return keys.groupBy("root_keys", "data_keys", "category_keys", "product_keys").agg(
        F.count("*").alias("calls"), F.sum(F.col("n").cast("long")).alias("products")
    )


def _field_rows(spark: SparkSession, tables_dir: str, rule, p: SiteProfile = DEFAULT_PROFILE,
                stages=None) -> DataFrame:
    """Apply ``rule(view)`` (a dict name → Column) to every product object."""
    def build(view):
        staged = stages(view) if stages is not None else []
        return staged, [c.alias(name) for name, c in rule(view).items()]

    rows = A.apply_rules(_elements(spark, tables_dir, p).select("capture_id", "pos", "item"), build, p)
    return rows.select("capture_id", F.col("pos").cast("int").alias("pos"), *[n for n in rows.columns if n not in ("capture_id", "pos", "item")])


def absolute_product_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each API product path made an absolute storefront URL, query kept."""
    return _field_rows(spark, tables_dir, lambda v: {"product_url": A.product_url(v)})


def first_truthy_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, title, URL path and description, each the first truthy of its aliases."""
    return _field_rows(spark, tables_dir, lambda v: {
        "raw_id": A.raw_id(v), "title": A.title(v), "path": A.truthy_path(v), "description": A.description(v),
    })


def product_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream id, else MD5 of the absolute URL, else MD5 of the title."""
    return _field_rows(spark, tables_dir, lambda v: {"id": A.product_id(A.raw_id(v), A.product_url(v), A.title(v))})


def api_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List, sale or member price, reading decimal-comma and decimal-point styles."""
    return _field_rows(spark, tables_dir, lambda v: {"price": F.col("_price")},
                       stages=lambda v: A.price_stages(v, out="_price"))


def api_price_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price as the original client computed it (cut at a comma, bad scalar ends)."""
    return _field_rows(spark, tables_dir, lambda v: {"price": F.col("_price")},
                       stages=lambda v: A.price_compat_stages(v, out="_price"))


def api_image_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image URL from the image-set template, an image list, a thumbnail or an image field."""
    return _field_rows(spark, tables_dir, lambda v: {"image_url": A.image_url(v)})


def api_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category name from the first entry of the categories list."""
    return _field_rows(spark, tables_dir, lambda v: {"category": A.category(v)})


def api_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAN, WOMAN or OTHER from the gender code, else from the product URL."""
    return _field_rows(spark, tables_dir, lambda v: {"gender": A.gender(v)})


def api_gender_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original client wrote MAN for every valid product."""
    rows = A.apply_rules(_elements(spark, tables_dir).select("capture_id", "pos", "item"),
                         lambda v: ([], [A.is_valid(v).alias("_valid")]))
    return rows.where("_valid").select("capture_id", F.col("pos").cast("int").alias("pos"), F.lit("MAN").alias("gender"))


def api_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of a product joined with ', '."""
    return _field_rows(spark, tables_dir, lambda v: {"size": A.sizes(v)})


def match_captures_to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each captured catalog page with its chosen call: the latest 200, else the latest call."""
    calls = E.with_page_keys(_captures(spark, tables_dir).where(E.catalog_call_filter(F.col("request_url"))))
    pages = one_row_each(calls, P.PAGE_KEY, P.choice_order(), attempts=F.count_distinct("capture_id"))
    return pages.select(
        *P.PAGE_KEY, "capture_id", "status",
        F.when(F.col("status") == 200, F.col("body")).alias("body"), "attempts",
    )


def _cutoff(spark: SparkSession, tables_dir: str, p: SiteProfile, count_col: str) -> DataFrame:
    facts = P.call_facts(_captures(spark, tables_dir), p)
    pages = P.choose_page_calls(facts)
    runs = read_table(spark, tables_dir, "crawl_runs")
    return P.page_cutoff(pages, runs, p, count_col)


def api_page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages a sequential API scan keeps; n counts every element of the page."""
    kept = _cutoff(spark, tables_dir, DEFAULT_PROFILE, "n_all")
    return kept.select(*P.PAGE_KEY, "capture_id", F.col("n_all").cast("int").alias("n"))


def api_page_cutoff_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original scan: short pages judged after validation, page limit read one short."""
    kept = _cutoff(spark, tables_dir, DEFAULT_PROFILE.with_compat(), "n_valid")
    return kept.select(*P.PAGE_KEY, "capture_id", F.col("n_valid").cast("int").alias("n"))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page number, valid rows per page and running total per run and category."""
    kept = _cutoff(spark, tables_dir, DEFAULT_PROFILE, "n_all")
    return P.running_totals(kept, "n_valid")


def deduplicated_catalog(spark: SparkSession, tables_dir: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The deduplicated catalog of every run with prices: the first record per product URL
    in crawl order, from all successful catalog calls.

    Replayed calls need no shuffle of their own: a replay repeats capture_id,
    captured_at and pos, so the first-per-URL pick lands on the same record
    either way. Elements are normalized where they are read, and the partial
    aggregation keeps one record per URL per task before the only shuffle.
    """
    def build(view):
        token, *price = A.price_stages(view, profile)
        named = {"_path": A.url_path(view, profile), "_raw_id": A.raw_id(view, profile), "title": A.title(view, profile), "category": A.category(view)}
        return [token | named, *price], ["_path", "_raw_id", "title", "category", "price"]

    elems = E.catalog_elements(_captures(spark, tables_dir), profile, drop_replays=False)
    # The URL is made from a finished path: its rule reads the path in every branch.
    with_url = A.apply_rules(elems, build, profile).where("_path != ''").withColumn("product_url", absolute_url(F.col("_path"), profile)).withColumn(
        "id", A.product_id(F.col("_raw_id"), F.col("product_url"), F.col("title"))
    )
    first = with_url.groupBy("run_id", "product_url").agg(
        F.min_by(F.struct("id", "title", "price", "category"), F.struct("captured_at", "capture_id", "pos")).alias("r")
    )
    return first.select("run_id", "r.id", "r.title", "product_url", "r.price", F.lit(profile.currency).alias("currency"), "r.category")


# DuckDB SQL that states the same result over the raw table, for tests.
FILTER_API_CAPTURES_SQL = """
SELECT DISTINCT capture_id, run_id, status, CASE WHEN status = 200 THEN body END AS body
FROM api_captures
WHERE contains(request_url, '/api/storefront/catalog')
  AND (status <> 200 OR (body IS NOT NULL AND json_valid(body)))
"""


def _first_nonempty_string_sql(item: str, keys: tuple[str, ...]) -> str:
    parts = [
        f"CASE WHEN json_type({item}, '$.{k}') = 'VARCHAR' AND json_extract_string({item}, '$.{k}') <> '' "
        f"THEN json_extract_string({item}, '$.{k}') END"
        for k in keys
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def _nonempty_list_sql(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') = 'ARRAY' AND json_array_length(body, '{path}') > 0 "
            f"THEN json_extract(body, '{path}') END")


# DuckDB SQL of the product elements: distinct successful catalog calls, the
# first non-empty product list, one row per JSON object with its 0-based pos,
# its URL path, absolute product URL and title string.
PRODUCT_ELEMENTS_SQL = f"""
c AS (
  SELECT DISTINCT capture_id, run_id, captured_at, request_url, body FROM api_captures
  WHERE starts_with(request_url, 'https://shop.example.com/api/storefront/catalog?') AND status = 200
    AND body IS NOT NULL AND json_valid(body)
),
a AS (
  SELECT c.*, coalesce({_nonempty_list_sql('$.data.category.products')}, {_nonempty_list_sql('$.data.category.productList')},
                      {_nonempty_list_sql('$.data.category.items')}, {_nonempty_list_sql('$.data.products')}) AS arr
  FROM c
),
x AS (
  SELECT capture_id, run_id, captured_at, request_url, i - 1 AS pos, json_extract(arr, '$[' || (i - 1) || ']') AS item
  FROM a, range(1, CAST(coalesce(json_array_length(arr), 0) AS BIGINT) + 1) t(i)
),
p AS (
  SELECT *, coalesce({_first_nonempty_string_sql('item', ('productPageUrl', 'url', 'productUrl', 'link'))}, '') AS path,
         {_first_nonempty_string_sql('item', ('name', 'title', 'displayName'))} AS title_string
  FROM x WHERE json_type(item) = 'OBJECT'
),
e AS (
  SELECT *, CASE WHEN path = '' THEN '' WHEN starts_with(path, 'http') THEN path
                 WHEN starts_with(path, '/shop/eu') THEN 'https://shop.example.com' || path
                 WHEN starts_with(path, '/') THEN 'https://shop.example.com/shop/eu' || path
                 ELSE 'https://shop.example.com/shop/eu/' || path END AS product_url,
         json_extract_string(url_decode(regexp_extract(request_url, '[?&]variables=([^&#]*)', 1)), '$.categoryId') AS category_id
  FROM p
)
"""

ABSOLUTE_PRODUCT_URL_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT capture_id, CAST(pos AS INTEGER) AS pos, product_url FROM e
"""

DEDUP_PRODUCTS_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT run_id, product_url, arg_min(capture_id, (captured_at, capture_id, pos)) AS capture_id,
       CAST(arg_min(pos, (captured_at, capture_id, pos)) AS INTEGER) AS pos
FROM e WHERE product_url <> '' GROUP BY run_id, product_url
"""

CATEGORY_COUNTS_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT run_id, category_id, count(*) AS total,
       count(DISTINCT CASE WHEN product_url <> '' THEN product_url END) AS unique_urls,
       count(*) FILTER (WHERE product_url = '') AS no_url
FROM e WHERE title_string IS NOT NULL OR product_url <> ''
GROUP BY run_id, category_id
"""


def _list_length_sql(doc: str) -> str:
    paths = ("$.data.category.products", "$.data.category.productList", "$.data.category.items", "$.data.products")
    lists = [f"CASE WHEN json_type({doc}, '{p}') = 'ARRAY' AND json_array_length({doc}, '{p}') > 0 "
             f"THEN json_array_length({doc}, '{p}') END" for p in paths]
    return "coalesce(" + ", ".join(lists) + ", 0)"


# DuckDB CTEs of the catalog pages a sequential scan keeps (``kept``).
_KEPT_PAGES_SQL = f"""
calls AS (
  SELECT DISTINCT capture_id, run_id, captured_at, request_url, status, body FROM api_captures
  WHERE starts_with(request_url, 'https://shop.example.com/api/storefront/catalog?')
),
v AS (SELECT *, url_decode(regexp_extract(request_url, '[?&]variables=([^&#]*)', 1)) AS vars FROM calls),
k AS (
  SELECT *, json_extract_string(jvars, '$.categoryId') AS category_id,
         TRY_CAST(json_extract_string(jvars, '$.start') AS INTEGER) AS start,
         status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false) AS ok
  FROM (SELECT *, CASE WHEN coalesce(json_valid(vars), false) THEN vars ELSE 'null' END AS jvars FROM v)
),
chosen AS (
  SELECT run_id, category_id, start, arg_max(capture_id, (status = 200, captured_at, capture_id)) AS capture_id
  FROM k WHERE category_id IS NOT NULL AND start IS NOT NULL GROUP BY run_id, category_id, start
),
pg AS (
  SELECT c.run_id, c.category_id, c.start, c.capture_id, NOT k.ok AS failed,
         {_list_length_sql("CASE WHEN k.ok THEN k.body ELSE 'null' END")} AS n
  FROM chosen c JOIN k ON k.capture_id = c.capture_id
),
w AS (
  SELECT pg.*, r.max_pages, pg.start // 90 AS idx,
         row_number() OVER (PARTITION BY pg.run_id, pg.category_id ORDER BY pg.start) - 1 AS rn,
         coalesce(sum(CASE WHEN pg.start >= 90 AND (failed OR n < 90) THEN 1 ELSE 0 END) OVER (
           PARTITION BY pg.run_id, pg.category_id ORDER BY pg.start
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops
  FROM pg LEFT JOIN crawl_runs r ON r.run_id = pg.run_id
  WHERE pg.start >= 0 AND pg.start % 90 = 0
),
kept AS (
  SELECT run_id, category_id, start, capture_id, n FROM w
  WHERE rn = idx AND NOT failed AND start <= 990 AND (max_pages IS NULL OR idx < max_pages)
    AND (start = 0 OR (stops = 0 AND n > 0))
)
"""

API_PAGE_CUTOFF_SQL = f"""
WITH {_KEPT_PAGES_SQL}
SELECT run_id, category_id, CAST(start AS INTEGER) AS start, capture_id, CAST(n AS INTEGER) AS n FROM kept
"""

RUNNING_TOTALS_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}, {_KEPT_PAGES_SQL},
nv AS (SELECT capture_id, count(*) FILTER (WHERE title_string IS NOT NULL OR path <> '') AS n_valid FROM e GROUP BY capture_id)
SELECT kept.run_id AS run_id, kept.category_id AS category_id, CAST(kept.start AS INTEGER) AS start,
       CAST(row_number() OVER (PARTITION BY kept.run_id, kept.category_id ORDER BY kept.start) AS INTEGER) AS page_no,
       CAST(coalesce(nv.n_valid, 0) AS INTEGER) AS "rows",
       CAST(sum(coalesce(nv.n_valid, 0)) OVER (PARTITION BY kept.run_id, kept.category_id ORDER BY kept.start
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM kept LEFT JOIN nv ON nv.capture_id = kept.capture_id
"""

FILTER_VALID_PRODUCTS_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT capture_id, CAST(pos AS INTEGER) AS pos, (title_string IS NOT NULL OR path <> '') AS valid,
       CASE WHEN NOT (title_string IS NOT NULL OR path <> '') THEN 'no_title_or_url' END AS reason
FROM e
"""


def _truthy_text_sql(item: str, keys: tuple[str, ...]) -> str:
    """Text of the first truthy member among ``keys`` (strings as is, others as JSON text), else ''."""
    parts = []
    for k in keys:
        t = f"json_type({item}, '$.{k}')"
        v = f"json_extract({item}, '$.{k}')"
        truthy = (
            f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN false "
            f"WHEN {t} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) "
            f"WHEN {t} = 'VARCHAR' THEN json_extract_string({item}, '$.{k}') <> '' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) <> 0 "
            f"WHEN {t} = 'ARRAY' THEN json_array_length({v}) > 0 "
            f"WHEN {t} = 'OBJECT' THEN len(json_keys({v})) > 0 ELSE true END"
        )
        text = f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({item}, '$.{k}') ELSE CAST({v} AS VARCHAR) END"
        parts.append(f"CASE WHEN {truthy} THEN {text} END")
    return "coalesce(" + ", ".join(parts) + ", '')"


FIRST_TRUTHY_FIELDS_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT capture_id, CAST(pos AS INTEGER) AS pos,
       {_truthy_text_sql('item', ('id', 'productId', 'itemId'))} AS raw_id,
       {_truthy_text_sql('item', ('name', 'title', 'displayName'))} AS title,
       {_truthy_text_sql('item', ('productPageUrl', 'url', 'productUrl', 'link'))} AS path,
       {_truthy_text_sql('item', ('shortDescription', 'description'))} AS description
FROM e
"""

PRODUCT_ID_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL},
f AS (
  SELECT capture_id, pos, product_url, {_truthy_text_sql('item', ('id', 'productId', 'itemId'))} AS raw_id,
         {_truthy_text_sql('item', ('name', 'title', 'displayName'))} AS title
  FROM e
)
SELECT capture_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN raw_id <> '' THEN raw_id WHEN product_url <> '' THEN md5(product_url)
            WHEN title <> '' THEN md5(title) ELSE '' END AS id
FROM f
"""


def _number_of_text_sql(s: str) -> str:
    """SQL of numbers.number_from_text over the text ``s``."""
    run = f"regexp_extract({s}, '[0-9.,]+', 0)"
    dec = f"regexp_extract({run}, '[.,]([0-9]{{1,2}})$', 1)"
    whole = f"regexp_replace(CASE WHEN {dec} <> '' THEN regexp_replace({run}, '[.,][0-9]{{1,2}}$', '') ELSE {run} END, '[.,]', '', 'g')"
    text = f"CASE WHEN {dec} <> '' THEN (CASE WHEN {whole} = '' THEN '0' ELSE {whole} END) || '.' || {dec} ELSE {whole} END"
    return f"CASE WHEN regexp_matches({run}, '[0-9]') THEN TRY_CAST({text} AS DOUBLE) END"


def _truthy_sql(item: str, path: str) -> str:
    t = f"json_type({item}, '{path}')"
    v = f"json_extract({item}, '{path}')"
    return (f"(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN false WHEN {t} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) "
            f"WHEN {t} = 'VARCHAR' THEN json_extract_string({item}, '{path}') <> '' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) <> 0 "
            f"WHEN {t} = 'ARRAY' THEN json_array_length({v}) > 0 "
            f"WHEN {t} = 'OBJECT' THEN len(json_keys({v})) > 0 ELSE true END)")


def _token_number_sql(item: str, path: str) -> str:
    t = f"json_type({item}, '{path}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({item}, '{path}') AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' THEN {_number_of_text_sql(f'json_extract_string({item}, {chr(39)}{path}{chr(39)})')} END")


def _first_truthy_number_sql(item: str, paths: tuple[str, ...]) -> str:
    """Number of the first truthy value among ``paths`` (NULL if it holds none)."""
    branches = " ".join(f"WHEN {_truthy_sql(item, p)} THEN {_token_number_sql(item, p)}" for p in paths)
    return f"CASE {branches} END"


API_PRICE_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT capture_id, CAST(pos AS INTEGER) AS pos, coalesce(
  CASE WHEN json_type(item, '$.price') = 'OBJECT' THEN
         {_first_truthy_number_sql('item', tuple(f'$.price.{k}' for k in ('originalPrice', 'discountPrice', 'value', 'amount', 'price')))}
       WHEN {_truthy_sql('item', '$.price')} THEN {_token_number_sql('item', '$.price')} END,
  CASE WHEN json_type(item, '$.salePrice') = 'OBJECT' THEN
         {_first_truthy_number_sql('item', ('$.salePrice.value', '$.salePrice.amount'))} END,
  CASE WHEN json_type(item, '$.memberPrice') = 'OBJECT' THEN
         {_first_truthy_number_sql('item', ('$.memberPrice.originalPrice', '$.memberPrice.discountPrice'))}
       WHEN {_truthy_sql('item', '$.memberPrice')} THEN {_token_number_sql('item', '$.memberPrice')} END
) AS price
FROM e
"""


def _first_truthy_or_null_sql(item: str, paths: tuple[str, ...]) -> str:
    """Text of the first truthy value among ``paths``, else NULL."""
    parts = []
    for p in paths:
        t = f"json_type({item}, '{p}')"
        text = f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({item}, '{p}') ELSE CAST(json_extract({item}, '{p}') AS VARCHAR) END"
        parts.append(f"CASE WHEN {_truthy_sql(item, p)} THEN {text} END")
    return "coalesce(" + ", ".join(parts) + ")"


API_CATEGORY_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL}
SELECT capture_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN json_type(item, '$.categories') = 'ARRAY' AND json_array_length(item, '$.categories') > 0 THEN
    CASE json_type(item, '$.categories[0]')
      WHEN 'VARCHAR' THEN json_extract_string(item, '$.categories[0]')
      WHEN 'OBJECT' THEN CASE WHEN json_type(item, '$.categories[0].name') IS NULL THEN ''
                              WHEN json_type(item, '$.categories[0].name') = 'VARCHAR'
                              THEN json_extract_string(item, '$.categories[0].name') END
    END
  END AS category
FROM e
"""

API_GENDER_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL},
g AS (
  SELECT capture_id, pos, json_type(item, '$.gender') AS kind,
         upper(CASE WHEN json_type(item, '$.gender') = 'VARCHAR' THEN json_extract_string(item, '$.gender') END) AS code,
         lower(coalesce({_first_nonempty_string_sql('item', ('productPageUrl', 'url'))}, '')) AS u
  FROM e
)
SELECT capture_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN kind = 'NULL' THEN 'OTHER' WHEN code IN ('M', 'MALE', 'MAN') THEN 'MAN'
       WHEN code IN ('F', 'FEMALE', 'WOMAN') THEN 'WOMAN' WHEN contains(u, '/mens') THEN 'MAN'
       WHEN contains(u, '/womens') THEN 'WOMAN' ELSE 'OTHER' END AS gender
FROM g
"""

API_SIZES_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL},
s AS (
  SELECT capture_id, pos,
         CAST(CASE WHEN json_type(item, '$.sizes') = 'ARRAY' THEN json_extract(item, '$.sizes') ELSE '[]' END AS JSON[]) AS arr
  FROM e
),
m AS (
  SELECT capture_id, pos, list_transform(arr, lambda x: CASE json_type(x)
      WHEN 'VARCHAR' THEN json_extract_string(x, '$')
      WHEN 'OBJECT' THEN CASE WHEN json_type(x, '$.name') IS NULL THEN ''
                              WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name')
                              WHEN json_type(x, '$.name') = 'NULL' THEN NULL
                              ELSE CAST(json_extract(x, '$.name') AS VARCHAR) END
      WHEN 'NULL' THEN NULL ELSE CAST(x AS VARCHAR) END) AS mapped
  FROM s
)
SELECT capture_id, CAST(pos AS INTEGER) AS pos,
  CASE WHEN len(mapped) > 0 AND NOT list_bool_or(list_transform(mapped, lambda v: v IS NULL))
       THEN array_to_string(mapped, ', ') END AS size
FROM m
"""

API_IMAGE_URL_SQL = f"""
WITH {PRODUCT_ELEMENTS_SQL},
k AS (
  SELECT capture_id, pos,
    CASE WHEN json_type(item, '$.imageSet') = 'OBJECT' THEN
      {_first_truthy_or_null_sql('item', ('$.imageSet.primaryFaceOutImage', '$.imageSet.primaryHoverImage', '$.imageSet.prodImage'))}
    END AS image_key,
    coalesce(
      CASE WHEN json_type(item, '$.images[0]') = 'VARCHAR' AND {_truthy_sql('item', '$.images[0]')}
           THEN json_extract_string(item, '$.images[0]')
           WHEN json_type(item, '$.images[0]') = 'OBJECT' AND {_truthy_sql('item', '$.images[0].url')}
           THEN {_first_truthy_or_null_sql('item', ('$.images[0].url',))} END,
      {_first_truthy_or_null_sql('item', ('$.thumbnail', '$.imageUrl'))}
    ) AS listed
  FROM e
)
SELECT capture_id, CAST(pos AS INTEGER) AS pos, coalesce(
  CASE WHEN image_key IS NOT NULL THEN 'https://img.example.com/i/' || image_key ||
       CASE WHEN contains(image_key, '_prod1') OR contains(image_key, '_model1') THEN '' ELSE '_prod1' END END,
  CASE WHEN starts_with(listed, 'http') THEN listed ELSE 'https://shop.example.com' || listed END,
  '') AS image_url
FROM k
"""
