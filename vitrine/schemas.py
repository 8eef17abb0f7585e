"""Declared schemas of the input tables and of the product record.

Reading with a declared schema keeps every job independent of schema inference
and lets Parquet prune columns before anything is decoded.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SEED_URLS = _schema(("seed_pos", IntegerType()), ("seed_url", StringType()))

CATEGORY_NAV = _schema(
    ("seed_url", StringType()),
    ("subcat_pos", IntegerType()),
    ("url", StringType()),
    ("category_id", StringType()),
    ("name", StringType()),
    ("default_facet", StringType()),
)

CATEGORY_SLUGS = _schema(("slug", StringType()), ("category_id", StringType()))

CRAWL_RUNS = _schema(
    ("run_id", LongType()),
    ("mode", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("max_pages", IntegerType()),
    ("seed_urls", ArrayType(StringType())),
)

API_CAPTURES = _schema(
    ("capture_id", LongType()),
    ("run_id", LongType()),
    ("captured_at", TimestampType()),
    ("request_url", StringType()),
    ("status", IntegerType()),
    ("content_type", StringType()),
    ("transport", StringType()),
    ("body", StringType()),
)

HTML_CAPTURES = _schema(
    ("page_id", LongType()),
    ("run_id", LongType()),
    ("captured_at", TimestampType()),
    ("url", StringType()),
    ("final_url", StringType()),
    ("status", IntegerType()),
    ("page_kind", StringType()),
    ("html", StringType()),
)

IMAGE_CAPTURES = _schema(
    ("image_url", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("content", BinaryType()),
)

# The stored product record: sixteen written columns plus created_at.
PRODUCT_COLUMNS = (
    ("id", StringType()),
    ("source", StringType()),
    ("product_url", StringType()),
    ("affiliate_url", StringType()),
    ("image_url", StringType()),
    ("brand", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("category", StringType()),
    ("gender", StringType()),
    ("price", DoubleType()),
    ("currency", StringType()),
    ("size", StringType()),
    ("second_hand", BooleanType()),
    ("metadata", StringType()),
    ("embedding", ArrayType(FloatType())),
)
PRODUCT_WRITTEN = _schema(*PRODUCT_COLUMNS)
PRODUCT_STORE = _schema(*PRODUCT_COLUMNS, ("created_at", TimestampType()))
WRITTEN_NAMES = tuple(name for name, _ in PRODUCT_COLUMNS)
STORE_NAMES = WRITTEN_NAMES + ("created_at",)

EMBEDDING_UPDATES = _schema(
    ("id", StringType()),
    ("embedding", ArrayType(FloatType())),
    ("computed_at", TimestampType()),
)

TABLES = {
    "seed_urls": SEED_URLS,
    "category_nav": CATEGORY_NAV,
    "category_slugs": CATEGORY_SLUGS,
    "crawl_runs": CRAWL_RUNS,
    "api_captures": API_CAPTURES,
    "daily_captures": API_CAPTURES,
    "html_captures": HTML_CAPTURES,
    "daily_pages": HTML_CAPTURES,
    "image_captures": IMAGE_CAPTURES,
    "store_image_captures": IMAGE_CAPTURES,
    "product_store": PRODUCT_STORE,
    "embedding_updates": EMBEDDING_UPDATES,
}
