"""The capture stream: replays across micro-batches, late calls and runs, restarts.

Captures below are made up for the tests.
"""

import json
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitrine.functions.variant import parse_json

URL = "https://shop.example.com/api/storefront/catalog?variables=%7B%7D"

CAPTURE_SCHEMA = pa.schema([
    ("capture_id", pa.int64()), ("run_id", pa.int64()), ("captured_at", pa.timestamp("us", tz="UTC")),
    ("request_url", pa.string()), ("status", pa.int32()), ("content_type", pa.string()),
    ("transport", pa.string()), ("body", pa.string()),
])


def write_captures(path, rows):
    cols = list(zip(*rows))
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(cols, CAPTURE_SCHEMA.types)], schema=CAPTURE_SCHEMA),
                   path)


def cap(cid, run_id, hour, month=5):
    return (cid, run_id, datetime(2026, month, 1, hour), URL, 200, "application/json", "browser", '{"data": {}}')


def runs_of(*finished):
    end = {True: datetime(2026, 5, 1, 12), False: None}
    return [(i, "api", datetime(2026, 5, 1, 0), end[f], None, []) for i, f in enumerate(finished, 1)]


def catalog_page(cid, run_id, hour, *products):
    """A catalog call of one short page of category 7; a product is (URL path, title, price)."""
    url = f"https://shop.example.com/api/storefront/catalog?variables={quote(json.dumps({'categoryId': '7', 'start': '0'}))}"
    listed = [{"productPageUrl": path, "name": title, "price": price} for path, title, price in products]
    body = json.dumps({"data": {"category": {"products": listed}}})
    return (cid, run_id, datetime(2026, 5, 1, hour), url, 200, "application/json", "browser", body)


def test_json_is_valid_as_a_whole(spark):
    texts = ['{"a":1}', " [1] ", "null", '{"a":1} x', "1,2", "1] x", "1} x", "", None, "{", '1,"w":2']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * 3 + [False] * 8
