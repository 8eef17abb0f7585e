"""The product table: merges, embedding updates and vector math.

Products below are made up for the tests.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from vitrine.jobs import store as jobs
from vitrine.schemas import PRODUCT_STORE

T0 = datetime(2026, 5, 1)


def product(url, title="T", price=10.0, source="scraper", pid=None, embedding=None, created=T0, **extra):
    row = dict(id=pid or url[-3:], source=source, product_url=url, affiliate_url=None, image_url="",
               brand="Acme", title=title, description=extra.get("description"), category="Jeans",
               gender="MAN", price=price, currency="EUR", size=None, second_hand=False, metadata=None,
               embedding=embedding, created_at=created)
    return tuple(row[n] for n in PRODUCT_STORE.names)


def test_merge_keeps_stored_values_over_nulls(spark, tmp_path):
    store = spark.createDataFrame([product("u/a", title="Old A", price=5.0), product("u/b")], PRODUCT_STORE)
    batch_rows = [
        product("u/a", title="New A", price=None, created=None) + (1,),
        product("u/a", title=None, price=7.0, created=None) + (2,),
        product("u/c", title="C", created=None) + (3,),
        product("", title="keyless", created=None) + (4,),
    ]
    batch_schema = StructType([*PRODUCT_STORE.fields, StructField("ord", LongType())])
    batch = spark.createDataFrame(batch_rows, batch_schema).drop("created_at")
    ts = F.lit("2026-06-02 00:00:00").cast("timestamp")
    out = {r["product_url"]: r for r in jobs.merge_batch(spark, store, batch, ts, str(tmp_path)).collect()}
    assert sorted(out) == ["u/a", "u/b", "u/c"]
    assert out["u/a"]["title"] == "New A"  # the later row's NULL title does not erase it
    assert out["u/a"]["price"] == 7.0  # the later row's price wins
    assert out["u/a"]["created_at"] == T0  # a stored key keeps its creation time
    assert out["u/c"]["created_at"] == datetime(2026, 6, 2)
    assert out["u/b"]["title"] == "T"
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r["title"], r["reason"]) for r in rejects] == [("keyless", "empty_key")]
