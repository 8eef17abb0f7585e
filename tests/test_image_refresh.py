"""Refreshing image vectors. Products and images below are made up for the tests."""

import json
import os
from datetime import datetime

import duckdb
from test_store import product

from vitrine.jobs import store as jobs
from vitrine.schemas import PRODUCT_STORE

HOST = "https://img.example.com/i/"
OLD, NEW = datetime(2026, 4, 1), datetime(2026, 5, 20)


def png(text):
    return b"\x89PNG\r\n\x1a\n" + text.encode()


def sizes(log):
    """A factory of encoders that give an image's size and note each image; they fail for images that say so."""
    class Sizes:
        def encode(self, images):
            if any(b"broken" in image for image in images):
                raise ValueError("cut short")
            with open(log, "a") as lines:
                lines.writelines(image[8:].decode() + "\n" for image in images)
            return [[float(len(image)), 1.0] for image in images]

    return Sizes


def item(name, image, embedding):
    row = dict(zip(PRODUCT_STORE.names, product(name, embedding=embedding), strict=True)) | {"image_url": image and HOST + image}
    return tuple(row.values())


def test_only_new_and_changed_images_are_encoded(spark, tables, tmp_path):
    known = [1.0] + [0.0] * 767
    products = [
        item("same", "same", known), item("changed", "changed", known), item("no vector", "same", None), item("fallback", "x_prod1", known),
        item("broken", "broken", known), item("no image", "", known), item("never fetched", "gone", None), item("failed since", "failing", known),
        item("shares", "changed2", known),
    ]
    fetches = [
        (HOST + "same", OLD, 200, png("same")), (HOST + "same", NEW, 200, png("same")), (HOST + "changed", OLD, 200, png("before")),
        (HOST + "changed", NEW, 200, png("after")), (HOST + "changed2", NEW, 200, png("after")), (HOST + "x_model1", OLD, 200, png("model")),
        (HOST + "x_prod1", NEW, 200, png("own")), (HOST + "broken", NEW, 200, png("broken")), (HOST + "gone", NEW, 200, b"<html>"),
        (HOST + "failing", OLD, 200, png("stays")), (HOST + "failing", NEW, 500, None),
    ]
    folder = tables(product_store=products + products[:2], store_image_captures=fetches)
    log = tmp_path / "log"

    def refresh(since):
        log.write_text("")
        out = jobs.image_embedding_refresh(spark, folder, since, sizes(str(log)), out_root=str(tmp_path / "table"))
        return {r.product_url: r for r in out.collect()}, sorted(log.read_text().split())

    got, encoded = refresh("2026-05-01T00:00:00Z")
    assert {url: r.action for url, r in got.items()} == {
        "same": "keep", "changed": "encode", "no vector": "encode", "fallback": "encode", "broken": "encode", "no image": "none",
        "never fetched": "none", "failed since": "keep", "shares": "encode"}
    assert encoded == ["after", "own", "same"]
    assert got["changed"].embedding == got["shares"].embedding != known and len(got["changed"].embedding) == 768
    assert got["broken"].embedding == got["no image"].embedding == known and got["never fetched"].embedding is None
    assert (got["fallback"].resolved_url, got["no image"].resolved_url) == (HOST + "x_prod1", None)
    report = json.loads(spark.read.text(str(tmp_path / "table/work/images-*/report")).first()[0])
    assert (report["encoded"], report["kept"], report["failed"]) == (4, 2, 1)

    # The vectors are in the table now, so a refresh since then has nothing to do.
    again, encoded = refresh("2026-06-01T00:00:00Z")
    assert encoded == [] and {r.action for r in again.values()} == {"keep", "none"}
    assert {u: r.embedding for u, r in again.items()} == {u: r.embedding for u, r in got.items()}


def test_actions_equal_those_of_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    db = duckdb.connect()
    for name in ("product_store", "store_image_captures"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    expected = sorted(db.execute(jobs.IMAGE_REFRESH_ACTIONS_SQL).fetchall())
    got = jobs.image_embedding_refresh(spark, folder).select("source", "product_url", "resolved_url", "action").collect()
    assert sorted(map(tuple, got)) == expected
    assert {row[-1] for row in expected} == {"none", "encode", "keep"}
