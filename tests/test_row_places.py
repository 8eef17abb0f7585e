"""One row per group, chosen without shuffling large columns."""

import random
import re

import pytest
from pyspark.sql import functions as F

from vitrine.jobs import api
from vitrine.jobs.html import html_capture_ingest_frame
from vitrine.operators.row_places import one_row_each
from vitrine.sources.tables import read_table


def test_one_row_each(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3, *range(10, 40)]), rng.choice(["a", None]), i // 2) for i in range(120)]
    table = spark.createDataFrame(rows, "k int, l string, v int")
    table.repartition(5).write.parquet(str(tmp_path / "t"))
    best, sizes = {}, {}
    for k, name, v in rows:
        best[k, name] = max(v, best.get((k, name), 0))
        sizes.setdefault((k, name), set()).add(v)
    expected = sorted(((k, name, v, len(sizes[k, name])) for (k, name), v in best.items()), key=str)
    for source in (spark.read.parquet(str(tmp_path / "t")), table):
        out = one_row_each(source.where("v >= 0"), ("k", "l"), F.col("v"), values=F.count_distinct("v"))
        assert sorted(map(tuple, out.collect()), key=str) == expected


def ingested_pages(spark, folder):
    return html_capture_ingest_frame(read_table(spark, folder, "html_captures"))


@pytest.mark.parametrize("job", [
    api.explode_api_products, api.normalize_api_products, api.filter_valid_products, api.filter_api_captures,
    api.match_captures_to_requests, api.api_price, api.absolute_product_url, ingested_pages,
])
def test_no_shuffle_carries_bodies_or_pages(spark, data_root, job, capsys):
    job(spark, f"{data_root}/sf0.01").explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    moved = [node for node in nodes if re.match(r"\n?\(\d+\) \w*Exchange", node)]
    assert moved or job is api.filter_valid_products  # that one is read back from where it was written
    assert not any(re.search(r"\b(body|html|item|doc)#", node) for node in moved)
