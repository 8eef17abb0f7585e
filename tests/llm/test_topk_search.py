import math

import pytest
from pyspark.sql import functions as F

from vitrine.llm.tables import read_corpus_table
from vitrine.llm.topk_search import nearest_embeddings, top_k


def brute_force(rows, k=10, every=100):
    """Scores of all pairs in plain integers."""
    ints = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in ints:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(ints[q], v, strict=False)), i) for i, v in ints.items() if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_samples_equal_brute_force(spark, data_root, sample):
    rows = [(r.vec_id, r.embedding) for r in read_corpus_table(spark, f"{data_root}/{sample}", "embeddings").collect()]
    assert sorted(map(tuple, nearest_embeddings(spark, f"{data_root}/{sample}").collect())) == brute_force(rows)


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.5]), (100, [1.0, 0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [-1.0])]
    rows += [(i, [0.25, -0.1]) for i in range(7, 60)] + [(200, [0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, query int, id string")
    out = sorted(map(tuple, top_k(vectors.union(vectors), F.col("vec_id") % 100 == 0).collect()))
    assert out == brute_force(rows)
    assert top_k(vectors.limit(0), F.col("vec_id") % 100 == 0).collect() == []
    assert top_k(vectors.where("vec_id = 0"), F.col("vec_id") % 100 == 0).collect() == []
