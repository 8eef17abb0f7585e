import math

import numpy as np
import pytest

from vitrine.llm import vector_duplicates
from vitrine.llm.tables import read_corpus_table
from vitrine.llm.vector_duplicates import lowest_labels, near_embeddings, near_vector_groups


def brute_force(rows, min_cosine=0.98):
    """(id, links, smallest id of the group, kept) from all pairs of (id, vector, label)."""
    def usable(v, label):
        return v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)

    ids = [i for i, _, _ in rows]
    links, group = dict.fromkeys(ids, 0), {i: i for i in ids}
    by_kind = {}
    for i, v, label in rows:
        if usable(v, label):
            by_kind.setdefault((label, len(v)), []).append((i, v))
    for held in by_kind.values():
        of = np.array([i for i, _ in held])
        unit = vector_duplicates.unit(np.array([v for _, v in held], float))
        close = unit @ unit.T >= min_cosine
        np.fill_diagonal(close, False)
        links |= dict(zip(of.tolist(), close.sum(1).tolist(), strict=True))
        a, b = np.nonzero(close)
        group |= dict(zip(of.tolist(), lowest_labels(of.copy(), a, b).tolist(), strict=True))
    return sorted((i, links[i], group[i], group[i] == i) for i in ids)


def clusters(seed, sizes, width=32, noise=0.015):
    """Vectors scattered around as many centres as there are sizes, some pairs just below the limit."""
    rng = np.random.default_rng(seed)
    out = []
    for size in sizes:
        centre = rng.standard_normal(width) / math.sqrt(width)
        spread = noise * rng.uniform(0.2, 1.6)
        out += [(centre + spread * rng.standard_normal(width)).tolist() for _ in range(size)]
    return out


def test_components_of_a_chain():
    labels = np.array([9, 8, 7, 6, 5, 5, 1])
    assert lowest_labels(labels, np.array([0, 1, 2, 3]), np.array([1, 2, 3, 4])).tolist() == [5, 5, 5, 5, 5, 5, 1]


@pytest.mark.parametrize("block_rows", [1024, 50])
def test_scattered_copies_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block_rows)
    vectors = clusters(1, [400, 90, 20, *[2] * 60, *[1] * 500])
    rows = [(i * 7 % 100003, v, i % 2 if i > 600 else 0) for i, v in enumerate(vectors)]
    out = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    stored = [(i, np.array(v, np.float32).tolist(), label) for i, v, label in rows]
    assert sorted(map(tuple, out.collect())) == brute_force(stored)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (10, [1.0, 0.0], 1), (4, [2.0, 0.0], 1), (5, [1.0, 0.0], 1), (6, [1.0, 0.0], 2), (7, [1.0, 0.0], None), (8, [1.0, 0.0, 0.0], 1),
        (11, None, 1), (12, [nan, 1.0], 1), (13, [inf, 1.0], 1), (14, [None, 1.0], 1), (15, [0.0, -0.0], 1), (16, [], 1),
        (17, [1e200, 0.0], 1), (18, [1e-200, -0.0], 1), (19, [-1.0, 0.0], 1), (20, [1.0, 0.2031], 1), (21, [1.0, 0.2030], 1), (22, None, None),
    ]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, component_id int, id string")
    assert sorted(map(tuple, near_vector_groups(vectors.union(vectors)).collect())) == brute_force(rows)
    no_id = spark.createDataFrame([(None, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert near_vector_groups(no_id).collect() == [] == near_vector_groups(vectors.limit(0)).collect()


def test_sample_equals_brute_force(spark, data_root):
    table = read_corpus_table(spark, f"{data_root}/sf0.1", "embeddings")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert sorted(map(tuple, near_embeddings(spark, f"{data_root}/sf0.1").collect())) == brute_force(rows)
