"""Stages of the corpus pipeline on small documents made up for the tests."""

import random

from corpus_pipeline import STAGES, near_dedup, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))


def test_a_row_taken_in_twice_stays_once(spark):
    texts = {i: " ".join(f"word{i * 100 + k}" for k in range(40)) for i in (1, 2)}
    rows = [(1, texts[1]), (1, texts[1]), (2, texts[2]), (3, texts[1]), (4, None), (4, None)]
    docs = spark.createDataFrame([(*r, "web", "x") for r in rows], "doc_id long, text string, source string, same string")
    out = near_dedup(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(tuple(r)[:2] for r in out.collect()) == [(1, texts[1]), (2, texts[2]), (4, None)]
    assert {r.same for r in out.collect()} == {"x"}


def test_each_row_is_judged_by_itself(spark):
    good = [(i, prose(i), "en", "web", "x") for i in range(60)]
    odd = [(None, "too short", "en", "web", "x"), (None, prose(100), "en", "web", "x"), (7, "too short", None, None, None), (8, None, "en", "web", "x")]
    docs = spark.createDataFrame(good + odd, SCHEMA)
    out = quality_rules(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, [*good, odd[1]]))


def test_documents_pass_through_all_stages(spark):
    notice = "This notice stands at the foot of every page of the site."
    kept = [(i, f"{prose(i)}\n{notice}", "en", "web", "x") for i in (*range(60), 150)]
    rejected = [(100, "too short", "en", "web", "x"), (101, kept[3][1], "en", "web", "x"), (102, None, "en", "web", "x")]
    passage = prose(1000, 70) + "."
    pasted = [(i, f"{prose(i)}. {passage} {prose(i + 1)}", "en", "web", "x") for i in (200, 300)]
    docs = spark.createDataFrame(kept + rejected + pasted, SCHEMA)
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) == {*range(60), 150, 200, 300}
    assert [i for i in texts if notice in texts[i]] == [150]
    assert passage in texts[200] and passage not in texts[300]
    packed = STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)
