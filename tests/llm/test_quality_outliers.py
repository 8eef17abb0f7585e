import random
import re
from collections import Counter

from vitrine.llm.quality_outliers import judge_quality, quality_verdicts
from vitrine.llm.tables import read_corpus_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_rules(text):
    """The counts and the base verdict, word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, repeated, len(covered), len(words) < 50 or len(covered) * 100 > 50 * len(words)


def test_sample_counts_and_labelled_junk(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = {r[0]: r for r in quality_verdicts(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in read_corpus_table(spark, folder, "documents").collect()}
    assert found.keys() == texts.keys()
    for doc in list(texts)[:: 7]:
        assert tuple(found[doc])[1:7] == base_rules(texts[doc])
    labels = read_corpus_table(spark, folder, "labels").collect()
    judged = [(r.quality, found[r.doc_id].kept) for r in labels if not found[r.doc_id].base_failed]
    assert sum(kept == bool(quality) for quality, kept in judged) > 0.995 * len(judged)


def test_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice("the ocean was calm that evening, and They slept".split()) + str(rng.randrange(90)) for _ in range(80)),
             "en", "big" if i % 3 else None) for i in range(240)]
    rows += [(1000, None, None, None), (1001, "", "en", "big"), (1002, " ".join(f"%%{i}$$" for i in range(99)), "en", "big"),
             (1003, "a b c d " * 20_000, "en", "big"), (1004, rows[1][1], "xx", "tiny"), (1004, rows[1][1], "xx", "tiny")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, n_words int, part string")
    out = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert all(out[i].kept for i in (*range(240), 1004))
    assert not any(out[i].kept for i in (1000, 1001, 1002, 1003)) and not out[1002].base_failed
    assert judge_quality(docs.limit(0)).collect() == []
    assert judge_quality(docs).count() == len(rows)


def test_texts_of_small_languages_are_measured_too(spark):
    rng = random.Random(4)

    def ordinary():
        return " ".join(rng.choice("the ocean was calm that evening, and They slept".split()) + str(rng.randrange(90)) for _ in range(80))

    junk = " ".join(f"%%{i}$$" for i in range(99))
    small = [(i, ordinary(), f"l{i % 4}", "web") for i in range(80)] + [(900, junk, "l1", "web")]
    large = [(i, ordinary(), "en", "web") for i in range(100, 300)] + [(i, ordinary(), "xx", "web") for i in range(300, 305)] + [(900, junk, "xx", "web")]
    for rows in (small, large):
        out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
        assert len(out) == len(rows) and all(r.distance is not None and not r.base_failed for r in out)
        assert [r.doc_id for r in out if not r.kept] == [900]
