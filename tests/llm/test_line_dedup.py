import hashlib
from collections import defaultdict

from vitrine.llm.line_dedup import drop_shared_lines, shared_lines_dropped
from vitrine.llm.tables import read_corpus_table

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    """Lines left per document, by the rule as stated: dictionaries over all rows."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(LOWER)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(BLANKS).translate(LOWER) for line in lines]
        kept = [x for x, k in zip(lines, keys, strict=True) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_sample_equals_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.doc_id, r.text) for r in read_corpus_table(spark, folder, "documents").collect()]
    found = {r[0]: tuple(r)[1:] for r in shared_lines_dropped(spark, folder).collect()}
    assert found == brute_force(rows)
    assert any(dropped for _, dropped, _ in found.values())


def test_odd_rows_and_clashing_columns(spark):
    footer = "All rights reserved by the É company of this page"  # made up for the test
    texts = [f"a{i}\n  {footer.upper().replace('É', 'É')}\t\nend" for i in range(5)]
    texts += [None, "", "\n\n", f"{footer}\n{footer}", footer.replace("É", "é"), "é" * 39, "x" * 200_000]
    docs = spark.createDataFrame(
        [(i, t, "u", "m", 7) for i, t in enumerate(texts)], "doc_id long, text string, unit string, marks string, n_lines int"
    )
    out = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    assert [out[i].text for i in range(5)] == [f"a{i}\nend" for i in range(5)]
    assert out[8].text == f"{footer}\n{footer}"  # the largest id keeps all its occurrences
    assert out[5].text is None and (out[5].n_lines, out[5].n_dropped) == (1, 0)
    assert [out[i].text for i in (6, 7, 9, 10, 11)] == [texts[i] for i in (6, 7, 9, 10, 11)]
    assert {(r.unit, r.marks) for r in out.values()} == {("u", "m")}
    kept = drop_shared_lines(docs, report=False)
    assert kept.columns == docs.columns and {r.n_lines for r in kept.collect()} == {7}
    assert drop_shared_lines(docs.limit(0)).collect() == []
