import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.llm.fill_in_middle import LineSkipList, fill_in_middle, fill_in_middle_digests, original_text
from vitrine.llm.tables import read_corpus_table


def expected(doc_id, text):
    """(doc_id, lines, form, prefix, middle, digest of the new text, digest of the old one), from the lines themselves."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    n, digest = len(lines), sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    original = text or ""
    if not original or re.search("<[PSM]>", original):
        new, form, sizes = original, "plain", (None, None)
    else:
        low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        form, sizes = "spm" if h4 % 100 < 50 else "psm", (len(prefix), len(middle))
        new = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, form, *sizes, *(sha256(t.encode()).hexdigest() for t in (new, original)))


@given(st.text(alphabet="a\néß\U0001f600", max_size=400))
def test_every_border_is_found(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    found = LineSkipList(text)
    assert found.n == len(lines)
    assert [found.chars_before(k) for k in range(len(lines) + 1)] == [len("".join(lines[:k])) for k in range(len(lines) + 1)]


def test_many_lines():
    text = "".join("x" * (i % 7) + "\n" for i in range(70_000)) + "end"
    ends = [at + 1 for at, c in enumerate(text) if c == "\n"]
    found = LineSkipList(text)
    assert [found.chars_before(k) for k in (1, 255, 256, 4097, 65_537, 70_000, 70_001)] == [*(ends[k - 1] for k in (1, 255, 256, 4097, 65_537, 70_000)), len(text)]


def test_sample_is_cut_and_restored(spark, data_root):
    texts = read_corpus_table(spark, f"{data_root}/sf0.01", "documents").collect()
    out = sorted(map(tuple, fill_in_middle_digests(spark, f"{data_root}/sf0.01").collect()))
    assert out == sorted(expected(r.doc_id, r.text) for r in texts)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "\n"), (4, "\n\n\n"), (5, "a <P> b\nc"), (6, "<M>"), (7, "<P\n>\r\n é\U0001f600"), (8, "line\n" * 50_000), (9, "<"), (9, "<"), (None, "x\ny")]
    docs = spark.createDataFrame([(*r, "f", 1) for r in rows], "doc_id long, text string, form string, other int")
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "other", "n_units", "form", "prefix_chars", "middle_chars"]
    out = made.withColumn("back", original_text(F.col("text"), F.col("form"))).collect()
    assert sorted((r.doc_id or 0, r.back) for r in out) == sorted((i or 0, text or "") for i, text in rows)
    known = {i: expected(i, text) for i, text in rows}
    assert all((r.n_units, r.form, r.prefix_chars, r.middle_chars) == known[r.doc_id][1:5] for r in out if r.doc_id)
    assert fill_in_middle(docs.limit(0)).collect() == []
    assert {r.form for r in fill_in_middle(docs, fim_percent=0).collect()} == {"plain"}
