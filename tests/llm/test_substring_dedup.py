import random

from vitrine.llm.substring_dedup import drop_repeated_passages, units

WORDS = "amber birch cedar delta ember frost grove heron inlet jetty kiosk lemon maple north ocean pearl quail river stone".split()


def sentence(seed, words=9):
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 1)) % len(WORDS)] + str(seed) for i in range(words)) + ". "


PASSAGE = "".join(sentence(s) for s in range(100, 107))


def test_later_copy_of_a_passage_goes_and_offsets_are_kept(spark):
    rows = [
        (1, sentence(1) + PASSAGE + sentence(2)),
        (2, sentence(3) + "in the middle of a line " + PASSAGE.upper() + sentence(4)),
        (3, sentence(5) + "Thank you very much. " + sentence(6)),
        (4, sentence(7) + "Thank you very much. " + sentence(8)),
        (5, None), (6, ""), (7, PASSAGE + "\n" + PASSAGE), (8, "x" * 100_000),
    ]
    docs = spark.createDataFrame([(*r, "keep", 1) for r in rows], "doc_id long, text string, removed string, id int")
    out = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    source = dict(rows)
    for doc in (1, 3, 4, 5, 6, 8):
        assert out[doc].text == source[doc] and out[doc].removed == []
    (span,) = out[2].removed
    gone = source[2][span.start : span.start + span.length]
    assert PASSAGE.upper().endswith(gone) and len(gone) > 0.8 * len(PASSAGE)
    assert out[2].text == source[2].replace(gone, "")
    assert out[7].text.strip() == ""
    same = drop_repeated_passages(docs, report=False)
    assert same.columns == docs.columns and {r.removed for r in same.collect()} == {"keep"}
    assert drop_repeated_passages(docs.limit(0)).collect() == []


def test_units_cover_the_text():
    for text in ("", "a", "a. b\n\n c!", "\n\n", "no end", "one. two? \n three..."):
        spans = list(units(text))
        assert "".join(text[a:b] for a, b in spans) == text


def test_passages_are_found_whatever_surrounds_them(spark):
    rng = random.Random(3)

    def some(n):
        return [rng.choice(WORDS) + str(rng.randrange(10_000)) for _ in range(n)]

    source, copies = [], []
    for _ in range(40):
        passage = some(60)
        changed = [*passage[:30], "other", *passage[31:]]
        lines = "\n".join(" ".join(passage[i : i + 3]) for i in range(0, 60, 3))
        source += [" ".join(some(13) + passage + some(9)), " ".join(passage), "\n".join([*some(2), lines, *some(2)])]
        copies += [" ".join(some(8) + passage + some(21)), " ".join(changed), "\n".join([*some(1), lines, *some(3)])]
    rows = list(enumerate(source + copies))
    # Each kind of passage is held by one earlier document only.
    for kind, least in ((0, 30), (1, 30), (2, 60)):
        docs = spark.createDataFrame([r for r in rows if r[0] % 3 == kind], "doc_id long, text string")
        out = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
        for doc, text in rows[kind::3]:
            gone = len(text.split()) - len(out[doc].split())
            assert gone == 0 if doc < len(source) else gone >= least, (kind, doc, gone)
