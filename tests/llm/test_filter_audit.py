import re
from itertools import permutations

from vitrine.llm.filter_audit import filter_interactions, filter_order_audit, removal_intervals
from vitrine.llm.tables import read_corpus_table


def failed(text, earlier):
    """The filters that a text fails, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
        "E": earlier,
    }


def simulated(docs, labels):
    """All orders applied to all documents one by one."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    judged = [(i, source or "", failed(text or "", first[text or ""] < i)) for i, text, source in docs]
    rows, shapley = [], {}
    for part in {source for _, source, _ in judged}:
        own = [(i, fails) for i, source, fails in judged if source == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if fails[name]]
                left = [(i, fails) for i, fails in left if not fails[name]]
                rows.append((
                    part, "".join(order), step, len(left), len(gone), sum(fails[name] for _, fails in own) - len(gone),
                    sum(fails[name] and sum(fails.values()) == 1 for _, fails in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def test_intervals_cover_each_order_once():
    steps = {}
    for mask, step, first, end in removal_intervals(5):
        for rank in range(first, end):
            assert steps.setdefault((mask, rank), step) == step
    orders = list(permutations(range(5)))
    assert steps == {(mask, rank): next(at for at, i in enumerate(order, 1) if mask >> i & 1) for mask in range(1, 32) for rank, order in enumerate(orders)}


def test_sample_equals_simulation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [(r.doc_id, r.text, r.source) for r in read_corpus_table(spark, folder, "documents").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_corpus_table(spark, folder, "labels").collect()}
    assert sorted(map(tuple, filter_order_audit(spark, folder).collect())) == simulated(docs, labels)


def test_odd_documents(spark):
    words = " ".join(f"w{i}" for i in range(200))
    docs = [
        (1, None, "a"), (2, "", "b"), (3, words, None), (4, words, ""), (5, words + " é x", "a"), (6, words + " #", "a"), (7, "A" * 3 + "é" * 147, "a"),
        (8, "A" * 4 + "é" * 146, "a"), (9, "word\x0bword\x1fword " * 9000, "b"), (10, words, "b"),
    ]
    labels = {3: (1, 0), 4: (1, 1), 5: (None, 1), 8: (0, None), 99: (1, 1)}
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, docs int, mask string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_interactions(frame, marks.union(marks)).collect())) == simulated(docs, labels)
    assert filter_interactions(frame.limit(0), marks).collect() == []


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "x", "a"), (1, "x", "a"), (1, "x", "a")], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_interactions(docs, marks).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.removed, row.kept) == (2, 1)
