import random
from itertools import combinations

from vitrine.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, words=5, percent=80):
    """Components over all pairs of full shingle sets."""
    sets, root = {}, {doc: doc for doc, _ in rows}
    for doc, text in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    for a, b in combinations(sorted(root), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in root}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "two words"), (-5, "Two\nWORDS"), (-6, "one " * 60_000)]
    for group in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 200]))]
        for copy in range(rng.choice([1, 2, 5])):
            words = list(base)
            for _ in range(rng.choice([0, 1, len(words) // 30, len(words) // 8])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((group * 10 + copy, " ".join(words).upper() if copy == 1 else " ".join(words)))
    docs = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "doc_id long, text string, component string, estimate double")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert out == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []


def test_two_groups_joined_by_one_of_many_similar_pairs(spark):
    rows = []
    for start in range(0, 1000, 100):
        shared = [f"c{start}.{i}" for i in range(99)]
        for side in (0, 50):
            own = [f"s{start}.{side}.{i}" for i in range(12)]
            rows += [(start + side + k, " ".join([*shared, *own, f"o{start}.{side}.{k}"])) for k in range(12)]
            # Only this one of each side has a similarity of 80 % with the other side's.
            rows.append((start + side + 49, " ".join(shared + own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, shingle_words=1).collect()}
    assert out == brute_force(rows, words=1)
    assert {component for _, component in out.values()} == set(range(0, 1000, 100))


def test_one_document_links_a_crowd_of_distant_copies(spark):
    rng = random.Random(5)
    rows = []
    for start, extra in ((0, lambda k: 5 if k == 150 else 20), (1000, lambda k: rng.randrange(6, 30))):
        shared = [f"c{start}.{i}" for i in range(100)]
        rows += [(start + k, " ".join([*shared, *(f"o{start}.{k}.{i}" for i in range(extra(k)))])) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, shingle_words=1).collect()}
    assert out == brute_force(rows, words=1)
    assert {out[k][1] for k in range(300)} == {0}  # each has a similarity of 80 % with document 150 only


def test_the_only_link_within_a_crowd_is_found(spark):
    rows = []
    for start in (0, 1000, 2000):
        shared = [f"c{start}.{i}" for i in range(100)]
        # Only documents 50 and 150 of each crowd have a similarity of 80 %.
        rows += [(start + k, " ".join([*shared, *(f"o{start}.{k}.{i}" for i in range(12 if k in (50, 150) else 20))])) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    moved = near_duplicate_groups(docs, shingle_words=1).where("doc_id != component_id").collect()
    assert {(r.doc_id, r.component_id) for r in moved} == {(150, 50), (1150, 1050), (2150, 2050)}
