"""Near-duplicate groups against brute force on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
from brute import words

from ratekit.llm import near_duplicates
from ratekit.llm.components import components
from ratekit.llm.near_duplicates import bag, drop_near_duplicates, group_near_duplicates, signatures

SCHEMA = "doc_id long, text string"


def shingles(text):
    w = words(text)
    n = min(5, len(w)) or 1
    return Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1))


def jaccard(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def corpus(seed=1):
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(200)}" for _ in range(rng.randrange(30, 200))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
            rows.append(" ".join(copy))
    rows += [rows[0], rows[0].upper(), "a b", "a, b.", "a b c", "", None, "--", "z " * 3000, "z " * 2999]
    rng.shuffle(rows)
    return list(enumerate(rows))


def classes(rows):
    bags = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for i, a in bags:
        for j, b in bags:
            if j < i and a and b and jaccard(a, b) >= 0.8 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_groups_match_brute_force(spark):
    rows = corpus()
    documents = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in group_near_duplicates(documents).collect()}
    want = classes(rows)
    assert {i: r.class_id for i, r in got.items()} == want
    assert {i for i, r in got.items() if r.kept} == set(want.values())
    kept = drop_near_duplicates(documents.selectExpr("1 as node", "*", "2 as class_id"))
    assert kept.columns == ["node", "doc_id", "text", "class_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_forms_around_the_threshold_match_brute_force(spark):
    rng = random.Random(5)
    form = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        filled = list(form)
        for at in rng.sample(range(0, 150, 5), rng.choice((3, 4, 5))):
            filled[at] = f"x{rng.randrange(4)}"
        rows.append((i, " ".join(filled)))
    want = classes(rows)
    got = {r.doc_id: r.class_id for r in group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want and 10 < len(set(want.values())) < 390


def test_agreement_of_signatures_is_the_weighted_similarity():
    rng = random.Random(3)
    a = [f"w{rng.randrange(12)}" for _ in range(3000)]
    b = a[:2000] + [f"w{rng.randrange(12)}" for _ in range(1500)]
    bags = [(np.array(list(c), np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.array(list(c.values()))) for c in (Counter(int(x[1:]) + 1 for x in t) for t in (a[:900], b[:2600]))]
    x, y = signatures(bags, 4000)
    count = [dict(zip(k.tolist(), n.tolist())) for k, n in bags]
    assert abs((x == y).mean() - jaccard(Counter(count[0]), Counter(count[1]))) < 0.03
    assert bag(b"")[0].size == 0


def test_repeated_rows_and_no_rows(spark):
    rows = [(5, "one two three"), (5, "one two three"), (5, "four five"), (None, "four five"), (None, None), (6, "")]
    got = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, got)) == sorted(map(str, drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert sorted((r.text or "") for r in got) == ["", "", "four five", "one two three"]
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_without_ids_are_found(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (None, f"{text} more"), (None, f"{text} other"), (None, "something else"), (None, None)]
    assert drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).count() == 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    for small in (0, 1000):  # by star contractions, and in one task
        got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), small).collect()}
        assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_whole_texts_are_shuffled_only_where_the_dropped_rows_are_many(spark, monkeypatch):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    kept = drop_near_duplicates(documents)
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(kept) == 0
    monkeypatch.setattr(near_duplicates, "LOOKUP_BYTES", 0)
    joined = drop_near_duplicates(documents)
    assert sorted(r.doc_id for r in joined.collect()) == sorted(r.doc_id for r in kept.collect())
