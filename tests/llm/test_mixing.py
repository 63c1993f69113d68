"""Mixing of sources, on small rows made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from ratekit.llm import mixing
from ratekit.llm.mixing import mix_sources, settle, take_mix

SCHEMA = "size string, doc_id long, text string, source string"


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Deals out all words by weight, again and again, until no source gets too much."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: most * sizes[s] for s in over}
        free, left = free - over, left - sum(most * sizes[s] for s in over)
    return out


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    names = ["b", "a", "é", "", "z", None, "Z"]
    out = [("", i, " word\n" * min(int(random.paretovariate(0.9)), 3000), random.choice(names[: 1 + i % 7])) for i in range(3000)]
    return out + [("", 7, "one two", "a")] * 5 + [("", None, " one word  two ", "b"), ("", 9, None, None), ("", 10, " ", "empty"), ("", 11, "x " * 50_000, "long")]


@pytest.mark.parametrize("chunk", [5000, 20])
def test_words_come_near_targets(spark, rows, chunk, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", chunk)
    got = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    words = lambda t: len((t or "").encode().split())
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, words(t)) for _, i, t, _ in rows)
    sizes, largest = defaultdict(int), defaultdict(int)
    for _, _, t, s in rows:
        sizes[s] += words(t)
        largest[s] = max(largest[s], words(t))
    want = targets(sizes)
    by_size = {n: s for s, n in sizes.items()}
    assert len(by_size) == len(sizes)
    taken = defaultdict(int)
    for r in got:
        source = by_size[r.source_size]
        assert r.target == pytest.approx(want[source])
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[source] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s]
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(2)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_each_share_is_a_chance():
    random.seed(6)
    sizes, shares = [1, 3, 3, 8, 20], [0.3, 0.5, 0.2, 0.7, 0.4]
    taken, turns = [0.0] * 5, 20_000
    for _ in range(turns):
        extra, held, p = settle(sizes, shares, [random.random() for _ in sizes])
        assert extra.count(None) == 1 and extra[held] is None and 0 <= p <= 1
        extra[held] = p
        assert sum(s * x for s, x in zip(sizes, extra)) == pytest.approx(sum(s * x for s, x in zip(sizes, shares)))
        taken = [t + x for t, x in zip(taken, extra)]
    assert [t / turns for t in taken] == pytest.approx(shares, abs=0.02)


def test_mixed_documents(spark):
    documents = spark.createDataFrame([("", i, "word " * i, "ab"[i % 2]) for i in range(40)], SCHEMA)
    mix = mix_sources(documents)
    taken = take_mix(documents, mix)
    assert taken.columns == documents.columns
    assert Counter(r.doc_id for r in taken.collect()) == Counter({r.doc_id: r.copies for r in mix.collect() if r.copies})


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
