"""Spelling variants against brute force; all words are made up for the tests."""

import random

import pytest

from ratekit.llm.spelling import near_pairs, spelling_variants

SCHEMA = "word string, text string"


def near(words):
    """Pairs of different words that are one edit apart."""
    letters, out = sorted(set("".join(words))), set()
    for w in words:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        out |= {(w, u) for u in edits if u in words and u != w}
    return out


@pytest.mark.parametrize("shard", [20_000, 10])  # 10: halves that many words share are split up
def test_pairs_match_brute_force(spark, shard):
    random.seed(8)
    words = {"common" + "".join(random.choice("abc") for _ in range(random.randint(0, 6))) for _ in range(300)}
    words |= {"".join(random.choice("aβ") for _ in range(random.randint(1, 9))) for _ in range(200)} | {"x" * 3000, "x" * 3001}
    table = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    got = near_pairs(table, shard).collect()
    counts = dict(map(tuple, table.collect()))
    assert {(r.word, r.near) for r in got} == near(words) and len(got) == len(near(words))
    assert all(r.near_n == counts[r.near] for r in got)


def test_forms_and_roots(spark):
    often = {"sentence": 1000, "sentense": 100, "sntense": 10, "sentencé": 100, "sentenze": 101, "SENTENCES": 2, "another": 3, "anothers": 29, "onceonly": 1, "shorty": 50}
    rows = [("", f" {w}-" * n) for w, n in often.items()] + [("", None), ("", ""), ("", "1234567 ......."), ("", "another")] + [("", "an0therone, twofold;twofold")] * 2
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "sentence": (None, "sentence", 1000, 4, None),
        "sentense": ("sentence", "sentence", 100, 3, 1000),
        "sntense": ("sentense", "sentence", 10, 1, 100),
        "sentencé": ("sentence", "sentence", 100, 1, 1000),
        "sentenze": (None, "sentenze", 101, 2, None),
        "sentences": ("sentence", "sentence", 2, 1, 1000),
        "another": (None, "another", 4, 1, None),
        "anothers": (None, "anothers", 29, 1, None),
        "therone": (None, "therone", 2, 0, None),
        "twofold": (None, "twofold", 4, 0, None),
    }


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
