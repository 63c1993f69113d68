"""Removal of repeated passages against brute force on small rows made up for the tests."""

import hashlib
import random
import re

from brute import digest, kept_after_repeats

from ratekit.llm import suffixes
from ratekit.llm.substrings import passage_report
from ratekit.llm.suffixes import string_report

SCHEMA = "doc_id long, text string"


def passages(n, seed=3):
    """Documents put together from a few shared passages and own words."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(rng.randrange(5, 70))) for _ in range(6)]
    texts = []
    for i in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.6 else " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(30))) for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    return [*texts, texts[3], None, "", "  ", "é " * 50, "aaaa " * 60, "x" * 400, "ab" * 300]


def test_repeated_word_passages_match_brute_force(spark):
    rows = list(enumerate(passages(60)))
    random.Random(5).shuffle(rows)
    got = {r.doc_id: r for r in passage_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    for i, n, gone, kept in kept_after_repeats(rows, split, tuple, 20):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (n, len(gone), digest(" ".join(kept)))
    assert len(got) == len(rows)


def test_rows_sharing_an_id_are_versions_of_one_document(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, "x"), (None, None), (2, text)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in passage_report(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 30)]


def test_no_rows(spark):
    for report in (passage_report, string_report):
        assert report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(8)
    line = "".join(rng.choice("abcdé ") for _ in range(3000))
    cuts = [line[a : a + rng.randrange(60, 900)] for a in (rng.randrange(2900) for _ in range(50))]
    mixed = [c[: len(c) // 2] + rng.choice("xyz") + c[len(c) // 2 :] for c in cuts[:25]]
    rows = list(enumerate([*passages(40), *cuts, *mixed, line, "é" * 500, "x" * 99, "x" * 100]))
    rng.shuffle(rows)
    got = {r.doc_id: r for r in string_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    for i, n, gone, kept in kept_after_repeats(rows, lambda t: (t or "").encode(), bytes, 100):
        spans = sum(k - 1 not in gone for k in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (n, len(gone), spans)
        assert got[i].kept_sha256 == hashlib.sha256(bytes(kept)).hexdigest()
    assert len(got) == len(rows)


def test_long_text_in_pieces(spark, monkeypatch):
    """Pieces of a long text do not change what is removed."""
    monkeypatch.setattr(suffixes, "PIECE", 150)
    text = "".join(random.Random(2).choice("abc") for _ in range(1000))
    whole = [s.gram for s in suffixes.samples(text.encode())]
    assert len(whole) == 7
    starts = [s.offset + k for s in suffixes.samples(text.encode()) for a, b in zip(s.first, s.last) for k in range(a, b + 1)]
    assert starts == list(range(901))
