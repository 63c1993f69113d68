"""Decontamination, license and personal-data scans against brute force on small rows."""

import random

from brute import contamination, digest, identifiers, words

from ratekit.llm.decontamination import contamination_report, find_test_passages
from ratekit.llm.licenses import TEMPLATES, TemplateIndex, license_report
from ratekit.llm.privacy import find_personal_data, personal_data_report, revealing_terms, sanitise
from ratekit.llm.texts import folded_words

SCHEMA = "doc_id long, text string"


def made_up(n, seed=1, vocabulary=6, length=60):
    rng = random.Random(seed)
    names = ["The", "of", "Ünd", "a1", "sea", "x"][:vocabulary]
    return [" ".join(rng.choice(names) + rng.choice(["", ",", "_", "\n"]) for _ in range(rng.randrange(length))) for _ in range(n)]


def test_contamination_matches_brute_force(spark):
    items = [*enumerate(made_up(12, 2, length=20)), (90, None), (91, "!!"), (92, "sea"), (92, "sea of x"), (None, "a1 a1")]
    texts = [*made_up(40), None, "", "--", "sea", made_up(1, 5, length=5000)[0]]
    rows = [*enumerate(texts), (0, texts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(rows, SCHEMA)
    named = [(i, t) for i, t in items if i is not None]
    got = contamination_report(documents, benchmark).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        n, hit, *rest = contamination(texts[r.doc_id], items)
        _, _, n_items, ids, _ = contamination(texts[r.doc_id], named)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, n_items, ids, rest[-1])


def test_benchmark_in_several_blocks_gives_the_same_rows(spark):
    benchmark = spark.createDataFrame(list(enumerate(made_up(30, 3, length=30))), "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(made_up(20))), SCHEMA).selectExpr("*", "1 as contamination", "2 as n_words")
    one = find_test_passages(documents, benchmark)
    many = find_test_passages(documents, benchmark, block_bytes=1500)
    assert one.columns == ["doc_id", "text", "n_words", "contamination"] or set(one.columns) == set(documents.columns)
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_license_phrases_and_notices(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    rows = [
        (0, f"{filler}\nReleased under the MIT License. mit-license {filler}"),
        (1, "Permission is hereby granted free of charge to any person obtaining a copy of this software and the associated documentation files to deal in the software without restriction"),
        (2, f"{filler} Licensed under CC BY-NC 4.0. {filler}"),
        (3, filler),
        (4, None),
        (5, "GENERAL PUBLIC\nLICENSE apache license"),
    ]
    got = {r.doc_id: r for r in license_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 303, 305, "mit")
    assert (got[1].n_base, got[1].base_labels, got[1].labels, got[1].first_word) == (0, "", "mit", None)
    assert got[2].labels == "cc-by-nc" and got[2].base_labels == "" and got[2].score == 1.0
    assert (got[3].labels, got[3].score, got[3].n_words) == ("", 0.0, len(words(filler)))
    assert (got[4].n_words, got[4].n_base, got[4].labels) == (0, 0, "")
    assert got[5].base_labels == "apache,gpl"


def test_notices_with_inserted_words_are_found_at_every_offset():
    index = TemplateIndex(TEMPLATES, {}, 0.9)
    notice = folded_words(b"Licensed under the Creative Commons CC BY-NC 4.0")
    for offset in range(30):
        text = [b"x"] * offset + notice + [b"x"] * 40 + notice
        assert index.matches(text) == [("cc-by-nc", at, at + 10, 1.0) for at in (offset, offset + 50)]


def test_every_notice_gives_its_own_label_alone():
    index = TemplateIndex(TEMPLATES, {}, 0.9)
    filler = [f"w{i}".encode() for i in range(80)]
    for label, notice in TEMPLATES:
        words = folded_words(notice.encode())
        for text in (words, filler + words + filler):
            assert {m[0] for m in index.matches(text)} == {label}, notice
    both = folded_words(" ".join(notice for _, notice in TEMPLATES[:2]).encode())
    assert {m[0] for m in index.matches(both)} == {"mit", "apache"}
    assert [m[0] for m in index.matches(folded_words(b"(c) 2020 A. Body. CC BY-NC-SA 4.0"))] == ["cc-by-nc-sa"]
    assert [m[0] for m in index.matches(folded_words(b"This work is licensed under a Creative Commons Attribution 4.0 International License."))] == ["cc-by"]
    assert index.matches(folded_words(b"sent in cc by mistake, 4 times")) == []


def test_blocks_and_phrases_match_brute_force(spark):
    rng = random.Random(8)
    templates = [("x", "a b c d e f"), ("y", "e f g h a"), ("z", "k")]
    index = TemplateIndex(templates, {b"a": 9, b"e": 5}, 0.7)
    for _ in range(300):
        text = [rng.choice(b"abcdefghijk").to_bytes() for _ in range(rng.randrange(30))]
        want = set()
        for k, (_, notice) in enumerate(templates):
            wanted = set(notice.encode().split())
            size = 2 * len(wanted)
            if any(len(wanted & set(text[at : at + size])) >= 0.7 * len(wanted) for at in range(len(text))):
                want.add(k)
        assert {b[0] for b in index.blocks(text)} == want
    names = ["MIT", "license", "Apache", "general", "public", "License,", "-"]
    texts = [" ".join(rng.choice(names) for _ in range(rng.randrange(40))) for _ in range(60)]
    rows = [*enumerate(texts), (0, texts[0])]  # a repeated row
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS license", "2 AS n_words")
    got = license_report(documents).collect()
    assert len(got) == len(rows)
    for r in got:
        told = words(texts[r.doc_id])
        phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
        found = [(at, label) for label, p in phrases.items() for at in range(len(told)) if [str(w, "utf-8") if isinstance(w, bytes) else w for w in told[at : at + len(p)]] == p]
        at = [a for a, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(told), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))


# Addresses and numbers below are made up for the test.
ODD = [
    "a@b.c%d@e.f x@y @z.q a@b@c.de",
    "1.2.3 1.2.3.4.5.6.7.8 999.1.1.1 00000000012.1.1.1 1.1.1.256",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111",
    "+49 (30) 1234567-8. +1 2 +44 20 7946 0958 () +123456789012345678",
    "Ünï name.sur+tag@mail-1.example.com, 10.0.0.1",
    "",
    None,
    "9" * 5000 + "@" + "a" * 5000,
]


def test_identifiers_match_brute_force(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("ab1.2@3 +-4()5\n") for _ in range(200)) for _ in range(200)]
    got = {r.doc_id: r for r in personal_data_report(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i, t in enumerate(texts):
        want = identifiers(t)
        base = [s for s in got[i].spans.split(",") if s and not s.startswith("term")]
        assert base == want, t
        assert got[i].base_sha256 == digest(",".join(want))
        assert got[i].n_ip == sum(s.startswith("ip") for s in want)


def test_companions_of_an_identifier_are_found_and_masked(spark):
    common = ["river", "stone", "cloud", "paper"]
    rows = [(i, f"{common[i % 4]} number {i} zorblatt wrote from joe@mail.example.com about {common[i % 3]} {i * 7}") for i in range(5)]
    rows += [(100 + i, f"{common[i % 4]} wrote about {common[i % 3]} number {i}") for i in range(200)]
    documents = spark.createDataFrame(rows, SCHEMA)
    terms = {bytes(r.term).decode() for r in revealing_terms(documents).collect()}
    assert "zorblatt" in terms and not terms & {*common, "wrote", "about"}
    clean = {r.doc_id: r.text for r in sanitise(documents).collect()}
    assert "joe@" not in clean[0] and "zorblatt" not in clean[0] and "[EMAIL]" in clean[0]
    assert all(clean[i] == t for i, t in rows if i >= 100)


def test_companions_are_found_in_copies_and_far_from_the_identifier(spark):
    # names and addresses are made up for the test
    texts = [f"note {i} from quibbix at amy@mail.example.com" for i in range(5)] + ["note 0 from quibbix at amy@mail.example.com"] * 60
    texts += [f"report {i * 13}\nyours vextorio, bob@mail.example.com" for i in range(4)]
    texts += [f"dramblet {'said note from yours report ' * 5} {i} eve@mail.example.com" for i in range(4)]
    texts += [f"note from yours report said {i}" for i in range(3000)]
    terms = {bytes(r.term).decode() for r in revealing_terms(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert {"quibbix", "vextorio", "dramblet"} <= terms and not terms & {"note", "from", "yours", "report", "said"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(empty, items).count() == 0
    assert license_report(empty).count() == 0
    assert find_personal_data(empty).count() == 0
