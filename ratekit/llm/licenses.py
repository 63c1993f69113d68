"""License scans: name the licenses that a document states or quotes.

Two looks at each text.  Short phrases ("mit license") are found where their words stand
consecutively.  Longer notices are found by an exact set-similarity join between the
notice templates and blocks of the text: a block matches when it holds at least
``threshold`` of a template's different words.  Template words are ordered by their
frequency in the whole corpus, rarest first, so only texts holding one of a template's
few rarest words are looked at (prefix filter).  A text is passed over as soon as the words after a
position can't make up for those missing before it (positional filter), or if it is too short
(length filter).  In the others a block slides over the template's words one by one, with running
counts.  None of this loses a match.

Some notices differ by a word: "CC BY-NC-SA" holds all of "CC BY-NC".  Where blocks of two such
notices overlap, the one that explains more words counts, then the one that stands there more fully.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import count_terms, folded_words, per_text

#: Phrases that name a license, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Standard notices of common licenses, with their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]

#: What a Creative Commons license may add to attribution: short name and name in full.
CC_TERMS = {"": "", "-nc": "-NonCommercial", "-sa": "-ShareAlike", "-nd": "-NoDerivatives", "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}

TEMPLATES = NOTICES + [
    (f"cc-by{short}", notice)
    for short, full in CC_TERMS.items()
    for notice in (
        f"This work is licensed under a Creative Commons Attribution{full} License",
        *(f"{start}CC BY{short} {version}" for version in ("4.0", "3.0") for start in ("", "Licensed under ")),
    )
]

THRESHOLD = 0.9
STRETCH = 64  # words

MARKS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("blocks", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())]))),
    ]
)


def phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Word positions where the phrase's words stand consecutively."""
    starts, at, n = [], -1, len(phrase)
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + n] == phrase:
                starts.append(at)
    except ValueError:
        return starts


class TemplateIndex:
    """Prefix index over the templates' words, rarest first."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[bytes, int], threshold: float):
        self.templates = []
        self.rare: dict[bytes, list[int]] = defaultdict(list)
        for k, (label, notice) in enumerate(templates):
            words = sorted(set(folded_words(notice.encode())), key=lambda w: (frequency.get(w, 0), w))
            need = math.ceil(threshold * len(words) - 1e-9)
            self.templates.append((label, words, need, 2 * len(folded_words(notice.encode()))))
            for word in words[: len(words) - need + 1]:
                self.rare[word].append(k)
        sets = [frozenset(t[1]) for t in self.templates]
        #: Templates that share most of the shorter one's words.
        self.alike = [{j for j, b in enumerate(sets) if 2 * len(a & b) > min(len(a), len(b))} for a in sets]

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Blocks that reach the threshold, in text order: (label, start, end, containment).

        Of overlapping blocks of notices that are alike, the one with most words is given.
        """
        kept: list[tuple[int, int, int, int]] = []
        near = defaultdict(list)  # kept blocks by the stretches of text that they touch
        for k, start, end, n in sorted(self.blocks(words), key=lambda b: (-b[3], len(self.templates[b[0]][1]), b[1], b[0])):
            touched = range(start // STRETCH, end // STRETCH + 1)
            if not any(j in self.alike[k] and start < stop and begin < end for t in touched for j, begin, stop in near[t]):
                kept.append((k, start, end, n))
                for t in touched:
                    near[t].append((k, start, end))
        return [(self.templates[k][0], start, end, n / len(self.templates[k][1])) for k, start, end, n in sorted(kept, key=lambda b: b[1:3])]

    def _reaches(self, k: int, present: set[bytes]) -> bool:
        """Whether a text with the words ``present`` may hold enough of a template's words."""
        _, ordered, need, _ = self.templates[k]
        spare = len(ordered) - need
        for word in ordered:
            if word not in present:
                spare -= 1
                if spare < 0:
                    return False
        return True

    def blocks(self, words: list[bytes]) -> list[tuple[int, int, int, int]]:
        """All templates' blocks that reach the threshold: (template, start, end, different words).

        A block is up to twice as long as its template's notice, and begins and ends with a word of it.
        Of blocks of one template that overlap, the first with most of the words is given.
        """
        present = set(words)
        found = []
        for k in sorted({k for word in self.rare.keys() & present for k in self.rare[word]}):
            _, ordered, need, length = self.templates[k]
            if len(words) < need or not self._reaches(k, present):
                continue
            wanted = present.intersection(ordered)
            best: list[tuple[int, int, int]] = []
            inside: deque[int] = deque()
            count: Counter = Counter()
            for at, word in enumerate(words):
                if word not in wanted:
                    continue
                inside.append(at)
                count[word] += 1
                while inside[0] <= at - length or count[words[inside[0]]] > 1:
                    first = words[inside.popleft()]
                    count[first] -= 1
                    if not count[first]:
                        del count[first]
                if len(count) >= need:
                    if not best or inside[0] >= best[-1][1]:
                        best.append((inside[0], at + 1, len(count)))
                    elif len(count) > best[-1][2]:
                        best[-1] = (inside[0], at + 1, len(count))
            found += [(k, *block) for block in best]
        return found


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    result: str = "license",
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``documents`` with a struct column ``result`` of the licenses found in each text.

    Fields: n_words; n_base, first_word and last_word (count and smallest and largest
    start of the phrases); base_labels and labels (phrases alone, and with templates);
    score (1 where a phrase stands, else the best containment, else 0); blocks (matched text
    blocks).  Every row is kept.  NULL and empty texts have no words and no labels.  A
    column already called ``result`` is replaced.
    """
    wanted = frozenset(w for _, notice in templates for w in folded_words(notice.encode()))
    counted = count_terms(documents, text, lambda t: wanted.intersection(folded_words(t)))
    frequency = {bytes(r.term): r.n for r in counted.collect()}  # at most the templates' own words
    index = TemplateIndex(templates, frequency, threshold)
    phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]

    def setup():
        def scan(content: bytes) -> dict:
            words = folded_words(content)
            starts, base = [], set()
            for phrase, label in phrases:
                if found := phrase_starts(words, phrase):
                    starts += found
                    base.add(label)
            blocks = index.matches(words)
            return {
                "n_words": len(words),
                "n_base": len(starts),
                "first_word": min(starts, default=None),
                "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | {b[0] for b in blocks})),
                "score": 1.0 if base else max((b[3] for b in blocks), default=0.0),
                "blocks": [dict(zip(("label", "start", "end", "containment"), b, strict=True)) for b in blocks],
            }

        return scan

    return documents.withColumn(result, per_text(setup, MARKS)(F.col(text)))


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: word count, license phrases, labels, score and matched blocks."""
    return scan_licenses(documents.select("doc_id", "text")).select("doc_id", "license.*")
