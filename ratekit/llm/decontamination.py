"""Benchmark decontamination: find passages of test items in training documents.

Wu-Manber search over words.  A window is ``window`` consecutive words of an item (an
item of fewer words is one window).  Tables per window length hold, for each
block of words, how far the search may jump ahead (shift table) and, for blocks
that end a window, the windows to compare directly (suffix buckets).  A document
is read in jumps of about a window's length wherever its words occur in no item.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import bounded_blocks, folded_words, per_text

WINDOW = 13
BLOCK = 3

FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.int64())),
        ("items", pa.list_(pa.string())),
    ]
)


def search_tables(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> list[tuple]:
    """(length, block, shift table, suffix buckets) for each window length that occurs."""
    windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = folded_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            windows[length][tuple(words[i : i + length])].add(item)
    tables = []
    for length, found in sorted(windows.items()):
        block = min(BLOCK, length)
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)
        for pattern, ids in found.items():
            for end in range(block, length + 1):
                part = pattern[end - block : end]
                shifts[part] = min(length - end, shifts.get(part, length))
            buckets[pattern[length - block :]][pattern] = ids
        tables.append((length, block, shifts, dict(buckets)))
    return tables


def occurrences(words: list[bytes], table: tuple) -> tuple[list[tuple[int, int]], set]:
    """Word spans where a window of the table stands, and the items it belongs to."""
    length, block, shifts, buckets = table
    jump = length - block + 1
    spans, items, end, n = [], set(), length, len(words)
    while end <= n:
        part = tuple(words[end - block : end])
        shift = shifts.get(part, jump)
        if shift:
            end += shift
            continue
        ids = buckets[part].get(tuple(words[end - length : end]))
        if ids is not None:
            spans.append((end - length, end))
            items |= ids
        end += 1
    return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_test_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    result: str = "contamination",
    window: int = WINDOW,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """``documents`` with a struct column ``result`` of what was found in each text.

    ``benchmark`` has item_id and text.  Fields: n_words, n_hit (words inside any
    occurrence), spans (start and end of each merged hit, flat, in words) and
    items (ids as strings, sorted).  Every row is kept, repeated rows too.  NULL
    and empty texts have no words; items without words match nothing; an item
    without an id counts its hits but names no item.  A column already called
    ``result`` is replaced.

    The items are read in blocks of ``block_bytes``, each broadcast by itself, so a
    large benchmark costs more steps over the documents and no more memory.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    found: Column = F.lit(None).cast("struct<n_words:bigint,n_hit:bigint,spans:array<bigint>,items:array<string>>")
    out = documents.withColumn(result, found)
    for rows in bounded_blocks(items, block_bytes):
        tables = spark.sparkContext.broadcast(search_tables([(r.item, bytes(r.text)) for r in rows], window))

        def setup(tables=tables):
            def search(content: bytes, before: dict | None) -> dict:
                words = folded_words(content)
                flat = before["spans"] if before else []
                spans, ids = list(zip(flat[::2], flat[1::2], strict=True)), set(before["items"] if before else ())
                for table in tables.value:
                    more, named = occurrences(words, table)
                    spans += more
                    ids |= named
                spans = merged(spans)
                return {
                    "n_words": len(words),
                    "n_hit": sum(end - start for start, end in spans),
                    "spans": [x for span in spans for x in span],
                    "items": sorted(ids - {None}),
                }

            return search

        out = out.withColumn(result, per_text(setup, FOUND)(F.col(text), F.col(result)))
    return out


def is_contaminated(result: str = "contamination") -> Column:
    """At least a twentieth of the document's words stand in test passages."""
    hit, words = F.col(f"{result}.n_hit"), F.col(f"{result}.n_words")
    return (hit > 0) & (20 * hit >= words)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside test passages, the items found and the verdict."""
    found = find_test_passages(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.col("contamination.spans").alias("hit_spans"),
    )
