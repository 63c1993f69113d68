"""Remove word passages that already stood earlier in the corpus.

A count-min sketch of all windows, merged from the partitions, overestimates how often each
occurs.  Only windows it takes for repeated go to the second pass, which groups them
by fingerprint and finds each one's first place.  A window wrongly taken for repeated turns out to
be its own first place there, so nothing is lost and nothing is removed in error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.fingerprints import covered, rolling, word_places, word_values
from ratekit.llm.repeats import WINDOW, blocks_for, count_sketch, deal, documents_in, first_places, in_blocks, marks, meet_documents

WORDS = 20

CLEANED = "doc_id long, text string, n_words long, n_removed long"


def _windows(content: bytes, sketch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, key and check of each window that the sketch takes for repeated."""
    values = word_values(content)
    keys = rolling(values, words)
    at = np.flatnonzero(sketch.repeated(keys))
    checks = rolling(values, words, 1)[at] if len(at) else keys[:0]
    return at, keys[at], (checks >> np.uint64(32)).astype("<u4")


def remove_repeated_passages(documents: DataFrame, text: str = "text", words: int = WORDS) -> DataFrame:
    """Rows (doc_id, text, n_words, n_removed) with every repeated passage taken out of ``text``.

    A word goes if any window of ``words`` words around it also starts earlier: in a document of
    smaller id, or further up in the same one.  Kept words are joined by one space.  One row per
    input row; NULL and empty texts have no words; texts shorter than a window stay whole.
    """
    blocks, size = blocks_for(documents, text)
    sketch = count_sketch(documents, text, lambda t: rolling(word_values(t), words), size // 6)
    shared = documents.sparkSession.sparkContext.broadcast(sketch)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[np.ndarray]:
            for batch in batches:
                for doc, content in documents_in(batch):
                    at, keys, checks = _windows(content, shared.value, words)
                    table = np.empty(len(at), WINDOW)
                    table["key"], table["check"], table["start"], table["doc"] = keys, checks, at, doc
                    yield table

        yield from in_blocks(tables(), blocks)

    def clean(doc: int, content: bytes, first: np.ndarray) -> tuple:
        at, _, checks = _windows(content, shared.value, words)
        repeated = at[~np.isin(marks(at, checks), first)]
        starts, ends = word_places(content)
        gone = covered(repeated, repeated + words, len(starts))
        kept = b" ".join(content[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True))
        return None if doc == -(2**63) else doc, kept, len(starts), int(gone.sum())

    def collect(rows: Iterator[tuple]) -> pa.Table:
        ids, texts, n_words, n_removed = list(zip(*rows, strict=True)) or ((), (), (), ())
        kept = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.table([pa.array(ids, pa.int64()), kept, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    windows = documents.select(F.col("doc_id").cast("long"), text).mapInArrow(candidates, "block int, data binary")
    return meet_documents(deal(documents, blocks, text), first_places(windows, blocks), clean, collect, CLEANED)


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, those removed as repeated passages, and a digest of the rest."""
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
