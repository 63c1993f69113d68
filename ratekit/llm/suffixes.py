"""Remove byte strings that already stood earlier in the corpus.

Difference-cover suffix sorting, distributed and to a depth of ``LENGTH`` bytes.  A
difference cover is a sample of positions with this property: for any two equal strings of that length,
some sampled position lies at the same distance from both starts.  Then suffixes of the sample
settle the order of all others.  Here the sample is chosen by content (of each
``LENGTH``-byte string the position whose next ``GRAM`` bytes have the smallest
fingerprint), which holds about one position in 27; positions modulo 3 would hold two in three.

1. Sorted triples: each sampled position is named by its gram with the bytes before
   and behind it, as far as the strings that it was sampled for reach.
   Names are sorted; equal neighbours are repeats, and the first stands earliest.
2. Recursion on names: where one gram has several names, their contents may still
   agree in part.  One copy of each such name is taken apart into its strings.
3. Merge: the strings of the remaining positions are sorted among each other in the same way.
4. Neighbours with equal prefixes of ``LENGTH`` bytes are repeats of the first of them.

Sorting is by fingerprint, since only equality counts for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.fingerprints import byte_values, covered, leftmost_minima, prefix_sums, rolled, runs
from ratekit.llm.repeats import WINDOW, blocks_for, by_document, count_sketch, deal, documents_in, earliest, first_places, in_blocks, marks, meet_documents, unpack
from ratekit.llm.texts import saved

U64 = np.uint64
LENGTH = 100
GRAM = 48
PIECE = 1 << 21

NAMED = np.dtype([("key", "<u8"), ("check", "<u8"), ("start", "<u4"), ("doc", "<i8")])
#: The two low bits of a mark say what stands first at a place.
NEW, SHARED, STRING = 0, 1, 2

CLEANED = "doc_id long, text binary, n_bytes long, n_removed long, n_spans long"


class Sample:
    """The sampled positions of a piece of text, with the strings that each was sampled for."""

    def __init__(self, data: np.ndarray, offset: int):
        self.offset = offset
        self.total = prefix_sums(byte_values(data))
        grams = rolled(self.total, GRAM)
        at = leftmost_minima(grams, LENGTH - GRAM + 1)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        self.first, self.last = new, np.append(new[1:], len(at)) - 1
        self.gram = grams[at[new]]
        self.before = at[new] - new

    def names(self) -> np.ndarray:
        """One value for each triple of bytes before, gram and bytes behind."""
        return runs(self.total, self.first, self.last + LENGTH) ^ (self.before.astype(U64) * U64(0x9E3779B97F4A7C15))

    def strings(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, key and check of every string that the given sampled positions stand for."""
        sizes = self.last[of] - self.first[of] + 1
        starts = np.repeat(self.first[of] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum()) if len(of) else of
        keys = runs(self.total, starts, starts + LENGTH)
        # a second, unrelated value: the middle half of the string with its place in the first
        inner = runs(self.total, starts + LENGTH // 4, starts + 3 * LENGTH // 4) >> U64(32)
        return starts, keys, (inner & ~U64(3)) | U64(STRING)


def samples(content: bytes) -> Iterator[Sample]:
    """Samples of a whole text; long ones come in pieces that share no string."""
    data = np.frombuffer(content, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        yield Sample(data[at : at + PIECE + LENGTH - 1], at)


def _marks(sample: Sample, names: np.ndarray, kind: int) -> np.ndarray:
    return marks(sample.first + sample.offset, ((names >> U64(32)) & ~U64(3)) | U64(kind))


def remove_repeated_strings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Rows (doc_id, text, n_bytes, n_removed, n_spans) without strings that stand earlier.

    A byte of the UTF-8 text goes if any string of ``LENGTH`` bytes around it also starts earlier: in a
    document of smaller id, or further up in the same one.  ``text`` is binary, as a cut may
    fall inside a character; n_spans counts the removed runs.  One row per input row; NULL
    and empty texts have no bytes; texts shorter than ``LENGTH`` stay whole.
    """
    blocks, size = blocks_for(documents, text)

    def grams(content: bytes) -> np.ndarray:
        return np.concatenate([np.empty(0, U64), *(s.gram for s in samples(content))])

    shared = documents.sparkSession.sparkContext.broadcast(count_sketch(documents, text, grams, size // 20))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[np.ndarray]:
            for batch in batches:
                for doc, content in documents_in(batch):
                    for s in samples(content):
                        some = shared.value.repeated(s.gram)
                        table = np.empty(int(some.sum()), NAMED)
                        table["key"], table["check"] = s.gram[some], s.names()[some]
                        table["start"], table["doc"] = s.first[some] + s.offset, doc
                        yield table

        yield from in_blocks(tables(), blocks)

    def first_names(table: pa.Table) -> pa.Table:
        first = earliest(np.concatenate([unpack(d, NAMED) for d in table.column("data").to_pylist()]))
        same = first["key"][1:] == first["key"][:-1]
        several = np.append(same, False) | np.insert(same, 0, False)
        check = ((first["check"] >> U64(32)) & ~U64(3)) | np.where(several, SHARED, NEW).astype(U64)
        return by_document(first["doc"], marks(first["start"], check), blocks)

    def take_apart(doc: int, content: bytes, known: np.ndarray) -> list[np.ndarray]:
        tables = []
        for s in samples(content) if (known & U64(3) == SHARED).any() else ():
            starts, keys, checks = s.strings(np.flatnonzero(np.isin(_marks(s, s.names(), SHARED), known)))
            table = np.empty(len(starts), WINDOW)
            table["key"], table["check"], table["start"], table["doc"] = keys, checks, starts + s.offset, doc
            tables.append(table)
        return tables

    def packed(results: Iterator[list[np.ndarray]]) -> pa.Table:
        batches = list(in_blocks((t for tables in results for t in tables), blocks))
        return pa.Table.from_batches(batches, pa.schema([("block", pa.int32()), ("data", pa.binary())]))

    def clean(doc: int, content: bytes, known: np.ndarray) -> tuple:
        starts, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for s in samples(content):
            names = s.names()
            some = shared.value.repeated(s.gram)
            apart = some & np.isin(_marks(s, names, SHARED), known)
            whole = some & ~apart & ~np.isin(_marks(s, names, NEW), known)
            at, _, checks = s.strings(np.flatnonzero(apart))
            at = at[~np.isin(marks(at + s.offset, checks), known)]
            starts += [s.first[whole] + s.offset, at + s.offset]
            ends += [s.last[whole] + s.offset + LENGTH, at + s.offset + LENGTH]
        gone = covered(np.concatenate(starts), np.concatenate(ends), len(content))
        kept = np.frombuffer(content, np.uint8)[~gone].tobytes()
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return None if doc == -(2**63) else doc, kept, len(content), len(content) - len(kept), spans

    def collect(rows: Iterator[tuple]) -> pa.Table:
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    names = documents.select(F.col("doc_id").cast("long"), text).mapInArrow(named, "block int, data binary")
    names = saved(names.groupBy("block").applyInArrow(first_names, "block int, data binary"))
    dealt = deal(documents, blocks, text)
    strings = first_places(meet_documents(dealt, names, take_apart, packed, "block int, data binary"), blocks)
    return meet_documents(dealt, names.union(strings), clean, collect, CLEANED)


def string_report(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed as repeated strings, their runs, and a digest of the rest."""
    return remove_repeated_strings(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
