"""Find which windows of a corpus also stand earlier in it.

The text never travels for this.  Tasks turn windows into 96-bit fingerprints and send
them in packed blocks, dealt out by fingerprint; each block's task keeps the first place of
every fingerprint.  A frequent window leaves a task once, so no key can grow
large.  The first places then meet their documents again, where every other occurrence
of a window is known to be a repeat.

Places are ordered by document id and start; a NULL id comes before all others.  Rows that share an id
are read as versions of one document: equal windows at the same start do not count
as earlier than each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import as_bytes

U64 = np.uint64
WINDOW = np.dtype([("key", "<u8"), ("check", "<u4"), ("start", "<u4"), ("doc", "<i8")])
HELD = 1_500_000  # windows in a task's memory before they are sent


def pack(table: np.ndarray) -> bytes:
    """Compressed bytes of a structured array, byte planes apart."""
    planes = np.ascontiguousarray(table.view(np.uint8).reshape(len(table), -1).T)
    return len(table).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], n * kind.itemsize, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, n).T).view(kind).reshape(n)


def documents_in(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """(id, text) of the first two columns; a NULL id is the smallest number."""
    ids = batch.column(0).fill_null(-(2**63)).to_pylist()
    return zip(ids, as_bytes(batch.column(1)), strict=True)


def earliest(table: np.ndarray) -> np.ndarray:
    """The first place of every (key, check), ordered by key."""
    table = table[np.lexsort((table["start"], table["doc"]))] if len(table) > 1 else table
    table = table[np.argsort(table["key"], kind="stable")]
    same = table["key"][1:] == table["key"][:-1]
    if (same & (table["check"][1:] != table["check"][:-1])).any():
        table = table[np.lexsort((table["start"], table["doc"], table["check"], table["key"]))]
        same = (table["key"][1:] == table["key"][:-1]) & (table["check"][1:] == table["check"][:-1])
    return table[np.concatenate(([True], ~same))] if len(table) else table


def in_blocks(tables: Iterable[np.ndarray], blocks: int, reduce: Callable = earliest, by: str = "key") -> Iterator[pa.RecordBatch]:
    """Packed rows (block, data), dealt by the leading bits of ``by``; repeats within the task are reduced first."""
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        table = reduce(np.concatenate(held))
        table = table[np.argsort(block_of(table[by], blocks), kind="stable")]
        edges = np.searchsorted(block_of(table[by], blocks), np.arange(blocks + 1))
        full = [b for b in range(blocks) if edges[b] < edges[b + 1]]
        data = pa.array([pack(table[edges[b] : edges[b + 1]]) for b in full], pa.binary())
        yield pa.record_batch([pa.array(full, pa.int32()), data], ["block", "data"])

    for table in tables:
        held.append(table)
        size += len(table)
        if size > HELD:
            yield from flush()
            held, size = [], 0
    if size:
        yield from flush()


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    return ((keys.astype(U64) >> U64(32)) * U64(blocks)) >> U64(32)


def _scattered(ids: np.ndarray) -> np.ndarray:
    """Document ids as evenly spread 64-bit values."""
    x = ids.astype("<i8").view(U64) * U64(0x9E3779B97F4A7C15)
    return (x ^ (x >> U64(29))) * U64(0xBF58476D1CE4E5B9)


def blocks_for(documents: DataFrame, text: str, block_bytes: int = 16_000_000) -> tuple[int, int]:
    """How many blocks hold the corpus at ``block_bytes`` each (two per shuffle partition at least), and its bytes."""
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * partitions, total // block_bytes + 1), total


PLACE = np.dtype([("doc", "<i8"), ("mark", "<u8")])  # mark: start << 32 | check


def marks(starts: np.ndarray, checks: np.ndarray) -> np.ndarray:
    return (starts.astype(U64) << U64(32)) | checks.astype(U64)


def first_places(windows: DataFrame, blocks: int) -> DataFrame:
    """Packed first places (block, data of ``PLACE``), dealt by document, of packed ``windows``."""

    def run(table: pa.Table) -> pa.Table:
        first = earliest(np.concatenate([earliest(unpack(d, WINDOW)) for d in table.column("data").to_pylist()]))
        return by_document(first["doc"], marks(first["start"], first["check"]), blocks)

    return windows.groupBy("block").applyInArrow(run, "block int, data binary")


def by_document(docs: np.ndarray, values: np.ndarray, blocks: int) -> pa.Table:
    """``PLACE`` rows packed and dealt by document."""
    out = np.empty(len(docs), PLACE)
    out["doc"], out["mark"] = docs, values
    target = block_of(_scattered(docs), blocks)
    order = np.lexsort((values, docs, target))
    out, target = out[order], target[order]
    edges = np.searchsorted(target, np.arange(blocks + 1))
    full = [b for b in range(blocks) if edges[b] < edges[b + 1]]
    data = pa.array([pack(out[edges[b] : edges[b + 1]]) for b in full], pa.binary())
    return pa.table([pa.array(full, pa.int32()), data], ["block", "data"])


def document_block(doc_id: str, blocks: int) -> Column:
    """The block of a document, as :func:`by_document` deals it."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            plain = np.array(ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False), "<i8")
            yield pa.array(block_of(_scattered(plain), blocks).astype(np.int32))

    def udf(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(ids)

    return F.arrow_udf(udf, "int")(F.col(doc_id).cast("long"))


def deal(documents: DataFrame, blocks: int, text: str = "text") -> DataFrame:
    """The documents with the block of each, for :func:`meet_documents`.

    Used twice in one plan, it is shuffled once.
    """
    return documents.select(document_block("doc_id", blocks).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))


def meet_documents(dealt: DataFrame, places: DataFrame, work: Callable[[int, bytes, np.ndarray], object], collect: Callable[[Iterator], pa.Table], schema: str) -> DataFrame:
    """Applies ``work(id, text, marks)`` to every document with its own marks; ``collect`` makes a block's results a table."""

    def run(texts: pa.Table, data: pa.Table) -> pa.Table:
        parts = [unpack(d, PLACE) for d in data.column("data").to_pylist()]
        known = np.concatenate(parts) if parts else np.empty(0, PLACE)
        known = known[np.argsort(known["doc"], kind="stable")]

        def results() -> Iterator:
            for batch in texts.select([1, 2]).to_batches(max_chunksize=1000):
                for doc, content in documents_in(batch):
                    low, high = (np.searchsorted(known["doc"], doc, side) for side in ("left", "right"))
                    yield work(doc, content, known["mark"][low:high])

        return collect(results())

    return dealt.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(run, schema)


class Sketch:
    """Count-min sketch that tells which keys may occur twice or more.

    Two rows of cells; a cell's count is the sum over all keys that fall into it, so an
    estimate is never below the true count.  Only "two or more" is kept, one bit a cell.
    """

    ROWS = (1, 0x9FB21C651E98DF25)
    SLICES = 256

    def __init__(self, bits: int, cells: list[np.ndarray]):
        self.bits, self.cells = bits, cells

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key's estimated count is at least two."""
        seen = np.ones(len(keys), bool)
        for factor, cells in zip(self.ROWS, self.cells, strict=True):
            at = _cells(keys, factor, self.bits)
            seen &= (cells[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return seen


def _cells(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
    return ((keys * U64(factor)) >> U64(64 - bits)).astype(np.int64)


def _gaps(cells: np.ndarray) -> bytes:
    """Ascending numbers as steps of one byte each; 255 carries on."""
    whole, rest = np.divmod(np.diff(cells, prepend=-1), 255)
    out = np.full(int(whole.sum()) + len(cells), 255, np.uint8)
    out[np.cumsum(whole + 1) - 1] = rest
    return out.tobytes()


def _from_gaps(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255] - 1


def count_sketch(documents: DataFrame, text: str, keys_of: Callable[[bytes], np.ndarray], expected: int, max_bits: int = 28) -> Sketch:
    """The merged sketch of all keys of all documents.

    About two cells for each of the ``expected`` keys, up to ``2**max_bits`` cells a row (a
    bit each).  Beyond that more keys are taken for repeated: more work later, same results.
    """
    bits = min(max_bits, max(16, int(2 * expected).bit_length()))
    per_slice = (1 << bits) // Sketch.SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, rows = np.concatenate(held), []
            for row, factor in enumerate(Sketch.ROWS):
                cells, n = np.unique(_cells(keys, factor, bits), return_counts=True)
                for twice, found in ((False, cells[n == 1]), (True, cells[n > 1])):
                    edges = np.searchsorted(found, np.arange(Sketch.SLICES + 1) * per_slice)
                    rows += [(row * Sketch.SLICES + s, twice, _gaps(found[edges[s] : edges[s + 1]] - s * per_slice)) for s in range(Sketch.SLICES) if edges[s] < edges[s + 1]]
            parts, twice, data = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(parts, pa.int32()), pa.array(twice), pa.array(data, pa.binary())], ["slice", "twice", "data"])

        for batch in batches:
            for content in as_bytes(batch.column(0)):
                held.append(keys_of(content))
                size += len(held[-1])
                if size > 2 * HELD:
                    yield from flush()
                    held, size = [], 0
        if size:
            yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(per_slice, bool), np.zeros(per_slice, bool)
        for more, data in zip(table.column("twice").to_pylist(), table.column("data").to_pylist(), strict=True):
            cells = _from_gaps(data)
            twice[cells] |= once[cells] | more
            once[cells] = True
        return pa.table([table.column("slice").slice(0, 1), pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], ["slice", "cells"])

    parts = documents.select(text).mapInArrow(count, "slice int, twice boolean, data binary")
    cells = [np.zeros((1 << bits) // 8, np.uint8) for _ in Sketch.ROWS]
    for r in parts.groupBy("slice").applyInArrow(merge, "slice int, cells binary").toLocalIterator():
        row, s = divmod(r["slice"], Sketch.SLICES)
        cells[row][s * per_slice // 8 : (s + 1) * per_slice // 8] = np.frombuffer(r.cells, np.uint8)
    return Sketch(bits, cells)
