"""Helpers to run a function over every whole text of a table.

Texts reach Python as UTF-8 bytes in Arrow batches.  A NULL text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Iterator as Batches

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ratekit.session import checkpoint_root

_KEEP = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEEP else 32 for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Words of a text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(FOLD).split()


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string array one by one, NULL as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return (t.as_py() or b"" for t in texts.cast(kind))


def free_memory() -> None:
    """Gives unused memory back to the system.  For the end of a task: its Python worker lives on, and others share the machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def per_text(setup: Callable[[], Callable], returns: pa.DataType) -> Callable[..., Column]:
    """A column function that applies Python to each text.

    ``setup`` runs once per task and returns the function of (text bytes,
    further values...).  Only the argument columns travel to Python; it is
    marked as non-deterministic so that Spark evaluates it once per row.
    """

    def run(batches):
        work = setup()
        for columns in batches:
            texts, *more = columns if isinstance(columns, tuple) else (columns,)
            rows = zip(as_bytes(texts), *((v.as_py() for v in c) for c in more), strict=True)
            yield pa.array((work(*row) for row in rows), returns)
        free_memory()

    def one(batches: Batches[pa.Array]) -> Batches[pa.Array]:
        return run(batches)

    def many(batches: Batches[tuple[pa.Array, ...]]) -> Batches[pa.Array]:
        return run(batches)

    def column(*args: Column | str) -> Column:
        udf = F.arrow_udf(one if len(args) == 1 else many, from_arrow_type(returns))
        return udf.asNondeterministic()(*args)

    return column


def count_terms(
    documents: DataFrame, text: str, terms_of: Callable[[bytes], Iterable], held: int = 200_000
) -> DataFrame:
    """Document frequency of every term: rows (term binary, n long).  ``terms_of`` gives the different terms of a text.

    Each task adds up its documents before the shuffle, and hands on what it
    has whenever ``held`` different terms are in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["term", "n"])
            seen.clear()
            return out

        for batch in batches:
            for t in as_bytes(batch.column(0)):
                for some in batched(terms_of(t), held):
                    seen.update(some)
                    if len(seen) > held:
                        yield flush()
        yield flush()
        free_memory()

    parts = documents.select(text).mapInArrow(run, "term binary, n long")
    return parts.groupBy("term").agg(F.sum("n").alias("n"))


def bounded_blocks(rows: DataFrame, limit_bytes: int) -> Iterator[list[Row]]:
    """The rows of a small table in blocks of about ``limit_bytes`` of text each.

    Yields at least one block; one block at a time is in the driver's memory.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("binary")), F.lit(0)) for c, t in rows.dtypes if t in ("string", "binary")), F.lit(16))
    total = rows.agg(F.sum(size)).first()[0] or 0
    blocks = int(total // limit_bytes) + 1
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)) == block).collect()


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to be no column of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
