"""Exact search for the largest inner products, with norm buckets.

Vectors are grouped by length.  For a query q whose k-th best product so far is t, a vector p of a
bucket with greatest length L can only enter the result if cos(q, p) >= t / (|q| L), the
bucket's local threshold.  Above 1 the whole bucket is passed over.  A high threshold allows
pruning by coordinate: p's share in q's strongest direction must be close to q's own.  A low one leaves
pruning by length.  What remains is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.llm.selection import CELLS, NONE, Best
from ratekit.llm.texts import saved

SCALE = 1024
BUCKET = 2048
HELD = 65_536
STEEP = 0.6  # local thresholds from here on are pruned by coordinate
QUERIES = 4096

BEST = "query int, query_id long, vec_id long, score long"


def usable(vector: str) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def scaled(vectors: list[np.ndarray]) -> np.ndarray:
    """Whole numbers floor(1024 x) of each component x."""
    return np.floor(SCALE * np.asarray(vectors, np.float64))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    bound = queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    if bound < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def search_bucket(best: Best, queries: np.ndarray, lengths: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, ids: np.ndarray) -> None:
    """Adds what one bucket has to the best products; ``norms`` descend."""
    slack = 1 + 1e-9  # rounding must not prune a vector that just reaches the threshold
    need = best.least / np.maximum(lengths, 1e-300) / slack
    local = need / max(norms[0], 1e-300)
    active = np.flatnonzero(local <= 1)

    def multiply(asked: np.ndarray, near: np.ndarray) -> None:
        near = near[np.argsort(ids[near])]
        scores = products(queries[asked], vectors[near])
        scores[query_ids[asked, None] == ids[near]] = NONE
        best.offer(asked, scores, ids[near])

    for q in active[local[active] >= STEEP]:
        axis = np.argmax(np.abs(queries[q]))
        along, threshold = queries[q, axis] / lengths[q], min(local[q], 1.0)
        share = vectors[:, axis] / np.maximum(norms, 1e-300)
        reach = np.sqrt(max(0.0, 1 - threshold**2)) * np.sqrt(max(0.0, 1 - along**2)) + 1e-9
        near = np.flatnonzero(np.where(along > 0, share >= along * threshold - reach, share <= along * threshold + reach) & (norms >= need[q]))
        if len(near):
            multiply(np.array([q]), near)
    flat = active[local[active] < STEEP]
    flat = flat[np.argsort(-need[flat])]  # queries of one slice need vectors of about the same length
    step = CELLS // len(ids) + 1
    for at in range(0, len(flat), step):
        part = flat[at : at + step]
        multiply(part, np.flatnonzero(norms >= need[part].min()))


def search_vectors(query_ids: list[int], query_vectors: list[np.ndarray], k: int):
    """A function that finds the best ``k`` of the vectors in a partition for each query."""
    sizes = np.array([len(v) for v in query_vectors])
    groups = {d: np.flatnonzero(sizes == d) for d in set(sizes.tolist()) if d}
    numbers = {d: scaled([query_vectors[i] for i in g]) for d, g in groups.items()}
    all_ids = np.array(query_ids, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {d: Best(len(g), k) for d, g in groups.items()}
        held: dict[int, list] = {d: [] for d in groups}

        def search(d: int) -> None:
            ids, vectors = np.array([i for i, _ in held[d]], np.int64), scaled([v for _, v in held[d]])
            held[d].clear()
            norms = np.linalg.norm(vectors, axis=1)
            order = np.argsort(-norms, kind="stable")
            ids, vectors, norms = ids[order], vectors[order], norms[order]
            lengths = np.linalg.norm(numbers[d], axis=1)
            for at in range(0, len(ids), BUCKET):
                part = slice(at, at + BUCKET)
                search_bucket(best[d], numbers[d], lengths, all_ids[groups[d]], vectors[part], norms[part], ids[part])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if (d := len(v)) in held:
                    held[d].append((i, v.values.to_numpy(zero_copy_only=False)))
                    if len(held[d]) >= HELD:
                        search(d)
        for d, rows in held.items():
            if rows:
                search(d)
            b, which = best[d], groups[d]
            query = which[b.query]
            yield pa.record_batch([pa.array(query.astype(np.int32)), pa.array(all_ids[query]), pa.array(b.ids), pa.array(b.score)], ["query", "query_id", "vec_id", "score"])

    return run


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, vector: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` greatest integer inner products of each query.

    Both tables have vec_id and a vector, whose components x count as floor(1024 x).  A query
    meets all rows but those of its own vec_id; ties go to the smaller vec_id.  Vectors that are NULL or hold
    NULL or non-finite components take no part, nor do rows without a vec_id; vectors of different
    dimension have no product.  Repeated rows of ``vectors`` count each, repeated queries once.
    Queries are broadcast in blocks of about ``QUERIES``.
    """
    real = F.col(vector).cast("array<double>")
    asked = queries.where(usable(vector) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), real.alias("v")).distinct()
    asked = saved(asked)
    rows = vectors.where(usable(vector) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), real.alias("v"))
    blocks, out = asked.count() // QUERIES + 1, None
    for block in range(blocks):
        part = sorted(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect())
        search = search_vectors([r.vec_id for r in part], [np.array(r.v) for r in part], k)
        found = rows.mapInArrow(search, BEST).withColumn("block", F.lit(block))
        out = found if out is None else out.union(found)
    order = Window.partitionBy("block", "query", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
