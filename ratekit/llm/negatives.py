"""Hard negatives for contrastive training, from exact inner products.

For an anchor and one of its positives, the most similar vectors of its own label, hard negatives are
the most similar vectors of other labels whose score lies in a window below the positive's.

Scores are whole numbers, computed in a residue number system: the components modulo several small
primes are multiplied as float32 matrices, small enough to be exact, and the remainders of the
products are put together to the signed score.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.llm.search import usable
from ratekit.llm.selection import CELLS, NONE, Best
from ratekit.llm.texts import saved

SCALE = 256
ANCHORS = 4096  # in one pass over the vectors
#: Their product exceeds 2**63, and PIECE products of remainders add up to less than 2**24.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
PIECE = 256

FOUND = "anchor int, slot int, vec_id long, score long"


def balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    x = x % prime
    return np.where(x > prime // 2, x - prime, x)


def residues(numbers: np.ndarray) -> list[np.ndarray]:
    """Whole numbers modulo each prime, as float32."""
    return [balanced(numbers, p).astype(np.float32) for p in PRIMES]


def products(a: list[np.ndarray], b: list[np.ndarray], bound: float) -> np.ndarray:
    """Inner products of all rows of two matrices in residues; none may exceed ``bound`` in size."""
    total, scale = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, prime in zip(a, b, PRIMES, strict=True):
        rest = -total % prime
        for at in range(0, x.shape[1], PIECE):
            rest += (x[:, at : at + PIECE] @ y[:, at : at + PIECE].T).astype(np.int64)
        total += scale * balanced(rest % prime * pow(scale, -1, prime), prime)
        scale *= prime
        if scale > 2 * bound + 1:
            break
    return total


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(dimension, ids, labels, whole numbers) for the vectors of each dimension."""
    size = pc.list_value_length(batch.column(2))
    for d in pc.unique(size).to_pylist():
        if d:
            part = batch.filter(pc.equal(size, d))
            numbers = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            yield d, part.column(0).to_numpy(), part.column(1).to_numpy(), np.floor(SCALE * numbers)


def _scan(ids: list[int], labels: list[int], vectors: list[list[float]], low: np.ndarray, high: np.ndarray, k: int, same: bool):
    """Finds in a partition the best ``k`` vectors for each anchor and each of its slots.

    Their scores lie from ``low`` to ``high`` (a row for each anchor, a column for each slot) and their labels
    are the anchor's own if ``same``, else others.
    """
    all_ids, all_labels, slots = np.array(ids, np.int64), np.array(labels, np.int64), low.shape[1]
    sizes = np.array([len(v) for v in vectors])
    groups = {}
    for d in set(sizes.tolist()) - {0}:
        which = np.flatnonzero(sizes == d)
        numbers = np.floor(SCALE * np.array([vectors[i] for i in which], np.float64))
        groups[d] = which, residues(numbers), np.linalg.norm(numbers, axis=1).max()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids) * slots, k)
        for batch in batches:
            for d, row_ids, row_labels, numbers in _by_length(batch):
                if d not in groups:
                    continue
                which, anchors, longest = groups[d]
                order = np.lexsort((row_ids, row_labels)) if same else np.argsort(row_ids)
                row_ids, row_labels, numbers = row_ids[order], row_labels[order], numbers[order]
                bound, rows = longest * np.linalg.norm(numbers, axis=1).max(), residues(numbers)
                # anchors meet the rows of their own label only, or all rows
                blocks = [(np.flatnonzero(all_labels[which] == x), np.searchsorted(row_labels, (x, x + 1))) for x in np.unique(row_labels)] if same else [(np.arange(len(which)), (0, len(row_ids)))]
                for mine, (start, end) in blocks:
                    step = CELLS // (end - start) + 1
                    for at in range(0, len(mine), step):
                        part = mine[at : at + step]
                        asked = which[part]
                        scores = products([a[part] for a in anchors], [r[start:end] for r in rows], bound)
                        barred = all_ids[asked, None] == row_ids[start:end]
                        if not same:
                            barred |= all_labels[asked, None] == row_labels[start:end]
                        for slot in range(slots):
                            fits = ~barred & (scores >= low[asked, slot, None]) & (scores <= high[asked, slot, None])
                            best.offer(asked * slots + slot, np.where(fits, scores, NONE), row_ids[start:end])
        yield pa.record_batch([pa.array((best.query // slots).astype(np.int32)), pa.array((best.query % slots).astype(np.int32)), pa.array(best.ids), pa.array(best.score)], ["anchor", "slot", "vec_id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[Fraction, Fraction] = (Fraction(1, 2), Fraction(19, 20)),
    vector: str = "embedding",
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, a whole-number label and a vector, whose components x count as floor(256 x); a score is
    an inner product.  An anchor's positives are the ``positives`` best other vectors of its label;
    for each of them come the ``negatives`` best vectors of other labels that score from ``window[0]`` to
    ``window[1]`` times what it does.  Ties go to the smaller vec_id.

    Rows with a NULL id, label or vector, with a NULL or non-finite component, or so long that scores could exceed 64 bits
    take no part.  Vectors of different dimension have no score.  Repeated anchors count once; repeated rows of
    ``vectors`` count each, but none with the anchor's own vec_id.  An anchor without positives gives no row.  Anchors are broadcast in blocks
    of about ``ANCHORS``.
    """
    real = F.col(vector).cast("array<double>")
    short = F.aggregate(real, F.lit(0.0), lambda s, x: s + F.pow(x * SCALE, 2)) < 2.0**61
    wanted = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(vector) & short
    rows, asked = (t.where(wanted).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), real.alias("v")) for t in (vectors, anchors))
    asked = saved(asked.distinct())
    blocks, out = asked.count() // ANCHORS + 1, None
    for block in range(blocks):
        part = sorted(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect())
        given = [r.vec_id for r in part], [r.label for r in part], [r.v for r in part]
        any_score = np.full((len(part), 1), NONE + 1), np.full((len(part), 1), -NONE - 1)
        low, high = np.zeros((len(part), positives), np.int64), np.full((len(part), positives), -1)
        known = []
        for r in _ranked(rows.mapInArrow(_scan(*given, *any_score, positives, True), FOUND), positives).collect():
            low[r.anchor, r.rank - 1] = -(-r.score * window[0].numerator // window[0].denominator)
            high[r.anchor, r.rank - 1] = r.score * window[1].numerator // window[1].denominator
            known.append((r.anchor, r.rank - 1, part[r.anchor].vec_id, r.vec_id, r.score))
        pairs = anchors.sparkSession.createDataFrame(known, "anchor int, slot int, anchor_id long, positive_id long, positive_score long")
        found = _ranked(rows.mapInArrow(_scan(*given, low, high, negatives, False), FOUND), negatives)
        found = found.join(F.broadcast(pairs), ["anchor", "slot"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        out = found if out is None else out.union(found)
    return out
