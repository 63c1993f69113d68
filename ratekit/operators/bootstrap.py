"""Confidence intervals for the gap between models, in one pass over the scored rows.

Users are drawn with replacement: each counts as often in a draw as a Poisson variable says.  Its value is
hashed from user and draw, so the interval depends neither on partitioning nor on row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4000
_POISSON = np.cumsum([exp(-1) / factorial(k) for k in range(18)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _times_drawn(users: np.ndarray, draws: int) -> np.ndarray:
    """How often each user counts in each draw."""
    x = users.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * _STEP
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, (x >> np.uint64(11)).astype(np.float64) * 2.0**-53, "right")


def draw_sums(users: DataFrame, sums: list[str], draws: int = DRAWS) -> DataFrame:
    """``(draw, sums...)``: the columns ``sums`` of ``users`` (key, sums...) added up over each draw of users."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, len(sums)))
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy().astype(np.float64) for c in sums], axis=1)
            keys = batch.column("key").to_numpy()
            for at in range(0, len(keys), 250):
                total += _times_drawn(keys[at : at + 250], draws).T @ values[at : at + 250]
        yield pa.record_batch([pa.array(np.arange(draws, dtype=np.int32)), *(pa.array(np.ascontiguousarray(t)) for t in total.T)], ["draw", *sums])

    parts = users.select("key", *sums).mapInArrow(run, "draw int, " + ", ".join(f"`{c}` double" for c in sums))
    return parts.groupBy("draw").agg(*(F.sum(c).alias(c) for c in sums))


def rmse_gaps(scored: DataFrame, models: list[str], user: str = "user_id", target: str = "rating", level: float = 0.95) -> DataFrame:
    """``(step, gap, lower, upper)``: the RMSE that each model but the first of the columns ``models`` gains on the one before it.

    ``step`` is the place in ``models``.  Rows that a model doesn't score are left out for all.  Without rows the result is empty.
    """
    rows = scored.where(" AND ".join(f"`{m}` IS NOT NULL" for m in models))
    squares = [F.sum((F.col(target) - F.col(m)) ** 2).alias(m) for m in models]
    users = rows.groupBy(F.xxhash64(user).alias("key")).agg(F.count(F.lit(1)).cast("double").alias("rows"), *squares).checkpoint()

    def gaps(sums: DataFrame) -> DataFrame:
        rmse = [F.sqrt(F.greatest(F.col(m), F.lit(0.0)) / F.col("rows")) for m in models]
        steps = [F.struct(F.lit(k).alias("step"), (rmse[k - 1] - rmse[k]).alias("gap")) for k in range(1, len(models))]
        return sums.where("rows > 0").select(F.inline(F.array(*steps)))

    tail = (1 - level) / 2
    bounds = gaps(draw_sums(users, ["rows", *models])).groupBy("step").agg(F.percentile("gap", F.lit(tail)).alias("lower"), F.percentile("gap", F.lit(1 - tail)).alias("upper"))
    return gaps(users.agg(*(F.sum(c).alias(c) for c in ["rows", *models]))).join(bounds, "step").select("step", "gap", F.round("lower", 12).alias("lower"), F.round("upper", 12).alias("upper"))
