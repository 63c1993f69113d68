"""Local quadratic (LOESS) smooth of a weekly series with a 95% band.

The input is the weekly mean table, whose size is bounded by the number of
weeks in the data's time span (about 52 per year), not by the number of
ratings.  Each point of the smooth is a row of its own with the series packed
beside it, so points are fitted in parallel and no task holds the whole
weeks-by-weeks smoother matrix.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pandas tasks run this module's functions on the executors; ship
# them with the task so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Z_95 = 1.96


def _tricube(u: np.ndarray) -> np.ndarray:
    a = np.abs(u)
    return np.where(a < 1, (1 - a**3) ** 3, 0.0)


def _operator_rows(x: np.ndarray, at: np.ndarray, span: float) -> np.ndarray:
    """Rows of the smoother matrix: row ``i`` holds the weights of each ``y_j``
    in the local quadratic fit evaluated at ``at[i]``."""
    n = len(x)
    q = max(int(np.floor(span * n)), 1)
    out = np.zeros((len(at), n))
    for i, x0 in enumerate(at):
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        if h <= 0:
            h = np.max(d) or 1.0
        u = (x - x0) / h
        w = _tricube(u)
        s = [np.sum(w * u**k) for k in range(5)]
        c0 = s[2] * s[4] - s[3] ** 2
        c1 = s[2] * s[3] - s[1] * s[4]
        c2 = s[1] * s[3] - s[2] ** 2
        det = c0 * s[0] + c1 * s[1] + c2 * s[2]
        if det == 0:
            out[i] = w / np.sum(w) if np.sum(w) > 0 else 0.0
        else:
            out[i] = w * (c0 + c1 * u + c2 * u**2) / det
    return out


def _evaluate(at: pd.Series, xs: pd.Series, ys: pd.Series, span: float) -> pd.DataFrame:
    """Per point: the fitted value, the squared length of its smoother row and the
    weight that row gives to the observations at the point itself."""
    out = []
    for x0, x, y in zip(at, xs, ys):
        row = _operator_rows(np.asarray(x), np.array([x0]), span)[0]
        out.append((row @ np.asarray(y), row @ row, row[np.asarray(x) == x0].sum()))
    return pd.DataFrame(out, columns=["fit", "norm", "own"])


def smoothed_series(series: DataFrame, x: str, y: str, n_grid: int = 80, span: float = 0.75) -> DataFrame:
    """Fit, standard error and 95% band of an aggregated series ``(x, y)`` with one
    row per ``x``, at ``n_grid`` evenly spaced values of x.

    Rows with a NULL take no part; an empty series gives no rows.
    """

    @F.pandas_udf("fit double, norm double, own double")
    def evaluate(at: pd.Series, xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return _evaluate(at, xs, ys, span)

    points = series.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    packed = points.agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("p")).where(F.size("p") > 0)
    packed = packed.select(F.col("p.x").alias("xs"), F.col("p.y").alias("ys"))
    first, last = F.get("xs", F.lit(0)), F.element_at("xs", -1)
    step = (last - first) / (n_grid - 1)
    grid = F.transform(F.sequence(F.lit(0), F.lit(n_grid - 1)), lambda i: F.struct(
        i.alias("point"), F.when(i == n_grid - 1, last).otherwise(first + i * step).alias("x0"), F.lit(None).cast("double").alias("y")))
    observed = F.transform(F.arrays_zip("xs", "ys"), lambda p: F.struct(
        F.lit(None).cast("int").alias("point"), p["xs"].alias("x0"), p["ys"].alias("y")))
    wanted = packed.select("xs", "ys", F.inline(F.concat(grid, observed)))
    spread = wanted.repartition(series.sparkSession.sparkContext.defaultParallelism, "x0")
    fitted = spread.withColumn("f", evaluate("x0", "xs", "ys")).select("point", "x0", "y", "f.*")
    seen = fitted.where(F.col("point").isNull())
    freedom = F.count(F.lit(1)) - 2 * F.sum("own") + F.sum("norm")
    residual = F.sum((F.col("y") - F.col("fit")) ** 2)
    s = seen.agg(F.when(freedom > 0, F.sqrt(residual / freedom)).alias("s"))
    banded = fitted.where(F.col("point").isNotNull()).join(F.broadcast(s)).withColumn("se", F.col("s") * F.sqrt("norm"))
    return banded.select(
        "point", "x0", "fit", "se",
        (F.col("fit") - Z_95 * F.col("se")).alias("lower"), (F.col("fit") + Z_95 * F.col("se")).alias("upper"),
    )
