"""Profiles of a ratings table: per-column profile, group statistics, top groups,
histograms, weekly trend and per-group confidence intervals.

Each is one or two aggregates.  Only bounded scalars (a minimum and maximum for
a histogram) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.columns import nearest_week

HISTOGRAM_BINS = 30
#: A value this close to a bin edge, in bin widths, counts as on the edge.
EDGE_TOLERANCE = 1e-8


def profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: name, type, row count, NULL count, distinct non-null values.

    One aggregate per column rather than one aggregate with a distinct count
    per column: Parquet reads only that column for each (the same bytes in
    total as one wide scan), each distinct count runs as a plain two-phase
    aggregate over one column's values, and no row is replicated per column.
    """
    columns = columns or df.columns
    types = dict(df.dtypes)
    out = None
    for c in columns:
        part = df.select(c).agg(
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("type"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.count(F.lit(1)) - F.count(F.col(c))).alias("n_null"),
            F.count_distinct(F.col(c)).alias("n_distinct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def group_stats(df: DataFrame, key: str, target: str = "rating") -> DataFrame:
    """``(key, n, avg_rating)``; a NULL key is one group."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("avg_rating")
    )


def top_groups(stats: DataFrame, key: str, k: int, by: str = "n") -> DataFrame:
    """The ``k`` groups with the largest ``by`` (ties: key ascending, NULL last),
    ranked 1..k.  Planned as a distributed top-k; only ``k`` rows are ranked."""
    order = [F.col(by).desc(), F.col(key).asc_nulls_last()]
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def histogram(values: DataFrame, x: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Fixed-count histogram of column ``x``: ``(bin, center, count)``.

    Bins have width ``w = (max - min) / (bins - 1)``, are centred on multiples of
    ``w`` and closed on the right; empty bins are emitted with count 0, and a
    single bin when all values are equal.  NULL values are not counted.
    """
    spark = values.sparkSession
    vals = values.select(F.col(x).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo_hi = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, center double, count bigint")
    if lo == hi:
        return vals.agg(
            F.lit(0).cast("int").alias("bin"),
            F.lit(float(lo)).alias("center"),
            F.count(F.lit(1)).alias("count"),
        )
    w = (hi - lo) / (bins - 1)
    first = F.floor(F.lit(lo) / F.lit(w) + 0.5)
    raw = F.ceil(F.col("x") / F.lit(w) - 0.5 - EDGE_TOLERANCE) - first
    bin_ = F.least(F.greatest(F.lit(0), raw), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            ((first + F.col("bin")) * F.lit(w)).cast("double").alias("center"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def weekly_trend(df: DataFrame, ts: str = "ts", target: str = "rating") -> DataFrame:
    """Mean target per nearest week; weeks without rows are absent."""
    return df.groupBy(nearest_week(ts).alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("avg_rating")
    )


def group_intervals(
    df: DataFrame, key: str, target: str = "rating", min_count: int = 100_000, z: float = 2.0
) -> DataFrame:
    """Groups with more than ``min_count`` rows: n, mean, sample sd, standard
    error and mean plus or minus ``z`` errors (NULL spread for one-row groups)."""
    sd = F.stddev_samp(target)
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("avg_rating"), sd.alias("sd")
    )
    se: Column = F.col("sd") / F.sqrt(F.col("n"))
    return stats.where(F.col("n") > min_count).select(
        key,
        "n",
        "avg_rating",
        "sd",
        se.alias("se"),
        (F.col("avg_rating") - z * se).alias("lower"),
        (F.col("avg_rating") + z * se).alias("upper"),
    )
