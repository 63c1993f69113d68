"""Repeatable stratified holdout split with cold-start repair.

The draw cuts the target into quantile strata, orders the rows of each stratum
by a seeded MD5 of their values and takes the first ``ceil(p * n)`` of them as
holdout candidates.  Candidates whose user or item would otherwise be unseen in
training go back to train, so every holdout user and item occurs in train.

Scale notes.  Ranking a stratum with ``Window.partitionBy(stratum)`` would send
all rows to at most four tasks.  Instead the cut-off row of each stratum is
found by counting rows per hash prefix (a table of at most 4 x 65536 rows) and
narrowing to the boundary prefix until the boundary holds few rows; rows are then
labelled by a plain comparison with the cut-off, which is a narrow map with no
shuffle.  Rows are stored with the first 28 bits of their hash only, as nothing about a
hash compresses; the few rows at a boundary have theirs computed again.  Copies of the one cut-off row per stratum (which
may be numerous) are split exactly by regenerating them with ``spark.range``,
so even a huge group of identical rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.columns import split_hash

QUARTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
#: Hex characters of the hash that are stored, as a number.
_PREFIX = 7
#: Bits left out of that number in each narrowing pass: at first 65536 buckets are counted, then those within one of them.
_PASSES = (12, 0)
#: Narrowing stops once the boundary prefix holds at most this many rows.
_BOUNDARY_ROWS = 200_000


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    Spark's ``percentile`` keeps a value-to-count map per partial aggregate, so
    its memory is bounded by the number of distinct values (ten on a half-star
    rating scale), not by the number of rows.
    """
    row = df.agg(F.percentile(F.col(column), F.array(*[F.lit(p) for p in probs])).alias("q")).first()
    return list(row["q"]) if row and row["q"] is not None else [None] * len(probs)


def stratum_of(target: str | Column, cuts: list[float]) -> Column:
    """Quantile stratum: the number of ``k`` in 1..3 with ``x > q[k] > q[k-1]``.

    Equal cut points merge strata, so a target with few distinct values still
    gets non-empty strata.
    """
    x = F.col(target) if isinstance(target, str) else target
    parts = []
    for k in range(1, len(cuts) - 1):
        if cuts[k] is not None and cuts[k - 1] is not None and cuts[k] > cuts[k - 1]:
            parts.append(F.when(x > F.lit(cuts[k]), 1).otherwise(0))
    if not parts:
        return F.lit(0)
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("int")


def _ceil_share(n: Column, share: Fraction) -> Column:
    """``ceil(n * share)`` in integer arithmetic (exact for counts below 2**53)."""
    num, den = share.numerator, share.denominator
    return F.floor((n * num + (den - 1)) / F.lit(den)).cast("bigint")


@dataclass(frozen=True)
class Cutoff:
    """The last candidate row of one stratum in hash order."""

    stratum: int
    rows: int  # rows in the stratum
    take: int  # candidates it gives
    hash: str
    rating: float
    copies: int  # rows identical to the cut-off row
    take_copies: int  # how many of those copies are candidates
    values: dict


def find_cutoffs(
    staged: DataFrame, share: Fraction, columns: list[str], row_hash: Column, target: str = "rating"
) -> list[Cutoff]:
    """Cut-off row per stratum of ``staged`` (which has ``stratum`` and ``_prefix``)."""
    prefixes: dict[int, int] = {}
    remaining: dict[int, int] = {}
    info: dict[int, tuple[int, int]] = {}
    for left_out in _PASSES:
        rows = staged.where(boundary) if prefixes else staged
        bucket = F.shiftright("_prefix", left_out)
        buckets = rows.groupBy("stratum", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("cnt"))
        by_stratum = Window.partitionBy("stratum")
        running = by_stratum.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        if not prefixes:
            need = _ceil_share(F.sum("cnt").over(by_stratum), share)
        else:
            need = F.element_at(
                F.create_map(*[x for s, k in remaining.items() for x in (F.lit(s), F.lit(k))]),
                F.col("stratum"),
            )
        bounds = (
            buckets.withColumns(
                {
                    "total": F.sum("cnt").over(by_stratum),
                    "need": need,
                    "before": F.coalesce(F.sum("cnt").over(running), F.lit(0)),
                }
            )
            .where((F.col("before") < F.col("need")) & (F.col("before") + F.col("cnt") >= F.col("need")))
            .collect()
        )
        if not bounds:  # no rows, so no strata
            return []
        if not prefixes:
            info = {int(b["stratum"]): (int(b["total"]), int(b["need"])) for b in bounds}
        prefixes = {int(b["stratum"]): b["bucket"] for b in bounds}
        remaining = {int(b["stratum"]): int(b["need"] - b["before"]) for b in bounds}
        boundary = F.lit(False)
        for stratum, prefix in prefixes.items():
            boundary = boundary | ((F.col("stratum") == stratum) & (bucket == prefix))
        if all(b["cnt"] <= _BOUNDARY_ROWS for b in bounds):
            break
    distinct_rows = staged.where(boundary).groupBy("stratum", row_hash.alias("_h"), *columns).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    by_stratum = Window.partitionBy("stratum")
    running = by_stratum.orderBy("_h", target).rowsBetween(Window.unboundedPreceding, -1)
    need = F.element_at(
        F.create_map(*[x for s, k in remaining.items() for x in (F.lit(s), F.lit(k))]),
        F.col("stratum"),
    )
    picked = (
        distinct_rows.withColumns(
            {"need": need, "before": F.coalesce(F.sum("cnt").over(running), F.lit(0))}
        )
        .where((F.col("before") < F.col("need")) & (F.col("before") + F.col("cnt") >= F.col("need")))
        .collect()
    )
    out = []
    for b in picked:
        s = int(b["stratum"])
        out.append(
            Cutoff(
                stratum=s,
                rows=info[s][0],
                take=info[s][1],
                hash=b["_h"],
                rating=b[target],
                copies=int(b["cnt"]),
                take_copies=int(b["need"] - b["before"]),
                values={c: b[c] for c in columns},
            )
        )
    return sorted(out, key=lambda c: c.stratum)


def label_candidates(
    staged: DataFrame, cutoffs: list[Cutoff], columns: list[str], row_hash: Column, target: str = "rating"
) -> DataFrame:
    """All rows of ``staged`` with a boolean ``candidate``; same multiset of rows."""
    spark = staged.sparkSession
    p, r, s = F.col("_prefix"), F.col(target), F.col("stratum")
    is_cut, before_cut = None, None
    for c in cutoffs:
        prefix = int(c.hash[:_PREFIX], 16)
        h = F.when(p == prefix, row_hash).otherwise("")  # few rows need all of it
        same = (s == c.stratum) & (h == c.hash) & (r == F.lit(c.rating))
        at_cut = (p == prefix) & ((h < c.hash) | ((h == c.hash) & (r < F.lit(c.rating))))
        earlier = (s == c.stratum) & ((p < prefix) | at_cut)
        is_cut = same if is_cut is None else is_cut | same
        before_cut = earlier if before_cut is None else before_cut | earlier
    if not cutoffs:
        return staged.select(*columns, "stratum", F.lit(False).alias("candidate"))
    main = staged.where(~is_cut).select(*columns, "stratum", before_cut.alias("candidate"))
    types = dict(staged.dtypes)
    for c in cutoffs:
        copies = spark.range(c.copies).select(
            *[F.lit(c.values[k]).cast(types[k]).alias(k) for k in columns],
            F.lit(c.stratum).cast("int").alias("stratum"),
            (F.col("id") < c.take_copies).alias("candidate"),
        )
        main = main.unionByName(copies)
    return main


def stage_for_split(
    df: DataFrame, target: str, cuts: list[float], seed: int, hash_columns: tuple[str, ...]
) -> DataFrame:
    """Add ``stratum`` and ``_prefix``, the start of the seeded row hash that orders the draw."""
    user, item, ts = hash_columns
    start = F.substring(split_hash(seed, user, item, target, ts), 1, _PREFIX)
    return df.withColumns({"stratum": stratum_of(target, cuts), "_prefix": F.conv(start, 16, 10).cast("int")})


def repair_cold_start(labelled: DataFrame, keys: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """Add ``covered``: a candidate whose every key occurs among non-candidates.

    Only candidates (a tenth of the rows) are joined: each key's distinct
    values among the kept rows (partial-aggregated, so hot users and items
    collapse before the shuffle) flag them with a left join on the key alone,
    so NULL titles or genres never change membership.  Kept rows pass through
    without a shuffle.
    """
    kept = labelled.where(~F.col("candidate"))
    candidates = labelled.where(F.col("candidate"))
    flags = []
    for i, key in enumerate(keys):
        flag = f"_seen{i}"
        seen = kept.select(key).distinct().withColumn(flag, F.lit(True))
        candidates = candidates.join(seen, key, "left")
        flags.append(F.col(flag).isNotNull())
    covered = F.lit(True)
    for f in flags:
        covered = covered & f
    columns = labelled.columns
    flagged = candidates.select(*columns, covered.alias("covered"))
    return kept.select(*columns, F.lit(False).alias("covered")).unionByName(flagged)


def draw_split(
    df: DataFrame,
    target: str = "rating",
    share: Fraction = Fraction(1, 10),
    seed: int = 1,
    hash_columns: tuple[str, str, str] = ("user_id", "item_id", "ts"),
    keys: tuple[str, ...] = ("user_id", "item_id"),
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, list[Cutoff], list[float]]:
    """Label every row of ``df`` (which should be materialized) with the draw.

    ``materialize`` stores the rows with their stratum and the start of their hash (for
    example as a table in the shared work folder) so that the counting passes and the
    labelling read it instead of recomputing it; without it the hash is
    recomputed by every pass.  Returns the labelled rows (``candidate``,
    ``covered`` and ``split``), the per-stratum cut-offs and the cut points.
    """
    columns = list(df.columns)
    cuts = exact_quantiles(df, target, QUARTILE_PROBS)
    staged = stage_for_split(df, target, cuts, seed, hash_columns)
    if materialize is not None:
        staged = materialize(staged)
    labelled, cutoffs = draw_from_staged(staged, columns, seed, share, target, keys, hash_columns)
    return labelled, cutoffs, cuts


def draw_from_staged(
    staged: DataFrame,
    columns: list[str],
    seed: int = 1,
    share: Fraction = Fraction(1, 10),
    target: str = "rating",
    keys: tuple[str, ...] = ("user_id", "item_id"),
    hash_columns: tuple[str, str, str] = ("user_id", "item_id", "ts"),
) -> tuple[DataFrame, list[Cutoff]]:
    """The draw over rows staged with the same ``seed`` and ``hash_columns`` (see
    :func:`stage_for_split`): labelled rows of ``columns`` and the cut-offs."""
    user, item, ts = hash_columns
    row_hash = split_hash(seed, user, item, target, ts)
    cutoffs = find_cutoffs(staged, share, columns, row_hash, target)
    labelled = repair_cold_start(label_candidates(staged, cutoffs, columns, row_hash, target), keys)
    labelled = labelled.withColumn(
        "split", F.when(F.col("covered"), F.lit("holdout")).otherwise(F.lit("train"))
    )
    return labelled, cutoffs


def strata_sizes(staged: DataFrame, share: Fraction, target: str = "rating") -> DataFrame:
    """Per stratum: rating range, rows and the candidates it gives."""
    sizes = staged.groupBy("stratum").agg(
        F.min(target).alias("min_rating"),
        F.max(target).alias("max_rating"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return sizes.select(
        F.col("stratum").cast("int"), "min_rating", "max_rating", "n_rows",
        _ceil_share(F.col("n_rows"), share).alias("n_candidates"),
    )
