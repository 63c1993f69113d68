"""Additive effects model: sequential shrunken group means of residuals.

For an ordered list of factors and a penalty ``lam``::

    r_0    = rating - mu                           (mu = mean rating of the fit set)
    b_k[v] = sum(r_(k-1) over rows with factor_k = v) / (count + lam)
    r_k    = r_(k-1) - b_k[factor_k]
    pred   = mu + b_1 + ... + b_K

Each stage is one grouped aggregate (partial-aggregated before its shuffle, so
a blockbuster item or a heavy user collapses map-side) and one lookup join.  A
model can carry a whole grid of penalties at once: every effect table then has
one effect column per penalty, computed in the same aggregation pass, so a
41-point sweep costs the same number of passes over the ratings as one fit.

Rows stay narrow while they are shuffled.  The first factor's effect has the
closed form ``s / (n + lam)`` for every penalty, so rows carry only its ``n``
and ``s`` and derive the per-penalty residuals inside the next aggregate.
Later lookups bring one column per penalty, but only the second factor needs a
row shuffle in practice: effect tables whose measured size is under the
session's limit for lookups (genre combinations and weeks always are, users
and items at small scale) are broadcast, and larger ones are shuffle-joined,
where adaptive execution splits skewed keys.  The training error of every
penalty comes from the last stage's group sums (``sum r^2 - 2 b s + n b^2``),
with no extra pass over the rows.

Effect tables are reliably checkpointed as they are fitted: that cuts the
lineage (each stage depends on all earlier ones) and survives executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.session import lookup_limit

FACTORS = ("item_id", "user_id", "genres", "week")
#: Factors whose NULL value is a group of its own (uncatalogued items have NULL genres).
NULL_GROUP_FACTORS = frozenset({"genres"})
#: Bytes per effect-table row besides a string key: key or length word, count, one double per penalty.
_ROW_OVERHEAD = 16


def _sum_columns(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


@dataclass
class EffectsModel:
    """``mu`` plus one effect table per factor, with one effect column per penalty.

    ``tables[f]`` has columns ``(f, n, e0, e1, ...)``.  ``closed`` holds, for the
    first factor, the narrow ``(f, n, s)`` table its effects are derived from,
    ``small`` whether each table is small enough to broadcast, and ``small_single``
    whether it is with the effects of one penalty only.
    """

    mu: float
    n_rows: int
    lams: tuple[float, ...]
    factors: tuple[str, ...]
    tables: dict[str, DataFrame]
    undefined: tuple[bool, ...]
    closed: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    small: dict[str, bool] = field(default_factory=dict)
    small_single: dict[str, bool] = field(default_factory=dict, repr=False)
    fit_sse: DataFrame | None = field(default=None, repr=False)

    # ----------------------------------------------------------------- access
    def effects(self, factor: str, index: int = 0) -> DataFrame:
        """``(factor, effect, n)`` for the penalty at ``index``."""
        return self.tables[factor].select(factor, F.col(f"e{index}").alias("effect"), "n")

    def at(self, index: int) -> "EffectsModel":
        """The single-penalty model for ``lams[index]`` (no refit)."""
        tables = {
            f: t.select(f, "n", F.col(f"e{index}").alias("e0")) for f, t in self.tables.items()
        }
        fit_sse = None
        if self.fit_sse is not None:
            fit_sse = self.fit_sse.select("n", F.col(f"sse{index}").alias("sse0"))
        return replace(
            self,
            lams=(self.lams[index],),
            tables=tables,
            undefined=(self.undefined[index],),
            small={**self.small, **self.small_single},
            fit_sse=fit_sse,
        )

    def prefix(self, k: int) -> "EffectsModel":
        """The nested model using only the first ``k`` factors (same effect values)."""
        factors = self.factors[:k]
        return replace(
            self,
            factors=factors,
            tables={f: self.tables[f] for f in factors},
            closed={f: t for f, t in self.closed.items() if f in factors},
            fit_sse=None,
        )

    def long_table(self, index: int = 0) -> DataFrame:
        """All effect tables as ``(factor, value, effect, n)`` plus a ``mu`` row."""
        spark = next(iter(self.tables.values())).sparkSession
        mu_row = spark.range(1).select(
            F.lit("mu").alias("factor"),
            F.lit(None).cast("string").alias("value"),
            F.lit(self.mu).cast("double").alias("effect"),
            F.lit(self.n_rows).cast("bigint").alias("n"),
        )
        out = mu_row
        for f in self.factors:
            out = out.unionByName(
                self.tables[f].select(
                    F.lit(f).alias("factor"),
                    F.col(f).cast("string").alias("value"),
                    F.col(f"e{index}").alias("effect"),
                    F.col("n").cast("bigint").alias("n"),
                )
            )
        return out

    # ---------------------------------------------------------------- scoring
    def lookup(self, df: DataFrame, prefix: str = "_b_") -> tuple[DataFrame, list[list[Column]], list[str]]:
        """Join every factor's effects onto ``df``.

        Returns the joined rows, per factor (in model order) the list of
        per-penalty effect expressions (NULL when the row's value has none),
        and the helper columns to drop afterwards.  A factor's penalties travel
        as one array column, so wide grids keep the row schema small enough for
        whole-stage code generation.  Shuffle joins run first, while the rows
        are narrow; the closed-form factor brings two numbers only.
        """
        order = sorted(self.factors, key=lambda f: (self.small.get(f, False), f not in self.closed))
        out = df
        terms: dict[str, list[Column]] = {}
        helpers: list[str] = []
        for f in order:
            if f in self.closed:
                n, s = f"{prefix}{f}_n", f"{prefix}{f}_s"
                right = self.closed[f].select(
                    F.col(f).alias("_key"), F.col("n").alias(n), F.col("s").alias(s)
                )
                terms[f] = [_shrunk(F.col(s), F.col(n), lam) for lam in self.lams]
                helpers += [n, s]
            else:
                name = f"{prefix}{f}"
                width = len(self.lams)
                right = self.tables[f].select(
                    F.col(f).alias("_key"),
                    F.array(*[F.col(f"e{i}") for i in range(width)]).alias(name),
                )
                terms[f] = [F.get(F.col(name), i) for i in range(width)]
                helpers.append(name)
            out = _join(out, right, f, self.small.get(f, False))
        return out, [terms[f] for f in self.factors], helpers

    def predict(self, df: DataFrame, unseen: str = "null") -> DataFrame:
        """Add ``pred{i}`` per penalty (``pred`` when there is one penalty).

        ``unseen="null"`` leaves the prediction NULL when any factor value has no
        effect (and, for a single penalty, also adds ``pred_fallback`` with missing
        effects counted as 0); ``unseen="zero"`` counts a missing effect as 0.
        Predictions are not clipped to the rating scale.  Also adds ``_missing``,
        the number of factor values of the row that have no effect.
        """
        out, per_factor, helpers = self.lookup(df)
        width = len(self.lams)
        missing = (
            _sum_columns([F.when(F.coalesce(*t).isNull(), 1).otherwise(0) for t in per_factor])
            if per_factor
            else F.lit(0)
        )
        preds = {}
        for i in range(width):
            terms = [t[i] for t in per_factor]
            zeroed = [F.coalesce(t, F.lit(0.0)) for t in terms]
            strict = F.lit(self.mu) + _sum_columns(terms) if terms else F.lit(self.mu)
            lenient = F.lit(self.mu) + _sum_columns(zeroed) if terms else F.lit(self.mu)
            name = "pred" if width == 1 else f"pred{i}"
            preds[name] = (lenient if unseen == "zero" else strict).cast("double")
            if width == 1 and unseen != "zero":
                preds["pred_fallback"] = lenient.cast("double")
        preds["_missing"] = missing
        return out.withColumns(preds).drop(*helpers)

    def rmse(self, df: DataFrame, target: str = "rating", unseen: str = "null") -> DataFrame:
        """One row: ``rmse`` (strict: NULL if any prediction is NULL or the model
        is undefined), ``n`` rows, ``n_scored`` rows with a prediction and
        ``n_unseen`` rows with a value lacking an effect.  Single-penalty models only."""
        if len(self.lams) != 1:
            raise ValueError("rmse() needs a single-penalty model; use at(i)")
        scored = self.predict(df, unseen)
        err = F.col(target) - F.col("pred")
        strict = F.when(F.count(err) == F.count(F.lit(1)), F.sqrt(F.avg(err * err)))
        if self.undefined[0]:
            strict = F.lit(None).cast("double")
        return scored.agg(
            strict.alias("rmse"),
            F.count(F.lit(1)).alias("n"),
            F.count("pred").alias("n_scored"),
            F.count_if(F.col("_missing") > 0).alias("n_unseen"),
        )

    def nested_rmse(self, df: DataFrame, target: str = "rating") -> DataFrame:
        """``(k, rmse, n, n_scored)`` of the nested models using the first ``k``
        factors, ``k = 0..K``, from a single lookup pass over ``df``.
        Single-penalty models only; RMSE is strict as in :meth:`rmse`."""
        if len(self.lams) != 1:
            raise ValueError("nested_rmse() needs a single-penalty model; use at(i)")
        out, per_factor, _ = self.lookup(df)
        aggs = [F.count(F.lit(1)).alias("n")]
        pred = F.lit(self.mu)
        for k in range(len(self.factors) + 1):
            if k:
                pred = pred + per_factor[k - 1][0]
            err = F.col(target) - pred
            value = F.when(F.count(err) == F.count(F.lit(1)), F.sqrt(F.avg(err * err)))
            if k and self.undefined[0]:
                value = F.lit(None).cast("double")
            aggs += [value.alias(f"rmse{k}"), F.count(err).alias(f"scored{k}")]
        wide = out.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    F.col(f"rmse{k}").alias("rmse"),
                    F.col("n").alias("n"),
                    F.col(f"scored{k}").alias("n_scored"),
                )
                for k in range(len(self.factors) + 1)
            ]
        )
        return wide.select(F.inline(rows))

    def rmse_grid(self, df: DataFrame | None = None, target: str = "rating") -> DataFrame:
        """``(lam, rmse)`` for every penalty: on ``df`` when given, otherwise the
        training error, read from the sums kept by the fit (no pass over rows).

        On ``df`` a row lacks a prediction where a value has no effect at any penalty
        (a penalty whose effects can be undefined is reported NULL as a whole), so
        one count of unscorable rows and one sum of squares per penalty decide
        every strict RMSE.
        """
        width = len(self.lams)
        if df is None:
            if self.fit_sse is None:
                raise ValueError("model has no training error; fit it with fit_effects")
            values = [F.sqrt(F.col(f"sse{i}") / F.col("n")) for i in range(width)]
            wide = self.fit_sse
        else:
            out, per_factor, _ = self.lookup(df)
            missing = F.count_if(F.lit(False) if not per_factor else
                                 _any([F.coalesce(*t).isNull() for t in per_factor])).alias("m")
            sq = []
            for i in range(width):
                pred = F.lit(self.mu) + (_sum_columns([t[i] for t in per_factor]) if per_factor else F.lit(0.0))
                err = F.col(target) - pred
                sq.append(F.sum(err * err).alias(f"q{i}"))
            wide = out.agg(F.count(F.lit(1)).alias("n"), missing, *sq)
            values = [F.when(F.col("m") == 0, F.sqrt(F.col(f"q{i}") / F.col("n"))) for i in range(width)]
        pairs = F.array(
            *[
                F.struct(
                    F.lit(float(lam)).alias("lam"),
                    (F.lit(None).cast("double") if self.undefined[i] else values[i]).alias("rmse"),
                )
                for i, lam in enumerate(self.lams)
            ]
        )
        return wide.select(F.inline(pairs))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _shrunk(s: Column, n: Column, lam: float) -> Column:
    """``s / (n + lam)``; NULL where the denominator is zero."""
    return F.try_divide(s, n + F.lit(lam))


def _join(df: DataFrame, right: DataFrame, factor: str, small: bool) -> DataFrame:
    """Left-join ``right`` (keyed by ``_key``) onto ``df`` by ``factor``."""
    if small:
        right = F.broadcast(right)
    if factor in NULL_GROUP_FACTORS:
        cond = df[factor].eqNullSafe(right["_key"])
    else:
        cond = df[factor] == right["_key"]
    return df.join(right, cond, "left").drop("_key")


def _materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: cuts the lineage and survives executor loss."""
    return df.checkpoint(eager=True)


def fit_effects(
    df: DataFrame,
    factors: tuple[str, ...] | list[str] = FACTORS,
    lams: tuple[float, ...] | list[float] = (0.0,),
    target: str = "rating",
    mu: float | None = None,
) -> EffectsModel:
    """Fit the sequential effects model for every penalty in ``lams`` at once.

    ``mu`` defaults to the mean target of ``df``; pass another mean to refit the
    effects on new rows around a fixed baseline.  Rows with a NULL target are
    not fitted on.  A count plus penalty of zero (a one-row group at penalty -1)
    makes that penalty's effects and RMSE NULL instead of failing.
    """
    factors = tuple(factors)
    lams = tuple(float(x) for x in lams)
    width = len(lams)
    rows = df.where(F.col(target).isNotNull()).select(
        *factors, F.col(target).cast("double").alias("_target")
    )
    zero_at = [i for i, lam in enumerate(lams) if lam < 0 and float(lam).is_integer()]
    undefined = [False] * width
    model = EffectsModel(
        mu=mu, n_rows=0, lams=lams, factors=(), tables={}, undefined=(False,) * width
    )
    cur = None
    residuals: list[Column] = []
    for k, f in enumerate(factors):
        last = k == len(factors) - 1
        if k == 0:
            # Raw sums per value need no mean, so the first pass over the rows
            # also yields mu; the residual sum is then sum(t) - n * mu, and one
            # sum serves every penalty (closed form).
            aggs = [F.count(F.lit(1)).alias("n"), F.sum("_target").alias("t")]
            if last:
                aggs.append(F.sum(F.col("_target") * F.col("_target")).alias("t2"))
            raw = _materialize(rows.groupBy(f).agg(*aggs))
            totals = [F.sum("n").alias("_rows"), F.sum("t").alias("_total")]
            model.small[f], hits, facts = _table_facts(raw, f, 2, lams, zero_at, totals)
            model.n_rows = int(facts["_rows"] or 0)
            if model.mu is None and model.n_rows:
                model.mu = facts["_total"] / model.n_rows
            mu_ = F.lit(model.mu).cast("double")
            narrow = raw.select(f, "n", (F.col("t") - F.col("n") * mu_).alias("s"),
                                *([(F.col("t2") - 2 * mu_ * F.col("t") + F.col("n") * mu_ * mu_).alias("q")]
                                  if last else []))
            table = narrow.select(
                f, "n", *[_shrunk(F.col("s"), F.col("n"), lam).alias(f"e{i}") for i, lam in enumerate(lams)]
            )
            model.closed[f] = narrow.select(f, "n", "s")
            sums = narrow.select(
                f,
                "n",
                *[F.col("s").alias(f"s{i}") for i in range(width)],
                *([F.col("q").alias(f"q{i}") for i in range(width)] if last else []),
            )
            cur = rows.select(*factors, (F.col("_target") - mu_).alias("_r"))
            residuals = [F.col("_r")] * width
        else:
            aggs = [F.count(F.lit(1)).alias("n")]
            aggs += [F.sum(r).alias(f"s{i}") for i, r in enumerate(residuals)]
            if last:
                aggs += [F.sum(r * r).alias(f"q{i}") for i, r in enumerate(residuals)]
            sums = _materialize(cur.groupBy(f).agg(*aggs))
            table = sums.select(
                f, "n", *[_shrunk(F.col(f"s{i}"), F.col("n"), lam).alias(f"e{i}") for i, lam in enumerate(lams)]
            )
            model.small[f], hits, facts = _table_facts(sums, f, width, lams, zero_at)
        model.small_single[f] = facts["_small_single"]
        for i in hits:
            undefined[i] = True
        model.tables[f] = table
        model.factors = factors[: k + 1]
        if last:
            # Sum over groups of sum((r - b)^2) = q - 2 b s + n b^2.
            e = [_shrunk(F.col(f"s{i}"), F.col("n"), lam) for i, lam in enumerate(lams)]
            model.fit_sse = sums.agg(
                F.sum("n").alias("n"),
                *[
                    F.sum(F.col(f"q{i}") - 2 * e[i] * F.col(f"s{i}") + F.col("n") * e[i] * e[i]).alias(f"sse{i}")
                    for i in range(width)
                ],
            )
        else:
            single = replace(model, factors=(f,), lams=lams)
            cur, per_factor, _ = single.lookup(cur, prefix=f"_b{k}_")
            residuals = [r - b for r, b in zip(residuals, per_factor[0])]
    model.undefined = tuple(undefined)
    return model


def table_bytes(penalties: int) -> int:
    """Bytes of a row of an effect table whose key is a number."""
    return _ROW_OVERHEAD + 8 * penalties + 8


def _table_facts(
    table: DataFrame,
    key: str,
    width: int,
    lams: tuple[float, ...],
    zero_at: list[int],
    extra: list[Column] | None = None,
) -> tuple[bool, list[int], dict]:
    """One pass over a materialized effect table: whether it fits the broadcast
    threshold (its rows times the bytes of a row, string keys measured), the penalties
    whose denominator ``n + lam`` is zero somewhere, and any ``extra`` aggregates."""
    is_string = dict(table.dtypes)[key] == "string"
    key_bytes = F.sum(F.length(key)) if is_string else F.count(F.lit(1)) * 8
    aggs = [F.count(F.lit(1)).alias("_n_rows"), key_bytes.alias("_key_bytes")]
    aggs += [F.count_if(F.col("n") + F.lit(lams[i]) == 0).alias(f"_z{i}") for i in zero_at]
    row = table.agg(*aggs, *(extra or [])).first()
    limit = lookup_limit(table.sparkSession)

    def small(columns: int) -> bool:
        size = int(row["_n_rows"]) * (_ROW_OVERHEAD + 8 * columns) + int(row["_key_bytes"] or 0)
        return 0 <= limit and size <= limit

    facts = row.asDict() | {"_small_single": small(min(width, 2))}
    return small(width), [i for i in zero_at if row[f"_z{i}"] > 0], facts


def grouped_sums(df: DataFrame, key: str, mu: float, target: str = "rating") -> DataFrame:
    """``(key, n, resid_sum)`` around ``mu``: the one aggregate behind raw and
    shrunken first-factor effects at any penalty."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(target) - F.lit(mu)).alias("resid_sum")
    )
