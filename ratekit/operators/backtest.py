"""Scoring every year by a model of all years before it.

The models of all years are fitted side by side.  A rating stays one row: what the models leave unexplained of it
is summed into one column a year, and an effect is an array with one entry a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_by_year(rows: DataFrame, factors: tuple[str, ...], lam: float = 1.0) -> DataFrame:
    """``(year, n_train, n, n_cold, rmse, rmse_mean_only)`` for each year of ``rows`` but the first.

    ``rows`` has rating, year and the factors.  Effects are shrunken means, fitted in the order of ``factors``; NULL is a
    value like others, and one not seen before counts 0.  Rows whose first or second factor was not seen are cold.
    """
    counts = rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("rating").alias("total")).orderBy("year").collect()  # a few dozen at most
    years = [r.year for r in counts[1:]]
    n_train = [sum(r.n for r in counts if r.year < y) for y in years]
    means = [sum(r.total for r in counts if r.year < y) / n for y, n in zip(years, n_train)]
    if not years:
        return rows.sparkSession.createDataFrame([], "year int, n_train long, n long, n_cold long, rmse double, rmse_mean_only double")

    known = rows.select("rating", "year", *factors)
    for k, factor in enumerate(factors):
        explained = [F.lit(mu) + sum((F.coalesce(F.col(f"_b{j}")[i], F.lit(0.0)) for j in range(k)), F.lit(0.0)) for i, mu in enumerate(means)]
        sums = [F.sum(F.when(F.col("year") < y, F.col("rating") - explained[i])).alias(f"_s{i}") for i, y in enumerate(years)]
        seen = [F.count_if(F.col("year") < y).alias(f"_n{i}") for i, y in enumerate(years)]
        effect = [F.col(f"_s{i}") / (F.col(f"_n{i}") + lam) for i in range(len(years))]  # NULL before the value's first rating
        effects = known.groupBy(factor).agg(*sums, *seen).select(F.col(factor).alias("_key"), F.array(*effect).alias(f"_b{k}")).checkpoint()
        known = known.join(effects, F.col(factor).eqNullSafe(F.col("_key"))).drop("_key")

    at = F.array_position(F.array(*map(F.lit, years)), F.col("year")).cast("int") - 1
    scored = known.where(F.col("year") > counts[0].year).withColumn("_at", at).withColumn("_mu", F.array(*map(F.lit, means))[F.col("_at")])
    effect = [F.col(f"_b{k}")[F.col("_at")] for k in range(len(factors))]
    pred = sum((F.coalesce(b, F.lit(0.0)) for b in effect), F.col("_mu"))
    return scored.groupBy("year").agg(
        F.array(*map(F.lit, n_train))[F.first("_at")].cast("long").alias("n_train"),
        F.count("*").alias("n"),
        F.count_if(effect[0].isNull() | effect[1].isNull()).alias("n_cold"),
        F.sqrt(F.avg((F.col("rating") - pred) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - F.col("_mu")) ** 2)).alias("rmse_mean_only"),
    )
