"""The unregularized effects models, their effect tables and holdout scores.

All nested models come from one four-factor fit at penalty 0: the fit is
sequential, so the first ``k`` effect tables of the full model are exactly the
``k``-factor model.  The five holdout scores are computed in one lookup pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.effects import grouped_sums
from ratekit.operators.explore import top_groups
from ratekit.plans.model_sql import ZERO_GRID, effects_cte, nested_rmse_sql, scored_cte
from ratekit.plans.sql_fragments import SPLIT
from ratekit.plans.study import RatingStudy

MODEL_LABELS = [
    "Naive Bayes",
    "Movie Bias",
    "Movie + User Bias",
    "Movie + User + Genre Bias",
    "Movie + User + Genre + Time Bias",
]
#: Places the effect is rounded to before ranking, so float noise cannot break ties.
RANK_DECIMALS = 9


def _study(spark: SparkSession, data_dir: str) -> RatingStudy:
    return RatingStudy.of(spark, data_dir)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and the number of training rows."""
    return _study(spark, data_dir).train.agg(
        F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")
    )


def _nested_rmse(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    study = _study(spark, data_dir)
    return study.model().prefix(k).rmse(study.holdout_features).select("rmse", "n", "n_scored")


def rmse_mean_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of predicting the training mean."""
    return _nested_rmse(spark, data_dir, 0)


def rmse_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of mean plus item effects."""
    return _nested_rmse(spark, data_dir, 1)


def rmse_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of mean plus item and user effects."""
    return _nested_rmse(spark, data_dir, 2)


def rmse_item_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of mean plus item, user and genre-combination effects."""
    return _nested_rmse(spark, data_dir, 3)


def rmse_all_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the four-effect model at penalty 0."""
    return _nested_rmse(spark, data_dir, 4)


def rmse_all_effects_unseen_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the four-effect model with unseen values contributing 0."""
    study = _study(spark, data_dir)
    return study.model().rmse(study.holdout_features, unseen="zero").select("rmse", "n", "n_unseen")


def _effects(spark: SparkSession, data_dir: str, factor: str) -> DataFrame:
    return _study(spark, data_dir).model().effects(factor)


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual per item after removing the training mean."""
    return _effects(spark, data_dir, "item_id")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """User effects net of item effects."""
    return _effects(spark, data_dir, "user_id")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-combination effects net of item and user effects."""
    return _effects(spark, data_dir, "genres")


def week_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week effects net of item, user and genre effects."""
    return _effects(spark, data_dir, "week")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped four-effect prediction for every holdout row."""
    study = _study(spark, data_dir)
    return study.model().predict(study.holdout_features).select(
        "user_id", "item_id", "rating", "ts", "pred"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the five nested unregularized models."""
    study = _study(spark, data_dir)
    nested = study.model().nested_rmse(study.holdout_features)
    labels = F.element_at(F.array(*[F.lit(x) for x in MODEL_LABELS]), F.col("k") + 1)
    return nested.select(
        (F.col("k") + 1).cast("int").alias("step"), labels.alias("model"), "rmse"
    )


def item_effects_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item effects shrunk with penalty 1."""
    return _study(spark, data_dir).model((1.0,), ("item_id",)).effects("item_id")


def shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against shrunken (penalty 1) item effect, from one grouped aggregate."""
    study = _study(spark, data_dir)
    sums = grouped_sums(study.train, "item_id", study.mu)
    return sums.select(
        "item_id",
        "n",
        F.sqrt("n").alias("sqrt_n"),
        (F.col("resid_sum") / F.col("n")).alias("raw"),
        (F.col("resid_sum") / (F.col("n") + 1)).alias("regularized"),
    )


def _top_effects(study: RatingStudy, effects: DataFrame) -> DataFrame:
    ranked = top_groups(
        effects.withColumn("_key", F.round("effect", RANK_DECIMALS)), "item_id", 10, by="_key"
    )
    # At most ten ids, so broadcasting them is bounded; only their rows are read for titles.
    ids = F.broadcast(ranked.select("item_id"))
    titles = study.items.join(ids, "item_id", "left_semi").select("item_id", "title")
    return ranked.join(titles, "item_id", "left").select(
        "rank", "item_id", "title", "effect", "n"
    )


def top_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest unregularized item effects, with title and count."""
    study = _study(spark, data_dir)
    return _top_effects(study, study.model().effects("item_id"))


def top_item_effects_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest item effects at penalty 1, with title and count."""
    study = _study(spark, data_dir)
    return _top_effects(study, study.model((1.0,), ("item_id",)).effects("item_id"))


GLOBAL_MEAN_SQL = "WITH " + SPLIT + "\nSELECT avg(rating) AS mu, count(*) AS n FROM train"
RMSE_MEAN_ONLY_SQL = nested_rmse_sql(0)
RMSE_ITEM_SQL = nested_rmse_sql(1)
RMSE_ITEM_USER_SQL = nested_rmse_sql(2)
RMSE_ITEM_USER_GENRE_SQL = nested_rmse_sql(3)
RMSE_ALL_EFFECTS_SQL = nested_rmse_sql(4)

RMSE_ALL_EFFECTS_UNSEEN_ZERO_SQL = ("WITH " + effects_cte(ZERO_GRID) + scored_cte() + """
SELECT sqrt(avg((rating - p_fallback) * (rating - p_fallback))) AS rmse, count(*) AS n,
       count(*) - count(p4) AS n_unseen FROM scored""")

_ZERO_FIT = "WITH " + effects_cte(ZERO_GRID)
ITEM_EFFECTS_SQL = _ZERO_FIT + "\nSELECT item_id, b AS effect, n FROM b_item"
USER_EFFECTS_SQL = _ZERO_FIT + "\nSELECT user_id, b AS effect, n FROM b_user"
GENRE_EFFECTS_SQL = _ZERO_FIT + "\nSELECT genres, b AS effect, n FROM b_genre"
WEEK_EFFECTS_SQL = _ZERO_FIT + "\nSELECT week, b AS effect, n FROM b_week"

PREDICT_HOLDOUT_SQL = ("WITH " + effects_cte(ZERO_GRID) + scored_cte()
                       + "\nSELECT user_id, item_id, rating, ts, p4 AS pred FROM scored")

MODEL_COMPARISON_SQL = ("WITH " + effects_cte(ZERO_GRID) + scored_cte() + """,
r AS (
  SELECT """ + ", ".join(
    f"CASE WHEN count(p{k}) = count(*) THEN sqrt(avg((rating - p{k}) * (rating - p{k}))) END AS r{k}"
    for k in range(5)) + """ FROM scored
)
""" + "\nUNION ALL ".join(
    f"SELECT {k + 1} AS step, '{label}' AS model, r{k} AS rmse FROM r"
    for k, label in enumerate(MODEL_LABELS)))

_SHRINK = "WITH " + SPLIT + """,
m AS (SELECT avg(rating) AS mu FROM train),
s AS (SELECT item_id, count(*) AS n, sum(rating - mu) AS resid FROM train CROSS JOIN m GROUP BY item_id)"""

ITEM_EFFECTS_REGULARIZED_SQL = _SHRINK + "\nSELECT item_id, resid / (n + 1) AS effect, n FROM s"

SHRINKAGE_COMPARISON_SQL = _SHRINK + """
SELECT item_id, n, sqrt(n) AS sqrt_n, resid / n AS raw, resid / (n + 1) AS regularized FROM s"""

_TOP = """,
titles AS (SELECT DISTINCT item_id, title FROM train),
top_ranked AS (
  SELECT e.item_id, t.title, e.effect, e.n,
         row_number() OVER (ORDER BY round(e.effect, 9) DESC, e.item_id) AS rank
  FROM e LEFT JOIN titles t ON e.item_id = t.item_id
)
SELECT CAST(rank AS INTEGER) AS rank, item_id, title, effect, n FROM top_ranked WHERE rank <= 10"""

TOP_ITEM_EFFECTS_SQL = _SHRINK + ",\ne AS (SELECT item_id, resid / n AS effect, n FROM s)" + _TOP
TOP_ITEM_EFFECTS_REGULARIZED_SQL = (
    _SHRINK + ",\ne AS (SELECT item_id, resid / (n + 1) AS effect, n FROM s)" + _TOP
)

