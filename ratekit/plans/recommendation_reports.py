"""What the model is for: recommendations, and how well it would have served
past users by activity and by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.backtest import score_by_year
from ratekit.operators.recommend import recommend
from ratekit.operators.timeline import utc_day
from ratekit.plans import feed_reports
from ratekit.plans.feed_reports import MERGE_FEED_INTO_HISTORY_SQL, REFIT_ON_MERGED_HISTORY_SQL
from ratekit.plans.history_reports import ENRICH_RATINGS_SQL
from ratekit.plans.catalog_reports import PARSE_CATALOG_SQL
from ratekit.plans.model_sql import second_zero_fit, tuned_cte
from ratekit.plans.study import RatingStudy
from ratekit.sources.ratings import valid_ratings


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly job: bad feed lines to quarantine, the feed merged into the history,
    the model refitted, and each user's ten best unrated items written as a table."""
    study = RatingStudy.of(spark, data_dir)

    def build():
        feed_reports.feed_rejects(spark, data_dir)
        feed_reports.refit_on_merged_history(spark, data_dir)
        rows = valid_ratings(feed_reports.merged_history(study))
        return study.write("recommendations", recommend(rows, study.items, feed_reports.merged_model(study)))

    return study._once("recommendations", build)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rank: users with later feed events who were recommended an item from the
    history alone, how many of them then rated it, and their mean rating."""
    study = RatingStudy.of(spark, data_dir)
    given = recommend(study.enriched, study.items, study.refit("history", study.enriched))
    later = study.feed_events.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("rating").alias("total")
    )
    judged = given.join(later.select("user_id").distinct(), "user_id", "left_semi")
    return judged.join(later, ["user_id", "item_id"], "left").groupBy("rank").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count("events").alias("n_hits"),
        (F.sum("total") / F.sum("events")).alias("avg_rating"),
    )


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the tuned and the unpenalized model per band of training
    ratings per user (1 to 9, 10 to 99, ...): where shrinkage helps."""
    study = RatingStudy.of(spark, data_dir)
    tuned = study.tuned_model()
    plain = study.model().predict(study.holdout_features).withColumnRenamed("pred", "_plain")
    scored = tuned.predict(plain.drop("pred_fallback", "_missing"))
    both = F.col("pred").isNotNull() & F.col("_plain").isNotNull()
    error = {c: F.sum(F.when(both, (F.col("rating") - F.col(c)) ** 2)).alias(f"{c}_sq") for c in ("pred", "_plain")}
    users = scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(both).alias("scored"), *error.values())
    activity = tuned.effects("user_id").select("user_id", F.col("n").alias("activity"))
    digits = F.length(F.col("activity").cast("string"))
    band = F.rpad(F.lit("1"), digits, "0").cast("bigint")
    n_scored = F.sum("scored")
    return users.join(activity, "user_id").groupBy(band.alias("band_from")).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("rows").alias("n"),
        n_scored.alias("n_scored"),
        F.sqrt(F.sum("pred_sq") / F.nullif(n_scored, F.lit(0))).alias("rmse"),
        F.sqrt(F.sum("_plain_sq") / F.nullif(n_scored, F.lit(0))).alias("rmse_unpenalized"),
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year but the first: the model (penalty 1, no week effects) fitted on all
    earlier ratings and scored on that year's, as production would have seen it."""
    rows = RatingStudy.of(spark, data_dir).enriched.withColumn("year", F.year(utc_day()))
    return score_by_year(rows, ("item_id", "user_id", "genres"))


_RECOMMENDED = r""",
candidates AS (
  SELECT i.item_id, i.title, bi.effect + bg.effect AS value
  FROM catalogue i JOIN model bi ON bi.factor = 'item_id' AND bi.value = CAST(i.item_id AS VARCHAR)
  JOIN model bg ON bg.factor = 'genres' AND bg.value IS NOT DISTINCT FROM i.genres
),
recommended AS (
  SELECT u.user_id, c.item_id, c.title, (SELECT effect FROM model WHERE factor = 'mu') + c.value + bu.effect AS score,
         row_number() OVER (PARTITION BY u.user_id ORDER BY round(c.value, 9) DESC, c.item_id) AS rank
  FROM (SELECT DISTINCT user_id FROM fitted) u CROSS JOIN candidates c
  JOIN model bu ON bu.factor = 'user_id' AND bu.value = CAST(u.user_id AS VARCHAR)
  ANTI JOIN fitted f ON f.user_id = u.user_id AND f.item_id = c.item_id
  QUALIFY rank <= 10
)
"""

RECOMMENDATION_JOB_SQL = f"""WITH model AS MATERIALIZED ({REFIT_ON_MERGED_HISTORY_SQL}),
catalogue AS ({PARSE_CATALOG_SQL}),
fitted AS MATERIALIZED (
  SELECT * FROM ({MERGE_FEED_INTO_HISTORY_SQL}) WHERE rating BETWEEN 0.5 AND 5 AND ts IS NOT NULL
)""" + _RECOMMENDED + "SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, title, score FROM recommended"

RMSE_BY_USER_ACTIVITY_SQL = tuned_cte() + second_zero_fit() + r""",
activity AS (SELECT user_id, count(*) AS activity FROM train GROUP BY user_id),
tuned AS (SELECT DISTINCT user_id, item_id, ts, p4 AS tuned FROM t_scored),
both_scored AS (
  SELECT z.user_id, z.rating, CASE WHEN z.p4 IS NOT NULL THEN t.tuned END AS tuned,
         CASE WHEN t.tuned IS NOT NULL THEN z.p4 END AS plain, 10 ** floor(log10(a.activity)) AS band
  FROM z_scored z JOIN tuned t USING (user_id, item_id, ts) JOIN activity a USING (user_id)
)
SELECT CAST(band AS BIGINT) AS band_from, count(DISTINCT user_id) AS n_users, count(*) AS n, count(tuned) AS n_scored,
       sqrt(avg((rating - tuned) ** 2)) AS rmse, sqrt(avg((rating - plain) ** 2)) AS rmse_unpenalized
FROM both_scored GROUP BY band
"""

YEARLY_BACKTEST_SQL = f"""WITH x AS MATERIALIZED (
  SELECT *, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year FROM ({ENRICH_RATINGS_SQL})
),""" + r"""
cut AS (SELECT DISTINCT year AS y FROM x WHERE year > (SELECT min(year) FROM x)),
f AS MATERIALIZED (SELECT cut.y, x.* FROM x JOIN cut ON x.year < cut.y),
m AS (SELECT y, avg(rating) AS mu, count(*) AS n_train FROM f GROUP BY y),
i AS (SELECT y, item_id, sum(rating - mu) / (count(*) + 1) AS b FROM f JOIN m USING (y) GROUP BY y, item_id),
u AS (
  SELECT y, user_id, sum(rating - mu - i.b) / (count(*) + 1) AS b
  FROM f JOIN m USING (y) JOIN i USING (y, item_id) GROUP BY y, user_id
),
g AS (
  SELECT y, genres, sum(rating - mu - i.b - u.b) / (count(*) + 1) AS b
  FROM f JOIN m USING (y) JOIN i USING (y, item_id) JOIN u USING (y, user_id) GROUP BY y, genres
)
SELECT x.year, any_value(n_train) AS n_train, count(*) AS n, count(*) FILTER (WHERE i.b IS NULL OR u.b IS NULL) AS n_cold,
       sqrt(avg((rating - mu - coalesce(i.b, 0) - coalesce(u.b, 0) - coalesce(g.b, 0)) ** 2)) AS rmse,
       sqrt(avg((rating - mu) ** 2)) AS rmse_mean_only
FROM x JOIN m ON m.y = x.year LEFT JOIN i ON i.y = x.year AND i.item_id = x.item_id
LEFT JOIN u ON u.y = x.year AND u.user_id = x.user_id
LEFT JOIN g ON g.y = x.year AND g.genres IS NOT DISTINCT FROM x.genres
GROUP BY x.year
"""
