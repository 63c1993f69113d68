"""Loading the rating feed, merging it into the history, and monitoring the
trained model on the new events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.columns import nearest_week
from ratekit.operators.effects import EffectsModel
from ratekit.operators.history import current_ratings as current_view
from ratekit.operators.history import merge_events
from ratekit.plans.model_sql import fine_curve_cte, refit_part, tuned_cte
from ratekit.plans.sql_fragments import FEED_CLASSIFIED, SPLIT_FEATURES
from ratekit.plans.study import RatingStudy
from ratekit.sources import feed as feed_src
from ratekit.sources.ratings import enrich_ratings


def _study(spark: SparkSession, data_dir: str) -> RatingStudy:
    return RatingStudy.of(spark, data_dir)


def parse_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every well-formed feed line, with arrival time and drop
    file; malformed lines go to the quarantine table."""
    study = _study(spark, data_dir)
    _quarantine(study)
    return feed_src.parse_feed(study.feed)


def _quarantine(study: RatingStudy) -> DataFrame:
    return study._once(
        "feed_rejects", lambda: study.write("feed_rejects", feed_src.feed_rejects(study.feed))
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: malformed rows with the first rule each breaks."""
    return _quarantine(_study(spark, data_dir))


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file: lines, parsed, rejected, redelivered and late."""
    return feed_src.file_report(_study(spark, data_dir).feed)


def dedup_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed event once, at its first arrival."""
    return _study(spark, data_dir).feed_events


def merged_history(study: RatingStudy) -> DataFrame:
    """History plus new feed events, written once."""
    return study._once(
        "merged_history",
        lambda: study.write("merged_history", merge_events(study.ratings, study.feed_events)),
    )


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with the feed's new events appended (idempotent), written."""
    return merged_history(_study(spark, data_dir))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per user and item after the merge, written as a keyed table."""
    study = _study(spark, data_dir)
    return study._once(
        "current_ratings",
        lambda: study.write(
            "current_ratings",
            current_view(merged_history(study)).repartition("user_id", "item_id"),
        ),
    )


def scored_feed(study: RatingStudy, events: DataFrame) -> DataFrame:
    """Feed events with genres and week, scored by the tuned model: ``pred``
    (NULL when a value has no effect) and ``pred_fallback`` (missing effects
    count as 0), in one lookup pass."""
    features = events.join(study.items.select("item_id", "genres"), "item_id", "left").withColumn(
        "week", nearest_week("ts")
    )
    return study.tuned_model().predict(features)


def feed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feed event scored strictly and with unseen effects as 0."""
    study = _study(spark, data_dir)
    return scored_feed(study, study.feed_events).select(
        "user_id", "item_id", "rating", "ts", "pred", "pred_fallback"
    )


def feed_rmse_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the tuned model per event week of the feed."""
    study = _study(spark, data_dir)
    scored = scored_feed(study, study.feed_events)
    err_f = F.col("rating") - F.col("pred_fallback")
    err = F.col("rating") - F.col("pred")
    return scored.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("pred").alias("n_scored"),
        F.sqrt(F.avg(err_f * err_f)).alias("rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse_scored"),
    )


def feed_cold_start_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events the trained model cannot fully score, by cause."""
    study = _study(spark, data_dir)
    # The fitted model's effect tables hold exactly the values seen in train,
    # already materialized and measured, so no pass over train is needed.
    model = study.model()
    events = study.feed_events.join(
        study.items.select("item_id", "genres"), "item_id", "left"
    ).withColumn("week", nearest_week("ts"))
    flagged = events
    causes = {"user_id": "new_user", "item_id": "new_item", "genres": "new_genres", "week": "new_week"}
    for key, cause in causes.items():
        seen = model.tables[key].select(F.col(key).alias("_k"), F.lit(True).alias(f"_seen_{key}"))
        if model.small.get(key, False):
            seen = F.broadcast(seen)
        cond = flagged[key].eqNullSafe(seen["_k"]) if key == "genres" else flagged[key] == seen["_k"]
        flagged = flagged.join(seen, cond, "left").drop("_k")
    new = {cause: F.col(f"_seen_{key}").isNull() for key, cause in causes.items()}
    any_new = new["new_user"] | new["new_item"] | new["new_genres"] | new["new_week"]
    counts = flagged.agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(c).alias(name) for name, c in new.items()],
        F.count_if(~any_new).alias("scorable"),
    )
    return counts.unpivot([], counts.columns, "cause", "n").select("cause", F.col("n").cast("bigint"))


def refit_on_merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four effects refitted with the tuned penalty on all valid history and
    feed ratings; the refreshed model table is written."""
    study = _study(spark, data_dir)

    return study._once(
        "refreshed_model", lambda: study.write("refreshed_model", merged_model(study).long_table())
    )


def merged_model(study: RatingStudy) -> EffectsModel:
    """The tuned model refitted on all valid ratings of history and feed."""
    return study.refit("merged", enrich_ratings(merged_history(study), study.items))


PARSE_RATING_FEED_SQL = "WITH " + FEED_CLASSIFIED + "\nSELECT * FROM feed_parsed"

FEED_REJECTS_SQL = ("WITH " + FEED_CLASSIFIED
                    + "\nSELECT stripped AS line, arrived_at, source_file, reason FROM feed_c WHERE reason IS NOT NULL")

FEED_FILE_REPORT_SQL = "WITH " + FEED_CLASSIFIED + r""",
ordered AS (
  SELECT source_file, row_number() OVER (PARTITION BY user_id, item_id, rating, ts
                                         ORDER BY arrived_at, source_file) AS copy_no
  FROM feed_parsed
),
redelivered AS (SELECT source_file, count(*) AS n FROM ordered WHERE copy_no > 1 GROUP BY source_file)
SELECT c.source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS parsed,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       coalesce(any_value(r.n), 0) AS redelivered,
       count(*) FILTER (WHERE reason IS NULL AND arrived_at > to_timestamp(ts + 86400)) AS late
FROM feed_c c LEFT JOIN redelivered r ON c.source_file = r.source_file
GROUP BY c.source_file
"""

DEDUP_FEED_EVENTS_SQL = "WITH " + FEED_CLASSIFIED + "\nSELECT * FROM feed_events"

_MERGED = FEED_CLASSIFIED + r""",
merged AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  UNION ALL
  SELECT e.user_id, e.item_id, e.rating, e.ts FROM feed_events e
  WHERE NOT EXISTS (SELECT 1 FROM ratings h WHERE h.user_id = e.user_id AND h.item_id = e.item_id
                    AND h.rating = e.rating AND h.ts = e.ts)
)"""

MERGE_FEED_INTO_HISTORY_SQL = "WITH " + _MERGED + "\nSELECT * FROM merged"

CURRENT_RATINGS_SQL = "WITH " + _MERGED + r""",
ev AS (
  SELECT DISTINCT user_id, item_id, rating, ts FROM merged
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL
)
SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_ratings
FROM ev GROUP BY user_id, item_id
"""

_TUNED_FEED = tuned_cte() + "," + FEED_CLASSIFIED + r""",
feed_x AS (
  SELECT e.user_id, e.item_id, e.rating, e.ts, i.genres,
         e.ts + 302400 - ((e.ts + 43200) % 604800 + 604800) % 604800 AS week
  FROM feed_events e LEFT JOIN items i ON e.item_id = i.item_id
),
feed_scored AS (
  SELECT x.*, t_m.mu + bi.b + bu.b + bg.b + bw.b AS pred,
         t_m.mu + coalesce(bi.b, 0) + coalesce(bu.b, 0) + coalesce(bg.b, 0) + coalesce(bw.b, 0) AS pred_fallback
  FROM feed_x x CROSS JOIN best g CROSS JOIN t_m
  LEFT JOIN t_b_item bi ON bi.lam = g.lam AND bi.item_id = x.item_id
  LEFT JOIN t_b_user bu ON bu.lam = g.lam AND bu.user_id = x.user_id
  LEFT JOIN t_b_genre bg ON bg.lam = g.lam AND bg.genres IS NOT DISTINCT FROM x.genres
  LEFT JOIN t_b_week bw ON bw.lam = g.lam AND bw.week = x.week
)"""

FEED_PREDICTIONS_SQL = _TUNED_FEED + "\nSELECT user_id, item_id, rating, ts, pred, pred_fallback FROM feed_scored"

FEED_RMSE_BY_WEEK_SQL = _TUNED_FEED + r"""
SELECT week, count(*) AS n, count(pred) AS n_scored,
       sqrt(avg((rating - pred_fallback) * (rating - pred_fallback))) AS rmse,
       sqrt(avg((rating - pred) * (rating - pred))) AS rmse_scored
FROM feed_scored GROUP BY week
"""

FEED_COLD_START_SUMMARY_SQL = "WITH " + SPLIT_FEATURES + "," + FEED_CLASSIFIED + r""",
x AS (
  SELECT e.user_id, e.item_id, i.genres,
         e.ts + 302400 - ((e.ts + 43200) % 604800 + 604800) % 604800 AS week
  FROM feed_events e LEFT JOIN items i ON e.item_id = i.item_id
),
flags AS (
  SELECT user_id NOT IN (SELECT user_id FROM train_f) AS nu,
         item_id NOT IN (SELECT item_id FROM train_f) AS ni,
         NOT EXISTS (SELECT 1 FROM train_f t WHERE t.genres IS NOT DISTINCT FROM x.genres) AS ng,
         week NOT IN (SELECT week FROM train_f) AS nw
  FROM x
)
SELECT 'events' AS cause, count(*) AS n FROM flags
UNION ALL SELECT 'new_user', count(*) FILTER (WHERE nu) FROM flags
UNION ALL SELECT 'new_item', count(*) FILTER (WHERE ni) FROM flags
UNION ALL SELECT 'new_genres', count(*) FILTER (WHERE ng) FROM flags
UNION ALL SELECT 'new_week', count(*) FILTER (WHERE nw) FROM flags
UNION ALL SELECT 'scorable', count(*) FILTER (WHERE NOT (nu OR ni OR ng OR nw)) FROM flags
"""

_MERGED_FIT = _MERGED + r""",
merged_f AS (
  SELECT v.user_id, v.item_id, v.rating, v.ts, i.title, i.genres,
         v.ts + 302400 - ((v.ts + 43200) % 604800 + 604800) % 604800 AS week
  FROM merged v LEFT JOIN items i ON v.item_id = i.item_id
  WHERE v.rating IS NOT NULL AND v.rating >= 0.5 AND v.rating <= 5 AND v.ts IS NOT NULL
)"""

REFIT_ON_MERGED_HISTORY_SQL = (
    fine_curve_cte("train") + "," + _MERGED_FIT + r""",
best AS (SELECT lam FROM curve WHERE rmse IS NOT NULL AND NOT isnan(rmse) ORDER BY rmse, lam LIMIT 1)"""
    + refit_part("merged_f", "g_") + r"""
SELECT 'mu' AS factor, CAST(NULL AS VARCHAR) AS value, mu AS effect, n_rows AS n FROM g_m
UNION ALL SELECT 'item_id', CAST(item_id AS VARCHAR), b, n FROM g_b_item
UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), b, n FROM g_b_user
UNION ALL SELECT 'genres', genres, b, n FROM g_b_genre
UNION ALL SELECT 'week', CAST(week AS VARCHAR), b, n FROM g_b_week"""
)
