"""Reports over the rating history: validation, enrichment and cut points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.columns import is_valid_rating
from ratekit.operators.split import QUARTILE_PROBS
from ratekit.plans.sql_fragments import ENRICHED, ITEMS
from ratekit.plans.study import RatingStudy
from ratekit.sources import ratings as ratings_src

#: Relative rank error allowed by the approximate quartiles (well inside 0.001).
APPROX_ACCURACY = 10_000


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with title and genres; written as the enriched table."""
    return RatingStudy.of(spark, data_dir).enriched


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings plus ``date`` (UTC timestamp) and ``week`` (nearest Sunday)."""
    return ratings_src.with_time_columns(RatingStudy.of(spark, data_dir).enriched)


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts of the raw rating history, written as a report table."""
    study = RatingStudy.of(spark, data_dir)
    return study._once(
        "quality_report",
        lambda: study.write("quality_report", ratings_src.quality_report(study.ratings, study.items)),
    )


def orphan_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items missing from the catalogue, with counts and time range."""
    study = RatingStudy.of(spark, data_dir)
    return ratings_src.orphan_item_ratings(study.ratings, study.items)


def rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, quartiles and maximum of valid ratings: ``(p, value)``."""
    valid = RatingStudy.of(spark, data_dir).ratings.where(is_valid_rating())
    probs = F.array(*[F.lit(p) for p in QUARTILE_PROBS])
    q = valid.agg(F.percentile("rating", probs).alias("q"))
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("value"))))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles in one cheap pass with a mergeable quantile sketch; the ends are
    the exact minimum and maximum."""
    valid = RatingStudy.of(spark, data_dir).ratings.where(is_valid_rating())
    mids = F.percentile_approx("rating", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), APPROX_ACCURACY)
    q = valid.agg(F.min("rating").alias("lo"), mids.alias("mid"), F.max("rating").alias("hi"))
    values = F.concat(F.array("lo"), F.col("mid"), F.array("hi"))
    probs = F.array(*[F.lit(p) for p in QUARTILE_PROBS])
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), values.alias("value"))))


ENRICH_RATINGS_SQL = "WITH " + ENRICHED + "\nSELECT user_id, item_id, rating, ts, title, genres FROM enriched"

MODEL_INPUT_SQL = (
    "WITH " + ENRICHED
    + "\nSELECT user_id, item_id, rating, ts, title, genres, make_timestamp(ts * 1000000) AS date,"
    + " ts + 302400 - ((ts + 43200) % 604800 + 604800) % 604800 AS week FROM enriched"
)

RATINGS_QUALITY_REPORT_SQL = "WITH " + ITEMS + r""",
valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL
),
distinct_rows AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)
SELECT 'rows' AS "check", count(*) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM ratings
  WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5 OR floor(rating * 2) <> rating * 2)
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM distinct_rows)
UNION ALL SELECT 'uncatalogued', count(*) FROM ratings r
  WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.item_id = r.item_id)
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'rerated_pairs', count(*) FROM (
  SELECT user_id, item_id FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM valid)
  GROUP BY user_id, item_id HAVING count(*) > 1)
"""

ORPHAN_ITEM_RATINGS_SQL = "WITH " + ENRICHED + r"""
SELECT v.item_id, count(*) AS n_ratings, count(DISTINCT v.user_id) AS n_users,
       min(v.ts) AS first_ts, max(v.ts) AS last_ts
FROM valid v WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.item_id = v.item_id)
GROUP BY v.item_id
"""

RATING_QUARTILES_SQL = r"""
WITH valid AS (
  SELECT rating FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL
)
SELECT 0.0 AS p, min(rating) AS value FROM valid
UNION ALL SELECT 0.25, quantile_cont(rating, 0.25) FROM valid
UNION ALL SELECT 0.5, quantile_cont(rating, 0.5) FROM valid
UNION ALL SELECT 0.75, quantile_cont(rating, 0.75) FROM valid
UNION ALL SELECT 1.0, max(rating) FROM valid
"""
