"""Exploration of the training set, each plot re-aimed as the table it draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators import explore, sampling, smoothing
from ratekit.plans.sql_fragments import SPLIT
from ratekit.plans.study import RatingStudy
from ratekit.sources.ratings import ENRICHED_COLUMNS

#: Genre combinations need more training ratings than this to be reported.
GENRE_MIN_COUNT = 100_000
SAMPLE_SEED = 1


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingStudy.of(spark, data_dir).train


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, NULLs and distinct values of each training column."""
    return explore.profile(_train(spark, data_dir), ENRICHED_COLUMNS)


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings and mean rating per item."""
    return explore.group_stats(_train(spark, data_dir), "item_id")


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings and mean rating per user."""
    return explore.group_stats(_train(spark, data_dir), "user_id")


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per title; items sharing a title merge, NULL is one group."""
    return explore.group_stats(_train(spark, data_dir), "title")


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-rated titles with count and mean."""
    top = explore.top_groups(explore.group_stats(_train(spark, data_dir), "title"), "title", 5)
    return top.select("rank", "title", "n", "avg_rating")


def item_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10(ratings per item)."""
    stats = explore.group_stats(_train(spark, data_dir), "item_id")
    return explore.histogram(stats.select(F.log10("n").alias("x")), "x")


def title_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of the mean rating per title."""
    return explore.histogram(explore.group_stats(_train(spark, data_dir), "title"), "avg_rating")


def user_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10(ratings per user)."""
    stats = explore.group_stats(_train(spark, data_dir), "user_id")
    return explore.histogram(stats.select(F.log10("n").alias("x")), "x")


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of the mean rating per user."""
    return explore.histogram(explore.group_stats(_train(spark, data_dir), "user_id"), "avg_rating")


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating per nearest week (no gap filling)."""
    return explore.weekly_trend(_train(spark, data_dir))


def weekly_trend_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve of the weekly means with a 95% band, at 80 grid weeks."""
    weekly = explore.weekly_trend(_train(spark, data_dir))
    return smoothing.smoothed_series(weekly, "week", "avg_rating")


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating with +/- 2 standard errors per large genre combination."""
    return explore.group_intervals(_train(spark, data_dir), "genres", min_count=GENRE_MIN_COUNT)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of 100 distinct training users."""
    return sampling.sample_keys(_train(spark, data_dir), "user_id", 100, SAMPLE_SEED)


def presence_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated cells of 100 sampled users by 100 items they rated, as a long table."""
    return sampling.presence_sample(_train(spark, data_dir), seed=SAMPLE_SEED)


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cells as a wide user-by-item matrix (1 or NULL)."""
    return sampling.presence_matrix(_train(spark, data_dir), seed=SAMPLE_SEED)


def _hist_sql(values: str) -> str:
    """Histogram statement over a CTE ``vals(x)``."""
    return values + r""",
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29.0 AS w FROM vals),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0
              ELSE least(29, greatest(0, CAST(ceil(x / b.w - 0.5 - 1e-8) AS BIGINT) - CAST(floor(b.lo / b.w + 0.5) AS BIGINT))) END AS bin
  FROM vals, b
),
grid AS (
  SELECT CAST(g.i AS INTEGER) AS bin FROM b, range(0, 30) g(i) WHERE b.hi > b.lo OR g.i = 0
)
SELECT grid.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE (floor(b.lo / b.w + 0.5) + grid.bin) * b.w END AS center,
       (SELECT count(*) FROM binned WHERE binned.bin = grid.bin) AS count
FROM grid, b
"""


DATASET_PROFILE_SQL = "WITH " + SPLIT + r"""
SELECT 'user_id' AS "column", 'bigint' AS type, count(*) AS n_rows, count(*) - count(user_id) AS n_null, count(DISTINCT user_id) AS n_distinct FROM train
UNION ALL SELECT 'item_id', 'bigint', count(*), count(*) - count(item_id), count(DISTINCT item_id) FROM train
UNION ALL SELECT 'rating', 'double', count(*), count(*) - count(rating), count(DISTINCT rating) FROM train
UNION ALL SELECT 'ts', 'bigint', count(*), count(*) - count(ts), count(DISTINCT ts) FROM train
UNION ALL SELECT 'title', 'string', count(*), count(*) - count(title), count(DISTINCT title) FROM train
UNION ALL SELECT 'genres', 'string', count(*), count(*) - count(genres), count(DISTINCT genres) FROM train
"""

ITEM_STATS_SQL = "WITH " + SPLIT + "\nSELECT item_id, count(*) AS n, avg(rating) AS avg_rating FROM train GROUP BY item_id"
USER_STATS_SQL = "WITH " + SPLIT + "\nSELECT user_id, count(*) AS n, avg(rating) AS avg_rating FROM train GROUP BY user_id"
TITLE_STATS_SQL = "WITH " + SPLIT + "\nSELECT title, count(*) AS n, avg(rating) AS avg_rating FROM train GROUP BY title"

TOP_TITLES_SQL = "WITH " + SPLIT + r""",
t AS (SELECT title, count(*) AS n, avg(rating) AS avg_rating FROM train GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY n DESC, title ASC NULLS LAST) AS INTEGER) AS rank, title, n, avg_rating
FROM t ORDER BY n DESC, title ASC NULLS LAST LIMIT 5
"""

ITEM_COUNT_HISTOGRAM_SQL = "WITH " + _hist_sql(
    SPLIT + ",\nvals AS (SELECT log10(count(*)) AS x FROM train GROUP BY item_id)"
)
TITLE_MEAN_HISTOGRAM_SQL = "WITH " + _hist_sql(
    SPLIT + ",\nvals AS (SELECT avg(rating) AS x FROM train GROUP BY title)"
)
USER_COUNT_HISTOGRAM_SQL = "WITH " + _hist_sql(
    SPLIT + ",\nvals AS (SELECT log10(count(*)) AS x FROM train GROUP BY user_id)"
)
USER_MEAN_HISTOGRAM_SQL = "WITH " + _hist_sql(
    SPLIT + ",\nvals AS (SELECT avg(rating) AS x FROM train GROUP BY user_id)"
)

WEEKLY_TREND_SQL = "WITH " + SPLIT + r"""
SELECT ts + 302400 - ((ts + 43200) % 604800 + 604800) % 604800 AS week, count(*) AS n, avg(rating) AS avg_rating
FROM train GROUP BY 1
"""

GENRE_STATS_SQL = "WITH " + SPLIT + r""",
g AS (SELECT genres, count(*) AS n, avg(rating) AS avg_rating, stddev_samp(rating) AS sd FROM train GROUP BY genres)
SELECT genres, n, avg_rating, sd, sd / sqrt(n) AS se,
       avg_rating - 2 * sd / sqrt(n) AS lower, avg_rating + 2 * sd / sqrt(n) AS upper
FROM g WHERE n > 100000
"""
