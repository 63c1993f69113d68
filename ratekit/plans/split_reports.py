"""Reports of the stratified train / holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.split import strata_sizes
from ratekit.plans.sql_fragments import SPLIT
from ratekit.plans.study import RatingStudy
from ratekit.sources.ratings import ENRICHED_COLUMNS


def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched rating labelled 'train' or 'holdout'.  The split is
    written once, partitioned by label: its ``split=train`` and
    ``split=holdout`` folders are the train and holdout tables, and reading
    one of them prunes the other."""
    return RatingStudy.of(spark, data_dir).labelled.select(*ENRICHED_COLUMNS, "split")


def split_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating range, size and candidate count of each stratum of the draw."""
    study = RatingStudy.of(spark, data_dir)
    return strata_sizes(study.labelled, study.share)


def holdout_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose user and item both occur among the rows kept for training."""
    labelled = RatingStudy.of(spark, data_dir).labelled
    return labelled.where(F.col("candidate") & F.col("covered")).select(*ENRICHED_COLUMNS)


def holdout_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates returned to train because their user or item would be unseen."""
    labelled = RatingStudy.of(spark, data_dir).labelled
    return labelled.where(F.col("candidate") & ~F.col("covered")).select(*ENRICHED_COLUMNS)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the split, one row per measure."""
    study = RatingStudy.of(spark, data_dir)
    labelled = study.labelled
    counts = labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("candidate").alias("candidates"),
        F.count_if(F.col("candidate") & ~F.col("covered")).alias("returned"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "holdout").alias("holdout"),
    )
    # One single-column distinct count per measure: each reads one column and
    # runs as a plain two-phase aggregate, with no row replicated per measure.
    out = counts.unpivot([], counts.columns, "measure", "n")
    for part, rows in (("train", study.train), ("holdout", study.holdout)):
        for key, name in (("user_id", "users"), ("item_id", "items")):
            distinct = rows.select(key).agg(
                F.lit(f"{part}_{name}").alias("measure"), F.count_distinct(key).alias("n")
            )
            out = out.unionByName(distinct)
    return out.select("measure", F.col("n").cast("bigint"))


def item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(item_id, title)`` pairs of the training set."""
    return RatingStudy.of(spark, data_dir).train.select("item_id", "title").distinct()


TRAIN_HOLDOUT_SPLIT_SQL = "WITH " + SPLIT + "\nSELECT * FROM split"

SPLIT_STRATA_SQL = "WITH " + SPLIT + r"""
SELECT stratum, min(rating) AS min_rating, max(rating) AS max_rating, count(*) AS n_rows,
       CAST(ceil(count(*) / 10.0) AS BIGINT) AS n_candidates
FROM labelled GROUP BY stratum
"""

HOLDOUT_COVERED_SQL = (
    "WITH " + SPLIT
    + "\nSELECT user_id, item_id, rating, ts, title, genres FROM labelled WHERE candidate AND covered"
)

HOLDOUT_COLD_ROWS_SQL = (
    "WITH " + SPLIT
    + "\nSELECT user_id, item_id, rating, ts, title, genres FROM labelled WHERE candidate AND NOT covered"
)

SPLIT_SUMMARY_SQL = "WITH " + SPLIT + r"""
SELECT 'rows' AS measure, count(*) AS n FROM labelled
UNION ALL SELECT 'candidates', count(*) FROM labelled WHERE candidate
UNION ALL SELECT 'returned', count(*) FROM labelled WHERE candidate AND NOT covered
UNION ALL SELECT 'train', count(*) FROM train
UNION ALL SELECT 'holdout', count(*) FROM holdout
UNION ALL SELECT 'train_users', count(DISTINCT user_id) FROM train
UNION ALL SELECT 'train_items', count(DISTINCT item_id) FROM train
UNION ALL SELECT 'holdout_users', count(DISTINCT user_id) FROM holdout
UNION ALL SELECT 'holdout_items', count(DISTINCT item_id) FROM holdout
"""

ITEM_TITLES_SQL = "WITH " + SPLIT + "\nSELECT DISTINCT item_id, title FROM train"
