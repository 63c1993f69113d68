"""The whole rating report as one job: raw catalogue and rating history to a
written split, fitted and tuned models, and the results table of RMSEs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratekit.plans import history_reports, tuning_reports
from ratekit.plans.study import RatingStudy


def run_report(study: RatingStudy) -> DataFrame:
    """Run every step, writing each intermediate table below the study's folder:

    1. parse the catalogue and quarantine bad lines (``items``, ``catalog_rejects``);
    2. validate the rating history (``quality_report``) and enrich valid rows;
    3. draw the split and write it partitioned into ``train`` and ``holdout``;
    4. fit, sweep and tune; write ``regularized_effects`` and ``best_lambda``;
    5. write and return the ``results`` table.

    Every step is deterministic (hash-ordered draw, exact aggregates), so a rerun
    on the same input writes the same rows.
    """
    spark = study.spark
    study.items
    study.catalog_rejects
    history_reports.ratings_quality_report(spark, study.data_dir)
    study.train
    study.holdout
    tuning_reports.regularized_effects(spark, study.data_dir)
    study._once(
        "best_lambda_table",
        lambda: study.write("best_lambda", tuning_reports.best_lambda(spark, study.data_dir)),
    )
    return tuning_reports.model_comparison_full(spark, study.data_dir)


def rating_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table of the full report over the tables in ``data_dir``."""
    return run_report(RatingStudy.of(spark, data_dir))
