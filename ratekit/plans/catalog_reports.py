"""Reports over the raw movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratekit.plans.sql_fragments import CATALOG_FIELDS, ITEMS
from ratekit.plans.study import RatingStudy


def parse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item table (one row per item id), written with its quarantine table."""
    study = RatingStudy.of(spark, data_dir)
    study.catalog_rejects
    return study.items


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined catalogue lines whose id cannot be read, with counts."""
    return RatingStudy.of(spark, data_dir).catalog_rejects


PARSE_CATALOG_SQL = "WITH " + ITEMS + "\nSELECT item_id, title, genres FROM items"

CATALOG_REJECTS_SQL = (
    "WITH " + CATALOG_FIELDS
    + "\nSELECT line, 'bad_id' AS reason, count(*) AS n FROM cat_fields WHERE item_id IS NULL GROUP BY line"
)
