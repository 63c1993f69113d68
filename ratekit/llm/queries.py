"""Each corpus job over the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratekit.llm import decontamination, extraction, licenses, mixing, packing, privacy, search, substrings, suffixes, toxicity
from ratekit.llm.near_duplicates import group_near_duplicates


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What string deduplication takes out of each document."""
    return suffixes.string_report(_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document states or quotes."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return privacy.personal_data_report(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage deduplication takes out of each document."""
    return substrings.passage_report(_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten greatest products of every hundredth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return search.top_products(vectors.where("vec_id % 100 = 0"), vectors, 10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return group_near_duplicates(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extraction.page_report(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.packing_report(_table(spark, data_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))
