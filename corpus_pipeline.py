"""From raw documents to packed training sequences.

Toxic documents go, one document of each class of near duplicates stays, documents that repeat
benchmark passages go, personal data is masked, and what is left is packed.

Every stage takes tables of any size, empty ones too, and keeps all columns, whatever their names.  A
NULL text counts as empty and stays; rows without a doc_id are documents like others.  Of exact copies one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm.decontamination import find_test_passages, is_contaminated
from ratekit.llm.near_duplicates import drop_near_duplicates
from ratekit.llm.packing import packing_report
from ratekit.llm.privacy import sanitise
from ratekit.llm.queries import tokenizer_file
from ratekit.llm.texts import free_name
from ratekit.llm.toxicity import THRESHOLD, score_toxicity
from ratekit.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    score = free_name(docs, "toxicity")
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), result=score)
    return scored.where(F.col(score) < THRESHOLD).select(*docs.columns)


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the folder's benchmark."""
    passages = free_name(docs, "passages")
    found = find_test_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), result=passages)
    return found.where(~is_contaminated(passages)).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return packing_report(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's result is kept as a table of this run."""
    work, docs = new_work_dir(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
