"""Readers for the stored tables and the raw ``::``-delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)
CATALOG_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "catalog_lines": CATALOG_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_state(spark: SparkSession, data_dir: str, names: tuple[str, ...] = tuple(_SCHEMAS)) -> tuple:
    """File names, sizes and times of stored tables: differs once any of them is replaced or appended to."""
    jvm, found = spark._jvm, []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            found += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(sorted(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of part files rather than a single file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_lines")


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``user::item::rating::ts`` text files into typed ratings.

    The CSV reader splits on the two-character separator in parallel over the
    files; a field that does not parse becomes NULL rather than failing the job,
    so the validation report can count it.
    """
    return (
        spark.read.schema(RATINGS_SCHEMA)
        .option("sep", "::")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``line`` column (e.g. a raw movie catalogue)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
