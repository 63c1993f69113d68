"""Validation of the rating history and its enrichment with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.columns import is_valid_rating, nearest_week
from ratekit.session import broadcast_limit, checkpoint_root, lookup_limit
from ratekit.sources.catalog import parse_catalog
from ratekit.sources.tables import read_lines, read_ratings_text

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a non-null rating on the 0.5 to 5 scale and a non-null time.
    Repeated rows are all kept."""
    return ratings.where(is_valid_rating("rating", "ts")).select(*RATING_COLUMNS)


def enrich_ratings(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Attach title and genres to every valid rating (NULL for uncatalogued items).

    ``items`` has one row per item id, so the left join neither loses nor
    doubles a rating.  The item table is broadcast when its measured size allows, so
    that the ratings are not shuffled; otherwise Spark picks the join (with skew
    splitting for blockbuster items).
    """
    items = items.select("item_id", "title", "genres")
    text = F.coalesce(F.octet_length("title"), F.lit(0)) + F.coalesce(F.octet_length("genres"), F.lit(0))
    if (items.agg(F.sum(text + 32)).first()[0] or 0) <= lookup_limit(items.sparkSession):
        items = F.broadcast(items)
    return valid_ratings(ratings).join(items, "item_id", "left").select(*ENRICHED_COLUMNS)


def import_ratings(spark: SparkSession, ratings_path: str, catalog_path: str) -> DataFrame:
    """Raw rating and catalogue text files as one typed table.

    Every rating line gives a row, with NULL for an empty field, and the title
    and genres of its item, NULL for uncatalogued ones; nothing is filtered.
    """
    items = parse_catalog(read_lines(spark, catalog_path))
    return read_ratings_text(spark, ratings_path).join(items, "item_id", "left").select(*ENRICHED_COLUMNS)


def with_time_columns(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``date`` (UTC timestamp of ``ts``) and ``week`` (nearest Sunday, epoch s)."""
    return df.withColumns(
        {"date": F.timestamp_seconds(F.col(ts)), "week": nearest_week(ts)}
    )


def quality_report(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Counts of validation checks over the raw rating history, one row per check.

    No rating row is joined: the row-level checks are one scan; uncatalogued
    ratings are counted per item first (partial-aggregated, so the history
    collapses to one row per item before any shuffle) and only those per-item
    counts meet the item table; one distinct-row aggregate, over rows hashed
    once on the user-item pair, serves both the repeat count and the re-rated
    pairs.
    """
    r = F.col("rating")
    off_scale = r.isNotNull() & ((r < 0.5) | (r > 5.0) | (F.floor(r * 2) != r * 2))
    row_checks = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(off_scale).alias("off_scale"),
        F.count_if(is_valid_rating("rating", "ts")).alias("valid"),
    )
    uncatalogued = (
        ratings.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(items.select("item_id"), "item_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("uncatalogued"))
    )
    # Copies collapse before the shuffle, so a much repeated pair fills no task.
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    repeats = distinct_rows.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("exact_repeats")
    )
    rerated = (
        distinct_rows.where(is_valid_rating("rating", "ts"))
        .groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .agg(F.count_if(F.col("events") > 1).alias("rerated_pairs"))
    )
    order = ["rows", "null_rating", "null_ts", "off_scale", "exact_repeats",
             "uncatalogued", "valid", "rerated_pairs"]
    long = (
        row_checks.unpivot([], row_checks.columns, "check", "n")
        .unionByName(uncatalogued.unpivot([], ["uncatalogued"], "check", "n"))
        .unionByName(repeats.unpivot([], ["exact_repeats"], "check", "n"))
        .unionByName(rerated.unpivot([], ["rerated_pairs"], "check", "n"))
    )
    return long.select("check", F.col("n").cast("bigint").alias("n")).orderBy(
        F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check"))
    )


def orphan_item_ratings(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Rated items with no catalogue entry, with their valid-rating counts,
    distinct raters and first and last rating times.

    Orphan ids are found from per-item counts (the history collapses to one
    row per item before any shuffle); the ratings of those items are then
    picked with a semi join that broadcasts the id list when its measured
    size allows, so the history is not shuffled to find a small set of rows.
    """
    valid = valid_ratings(ratings)
    checkpoint_root(ratings.sparkSession)
    # Reliably checkpointed: the history is scanned once to find the ids, and
    # the size check and the semi join both read the small stored list.
    orphans = (
        valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(items.select("item_id"), "item_id", "left_anti")
        .select("item_id")
        .checkpoint(eager=True)
    )
    if fits_broadcast(orphans, 8):
        orphans = F.broadcast(orphans)
    return (
        valid.join(orphans, "item_id", "left_semi")
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def fits_broadcast(df: DataFrame, row_bytes: int, limit: int | None = None) -> bool:
    """Whether ``df`` (rows of about ``row_bytes``) fits ``limit``, by default the
    session's broadcast threshold, counted rather than estimated."""
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    return limit >= 0 and df.count() * (row_bytes + 16) <= limit
