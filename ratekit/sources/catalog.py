"""Movie catalogue lines ``item_id::title::genres`` to the item table.

Lines are stripped of edge whitespace and split on ``::`` into at most three
fields; the last keeps the rest and missing fields are empty strings.  The id
must read as a whole number (``12`` or ``12.0``); other lines are quarantined.
Title and genres keep their text exactly, and a genre combination is never
split: each combination is one category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.columns import strip_edges

#: A number as text; ids are those without a fraction (``12``, ``12.0``, ``12.``, ``1e3``).
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def catalog_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per non-empty raw line: stripped ``line``, parsed ``item_id``
    (NULL when the id cannot be read), ``title`` and ``genres``."""
    stripped = lines.select(strip_edges(line_col).alias("line")).where(F.col("line") != "")
    parts = F.split(F.col("line"), "::", 3)
    id_text = F.coalesce(F.get(parts, 0), F.lit(""))
    number = F.when(id_text.rlike(NUMBER), id_text.try_cast("decimal(38,15)"))
    return stripped.select(
        "line",
        F.when(number % 1 == 0, number.cast("string").try_cast("decimal(38,0)").try_cast("bigint")).alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def parse_catalog(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The item table: one row per item id with its title and genre combination.

    Repeated lines count once; when one id still has several lines the one with
    the smallest ``(title, genres)`` in binary order wins, so the result does not
    depend on line order.  A plain aggregate, so it partial-aggregates before the
    shuffle even if one id repeats very often.
    """
    fields = catalog_fields(lines, line_col).where(F.col("item_id").isNotNull())
    best = F.min(F.struct("title", "genres")).alias("best")
    return fields.groupBy("item_id").agg(best).select(
        "item_id", F.col("best.title").alias("title"), F.col("best.genres").alias("genres")
    )


def catalog_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine: each distinct stripped line whose id cannot be read, with the
    reason and how many input rows strip to it."""
    return (
        catalog_fields(lines, line_col)
        .where(F.col("item_id").isNull())
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("line", F.lit("bad_id").alias("reason"), "n")
    )
