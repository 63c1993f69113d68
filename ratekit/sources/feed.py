"""The raw rating feed: lines ``user::item::rating::ts`` delivered in hourly drop files.

Every row is either parsed into a typed rating event or quarantined with the
first rule it breaks.  Redelivered copies of an event are recognised by the
event tuple ``(user_id, item_id, rating, ts)``, whatever padding or drop file
they came in.  Everything is built from built-in expressions and aggregates:
no window over an event, so a heavily redelivered event never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.functions.columns import EDGE_CHARS

EVENT_COLUMNS = ["user_id", "item_id", "rating", "ts"]
PARSED_COLUMNS = EVENT_COLUMNS + ["arrived_at", "source_file"]

DIGITS = r"^[0-9]+$"
#: Plain digits with an optional decimal point and digits: ``4``, ``3.5``.
DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
#: The shape of a well-formed line: four ``::``-separated fields of plain
#: digits, the third with an optional decimal part.  One regular expression
#: decides the common case; the ordered rule checks run only on the rest.
WELL_FORMED = r"^[0-9]+::[0-9]+::[0-9]+(\.[0-9]+)?::[0-9]+$"
#: Reject reasons in the order they are checked.
REASONS = ["empty", "field_count", "bad_user", "bad_item", "bad_rating", "bad_ts"]
#: A line counts as late when it arrives more than a day after its event.
LATE_SECONDS = 86400


def _on_scale(rating: Column) -> Column:
    """A half-star rating from 0.5 to 5."""
    return (rating >= 0.5) & (rating <= 5.0) & (F.floor(rating * 2) == rating * 2)


def _typed(feed: DataFrame) -> DataFrame:
    """Stripped line, its fields cast to their types, and ``ok`` (the line parses).

    The casts are plain ``try_cast`` of ``split`` items; they are only trusted
    where ``ok`` holds, because the shape check has already rejected signs,
    spaces, exponents, ``NaN`` and decimal commas that a cast would accept.
    """
    stripped = feed.select(
        F.trim("line", F.lit(EDGE_CHARS)).alias("stripped"), "arrived_at", "source_file"
    )
    fields = F.split("stripped", "::")
    typed = stripped.select(
        "stripped",
        "arrived_at",
        "source_file",
        F.get(fields, 0).try_cast("bigint").alias("user_id"),
        F.get(fields, 1).try_cast("bigint").alias("item_id"),
        F.get(fields, 2).try_cast("double").alias("rating"),
        F.get(fields, 3).try_cast("bigint").alias("ts"),
    )
    ok = (
        F.col("stripped").rlike(WELL_FORMED)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & _on_scale(F.col("rating"))
        & F.col("ts").isNotNull()
    )
    return typed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def _reason(stripped: Column) -> Column:
    """The first rule a malformed stripped line breaks."""
    fields = F.split(stripped, "::")
    user_txt, item_txt, rating_txt, ts_txt = (F.get(fields, i) for i in range(4))
    rating = F.when(rating_txt.rlike(DECIMAL), rating_txt.try_cast("double"))
    return (
        F.when(stripped == "", F.lit("empty"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(~user_txt.rlike(DIGITS) | user_txt.try_cast("bigint").isNull(), F.lit("bad_user"))
        .when(~item_txt.rlike(DIGITS) | item_txt.try_cast("bigint").isNull(), F.lit("bad_item"))
        .when(F.coalesce(~_on_scale(rating), F.lit(True)), F.lit("bad_rating"))
        .when(~ts_txt.rlike(DIGITS) | ts_txt.try_cast("bigint").isNull(), F.lit("bad_ts"))
    )


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add the stripped line, the typed fields and ``reason`` (NULL when the line parses)."""
    typed = _typed(feed)
    return typed.select(
        "stripped",
        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in EVENT_COLUMNS],
        "arrived_at",
        "source_file",
        F.when(~F.col("ok"), _reason(F.col("stripped"))).alias("reason"),
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed rating events for every well-formed line, redeliveries included."""
    return _typed(feed).where("ok").select(*PARSED_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Quarantine: each malformed row (repeats kept) with the first broken rule."""
    return (
        _typed(feed)
        .where(~F.col("ok"))
        .select(
            F.col("stripped").alias("line"),
            "arrived_at",
            "source_file",
            _reason(F.col("stripped")).alias("reason"),
        )
    )


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """One row per distinct event with its earliest arrival and that copy's file
    (smallest file name when several copies share the instant)."""
    first = F.min(F.struct("arrived_at", "source_file")).alias("first")
    return parsed.groupBy(*EVENT_COLUMNS).agg(first).select(
        *EVENT_COLUMNS,
        F.col("first.arrived_at").alias("arrived_at"),
        F.col("first.source_file").alias("source_file"),
    )


def dedup_events(feed: DataFrame) -> DataFrame:
    """Collapse redelivered lines: each distinct event once, at its first arrival."""
    return first_arrivals(parse_feed(feed))


def file_report(feed: DataFrame) -> DataFrame:
    """Load validation per drop file: lines received, parsed, rejected,
    redelivered (parsed copies after an event's first arrival) and late.

    Every event has exactly one first arrival, so a file's redelivered count is
    its parsed rows minus the events whose first arrival it holds.  That needs
    one aggregate per event and one per file, and no join back to the copies.
    """
    typed = _typed(feed)
    late = F.col("arrived_at") > F.timestamp_seconds(F.col("ts") + LATE_SECONDS)
    per_file = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("ok").alias("parsed"),
        F.count_if(~F.col("ok")).alias("rejected"),
        F.count_if(F.col("ok") & late).alias("late"),
    )
    firsts = (
        first_arrivals(typed.where("ok").select(*PARSED_COLUMNS))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return per_file.join(firsts, "source_file", "left").select(
        "source_file",
        "lines",
        "parsed",
        "rejected",
        (F.col("parsed") - F.coalesce("firsts", F.lit(0))).cast("bigint").alias("redelivered"),
        "late",
    )
