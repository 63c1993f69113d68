"""Column expressions shared by the jobs.  All are built-in Spark functions, so
they run inside whole-stage generated code with no Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_SECONDS = 604800
#: Offset of the first Sunday 00:00 UTC after the epoch (1970-01-04).
FIRST_SUNDAY = 259200

#: Whitespace stripped from both ends of raw lines: space, tab, CR and LF.
EDGE_CHARS = " \t\r\n"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nearest_week(ts: str | Column) -> Column:
    """Epoch seconds of the Sunday 00:00 UTC nearest to ``ts`` (epoch seconds).

    Wednesday 12:00:00 rounds forward.  Integer arithmetic only, so the result
    does not depend on the session time zone.
    """
    t = col_(ts)
    # Shift so week boundaries fall at multiples of a week, floor, shift back:
    # week = FIRST_SUNDAY + W * floor((ts - FIRST_SUNDAY + W/2) / W).
    shifted = t + (WEEK_SECONDS // 2 - FIRST_SUNDAY)
    return shifted - F.pmod(shifted, F.lit(WEEK_SECONDS)) + FIRST_SUNDAY


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.trim(col_(c), F.lit(EDGE_CHARS))


def is_valid_rating(rating: str | Column = "rating", ts: str | Column = "ts") -> Column:
    """A usable rating: non-null, on the 0.5 to 5 scale, with a known time."""
    r = col_(rating)
    return r.isNotNull() & (r >= 0.5) & (r <= 5.0) & col_(ts).isNotNull()


def split_hash(
    seed: int,
    user_id: str | Column = "user_id",
    item_id: str | Column = "item_id",
    rating: str | Column = "rating",
    ts: str | Column = "ts",
) -> Column:
    """Seeded row hash used to order rows in the holdout draw.

    Lowercase hex MD5 of ``seed:user:item:2*rating:ts`` in plain decimals.
    Identical rows hash alike and are interchangeable, so the draw is fixed
    as a multiset whatever the partitioning or row order.
    """
    return F.md5(
        F.concat_ws(
            ":",
            F.lit(str(seed)),
            col_(user_id).cast("string"),
            col_(item_id).cast("string"),
            (col_(rating) * 2).cast("bigint").cast("string"),
            col_(ts).cast("string"),
        )
    )
