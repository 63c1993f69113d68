"""Facts about ratings as they stood at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAY = 86400
PERIOD = 30 * DAY


def utc_day(ts: str = "ts") -> Column:
    """The UTC date of epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts) / DAY).cast("int"))


def with_earlier(rows: DataFrame, ratings: DataFrame, key: str, n: str, mean: str) -> DataFrame:
    """``rows``, which are ``ratings`` with further columns, with number ``n`` and ``mean`` of those of the same ``key`` strictly before each.

    Sums over the earlier periods of a key are joined to running sums within its periods, so the ratings of a blockbuster item
    are spread by period, not gathered in one task.  The ratings themselves are shuffled once.
    """
    columns, period = rows.columns, F.floor(F.col("ts") / PERIOD).alias("_period")
    rows = rows.select("*", period)

    def before(window: WindowSpec, count: Column, total: Column) -> dict[str, Column]:
        return {"_n": F.coalesce(count.over(window), F.lit(0)), "_s": F.coalesce(total.over(window), F.lit(0.0))}

    periods = ratings.groupBy(key, period).agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    sums = before(earlier, F.sum("_n"), F.sum("_s"))
    periods = periods.select(key, "_period", sums["_n"].alias("_past_n"), sums["_s"].alias("_past_s"))
    within = Window.partitionBy(key, "_period").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(before(within, F.count(F.lit(1)), F.sum("rating"))).join(periods, [key, "_period"], "left")
    total = F.col("_past_n") + F.col("_n")
    return rows.select(*columns, total.alias(n), F.try_divide(F.col("_past_s") + F.col("_s"), total).alias(mean))


def with_earlier_ratings(ratings: DataFrame) -> DataFrame:
    """``ratings`` with ``user_n``, ``user_avg``, ``item_n`` and ``item_avg``: what came before each, without leakage.

    Ratings of the same second don't see each other.  Those without a user, an item or a time are left out, but one without a user
    still counts for its item, and the other way round.
    """
    ratings = ratings.where(F.col("ts").isNotNull())
    by_user = with_earlier(ratings, ratings, "user_id", "user_n", "user_avg")
    return with_earlier(by_user, ratings, "item_id", "item_n", "item_avg").where("user_id IS NOT NULL AND item_id IS NOT NULL")


def daily_users(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """``(day, users)``: a mergeable sketch of the users of each day, with a standard error of 0.8%."""
    return ratings.groupBy(utc_day().alias("day")).agg(F.hll_sketch_agg("user_id", precision).alias("users"))


def active_users(days: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``(day, users_1, users_7, ...)``: about how many users the periods ending with each day had, from daily sketches alone."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("_ago")
    seen = days.select("day", "users", later).select(F.date_add("day", F.col("_ago")).alias("day"), "_ago", "users")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ago") < p, F.col("users")))).cast("double").alias(f"users_{p}") for p in periods]
    return seen.groupBy("day").agg(F.min("_ago").alias("_ago"), *counts).where("_ago = 0").drop("_ago")


def standing_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating, since, until)``: the months (counted from year 0) in which a user's rating of an item stood at the month's end.

    Among the ratings of one month the latest stands, of several at once the highest.  ``until`` is the month in which the next one
    replaces it, NULL for the current rating.
    """
    month = F.year(utc_day()) * 12 + F.month(utc_day()) - 1
    last = ratings.groupBy("user_id", "item_id", month.alias("since")).agg(F.max(F.struct("ts", "rating")).alias("last"))
    following = F.lead("since").over(Window.partitionBy("user_id", "item_id").orderBy("since"))
    return last.select("user_id", "item_id", F.col("last.rating").alias("rating"), "since", following.alias("until"))


def monthly_scores(standing: DataFrame) -> DataFrame:
    """``(item_id, month, n_users, avg_rating)`` at the end of every month that has ratings, from an item's first one on.

    A rating adds to its item where it begins and takes away where it ends, so running sums give every month without matching months to
    periods.
    """
    ends = standing.where(F.col("until").isNotNull()).select("item_id", F.col("until").alias("m"), F.lit(-1).alias("n"), (-F.col("rating")).alias("s"))
    steps = standing.select("item_id", F.col("since").alias("m"), F.lit(1).alias("n"), F.col("rating").alias("s")).union(ends)
    steps = steps.groupBy("item_id", "m").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    months = standing.select("since").distinct()  # a few hundred
    first = standing.groupBy("item_id").agg(F.min("since").alias("first"))
    grid = first.join(F.broadcast(months), F.col("since") >= F.col("first")).select("item_id", F.col("since").alias("m"))
    so_far = Window.partitionBy("item_id").orderBy("m")
    n, s = F.sum(F.coalesce("n", F.lit(0))).over(so_far), F.sum(F.coalesce("s", F.lit(0.0))).over(so_far)
    date = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return grid.join(steps, ["item_id", "m"], "left").select("item_id", date.alias("month"), n.alias("n_users"), (s / n).alias("avg_rating"))
