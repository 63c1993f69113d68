"""Each user's best unrated items under an additive effects model.

A user's own effect is the same for all items, so every user meets the
candidates in one common order.  The k-th unrated candidate of a user therefore
stands at position ``k`` plus the number of candidates before it that the user
has rated, which follows from the positions of the user's rated items alone: no
user is ever paired with items they do not get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectsModel
from ratekit.session import lookup_limit
from ratekit.sources.ratings import fits_broadcast

#: Places a score is rounded to before ranking, so float noise cannot break ties.
RANK_DECIMALS = 9


def with_positions(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position`` from 1 in ascending order of the columns ``order``.

    Rows are sorted into ranges; each range counts on from the sizes of the ranges before it.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")  # one row per range
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn("_within", within)
        .join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
        .withColumn("position", F.col("_before") + F.col("_within"))
        .drop("_range", "_within", "_before")
    )


def recommend(ratings: DataFrame, items: DataFrame, model: EffectsModel, top: int = 10) -> DataFrame:
    """``(user_id, rank, item_id, title, score)``: up to ``top`` items for each fitted user.

    ``ratings`` are the rows that ``model`` was fitted on.  Candidates are the catalogue
    items rated there; a user gets those they have not rated, by item plus genres
    effect, ties to the smaller item id.
    """
    by_item = model.effects("item_id").select("item_id", F.col("effect").alias("_item"))
    by_genres = model.effects("genres").select(F.col("genres").alias("_key"), F.col("effect").alias("_genres"))
    scored = items.join(by_item, "item_id").join(F.broadcast(by_genres) if model.small["genres"] else by_genres,
                                                 F.col("genres").eqNullSafe(F.col("_key")))
    value = F.col("_item") + F.col("_genres")
    candidates = with_positions(
        scored.select("item_id", "title", value.alias("_value"), (-F.round(value, RANK_DECIMALS)).alias("_order")),
        "_order", "item_id",
    ).drop("_order").checkpoint()

    spark = ratings.sparkSession
    places = candidates.select("item_id", "position")
    places = F.broadcast(places) if fits_broadcast(places, 16, lookup_limit(spark)) else places
    activity = model.effects("user_id").select("user_id", "n")
    activity = F.broadcast(activity) if model.small["user_id"] else activity
    # At most ``n`` candidates before a place are rated, so behind place ``n + top`` the wanted ones have all been met.
    rated = ratings.select("user_id", "item_id").join(places, "item_id").join(activity, "user_id")
    rated = rated.where(F.col("position") < F.col("n") + top).select("user_id", "position").distinct()
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    # Unrated candidates before each rated one; those behind the last wanted one don't matter.
    passed = rated.select("user_id", (F.col("position") - nth).alias("free")).where(F.col("free") < top)
    skipped = passed.groupBy("user_id").agg(
        F.array(*[F.count_if(F.col("free") < k) for k in range(1, top + 1)]).alias("skipped")
    )
    users = model.effects("user_id").select("user_id", F.col("effect").alias("_user")).join(skipped, "user_id", "left")
    wanted = users.select("user_id", "_user", F.explode(F.sequence(F.lit(1), F.lit(top))).alias("rank"), "skipped")
    position = F.col("rank") + F.coalesce(F.get("skipped", F.col("rank") - 1), F.lit(0))
    return wanted.withColumn("position", position).join(candidates, "position").select(
        "user_id", "rank", "item_id", "title", (F.lit(model.mu) + F.col("_value") + F.col("_user")).alias("score")
    )
