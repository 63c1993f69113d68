"""Matrix factorization of what item and user effects leave unexplained.

``rating = mu + b_item + b_user + (user vector . item vector)``, the vectors learned by alternating least
squares.  The learner needs 32-bit ids, so users and items are numbered first.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectsModel
from ratekit.operators.recommend import with_positions

KEYS = ("user_id", "item_id")


def predict_factors(model: EffectsModel, train: DataFrame, rows: DataFrame, rank: int = 10, penalty: float = 0.15, turns: int = 10, seed: int = 1) -> DataFrame:
    """``rows`` with ``pred``, by vectors of length ``rank`` learned from ``train``.

    ``model`` holds item and user effects fitted on ``train``.  A user or item that ``train`` lacks has no vector and no
    effect: what it would add counts as zero.  ``penalty`` grows with the ratings of a user or item, so a rarely seen one keeps a
    short vector.
    """
    numbers = {k: with_positions(model.tables[k].select(k), k).select(k, F.col("position").cast("int").alias(f"_{k}")).checkpoint() for k in KEYS}

    def numbered(df: DataFrame) -> DataFrame:
        for k in KEYS:
            df = df.join(F.broadcast(numbers[k]) if model.small[k] else numbers[k], k, "left")
        return df

    left = model.predict(train).select(*KEYS, (F.col("rating") - F.col("pred")).alias("_left"))
    # one row per pair: copies and re-ratings of a pair count once, with their mean
    pairs = numbered(left.groupBy(*KEYS).agg(F.avg("_left").alias("_left")))
    if pairs.isEmpty():
        return model.predict(rows, unseen="zero").drop("_missing")
    learner = ALS(rank=rank, maxIter=turns, regParam=penalty, userCol="_user_id", itemCol="_item_id", ratingCol="_left", seed=seed)
    vectors = learner.fit(pairs.select("_user_id", "_item_id", F.col("_left").cast("float")))
    scored = numbered(model.predict(rows, unseen="zero").drop("_missing"))
    for k, table in zip(KEYS, (vectors.userFactors, vectors.itemFactors), strict=True):
        scored = scored.join(table.select(F.col("id").alias(f"_{k}"), F.col("features").alias(f"_v_{k}")), f"_{k}", "left")
    product = F.aggregate(F.zip_with(*(f"_v_{k}" for k in KEYS), lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    return scored.withColumn("pred", F.col("pred") + F.coalesce(product, F.lit(0.0))).drop(*(f"{p}{k}" for k in KEYS for p in ("_", "_v_")))
