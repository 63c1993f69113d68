"""Seeded key samples and the user-by-item presence table built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_keys(df: DataFrame, key: str, n: int = 100, seed: int = 1) -> DataFrame:
    """``min(n, distinct keys)`` distinct values of ``key``, without replacement.

    Keys are ranked by a seeded MD5 of their value, so every key is equally likely
    and the sample depends only on the seed and the set of keys, never on
    partitioning.  Distinct keys partial-aggregate before the shuffle, and the
    top-``n`` is taken per partition before one small merge.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    rank = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return keys.orderBy(rank, key).limit(n)


def presence_sample(
    df: DataFrame,
    n_users: int = 100,
    n_items: int = 100,
    seed: int = 1,
    user: str = "user_id",
    item: str = "item_id",
) -> DataFrame:
    """Rated cells of a sample of users by a sample of the items they rated.

    One row per rated ``(user, item)`` pair with its row count.  Both samples
    hold at most ``n`` keys, so the semi joins broadcast a bounded table.
    """
    users = sample_keys(df, user, n_users, seed)
    user_rows = df.join(F.broadcast(users), user, "left_semi")
    items = sample_keys(user_rows, item, n_items, seed)
    cells = user_rows.join(F.broadcast(items), item, "left_semi")
    return cells.groupBy(user, item).agg(F.count(F.lit(1)).alias("n"))


def presence_matrix(
    df: DataFrame,
    n_users: int = 100,
    n_items: int = 100,
    seed: int = 1,
    user: str = "user_id",
    item: str = "item_id",
) -> DataFrame:
    """Wide form of :func:`presence_sample`: one row per sampled user, one column
    per sampled item (named by its id), 1 where rated and NULL elsewhere."""
    cells = presence_sample(df, n_users, n_items, seed, user, item)
    item_ids = sorted(r[0] for r in cells.select(item).distinct().collect())
    users = sample_keys(df, user, n_users, seed)
    wide = (
        cells.groupBy(user)
        .pivot(item, item_ids)
        .agg(F.max(F.lit(1)))
    )
    return users.join(wide, user, "left").orderBy(user)
