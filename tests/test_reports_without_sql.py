"""Reports whose result no SQL statement states exactly, checked on the stored
tables against brute-force computations: rank bounds for the approximate
quartiles, an independent least-squares fit for the smoothed weekly trend,
and membership and round-trip laws for the samples."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from ratekit.operators.recommend import recommend
from ratekit.plans import history_reports, profile_reports, recommendation_reports
from ratekit.plans.study import RatingStudy

FOLDERS = ["sf0.001", "odd"]


def _dir(data_root: str, folder: str) -> str:
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quartiles_lie_within_rank_error(spark, data_root, folder):
    data_dir = _dir(data_root, folder)
    got = history_reports.approx_rating_quartiles(spark, data_dir).toPandas()
    raw = pd.read_parquet(os.path.join(data_dir, "ratings.parquet"))
    valid = raw[raw["rating"].notna() & (raw["rating"] >= 0.5) & (raw["rating"] <= 5) & raw["ts"].notna()]
    values = np.sort(valid["rating"].to_numpy())
    n = len(values)
    assert list(got["p"]) == [0.0, 0.25, 0.5, 0.75, 1.0]
    for p, v in got.itertuples(index=False):
        if p == 0:
            assert v == values[0]
        elif p == 1:
            assert v == values[-1]
        else:
            lo = np.searchsorted(values, v, "left")   # ranks (1-based) of v span lo+1 .. hi
            hi = np.searchsorted(values, v, "right")
            assert lo < hi, "value is not an actual rating"
            target = p * n
            assert lo + 1 - 0.001 * n <= target + 1 and target <= hi + 0.001 * n


def _loess_direct(x: np.ndarray, y: np.ndarray, at: np.ndarray, span: float = 0.75):
    """Weighted least squares quadratic at each point, solved directly."""
    q = int(np.floor(span * len(x)))
    rows = []
    for x0 in at:
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        u = (x - x0) / h
        w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        design = np.column_stack([np.ones_like(u), u, u**2])
        wd = design * w[:, None]
        rows.append(np.linalg.solve(design.T @ wd, wd.T)[0])
    return np.array(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_smooth_matches_direct_least_squares(spark, data_root, folder):
    data_dir = _dir(data_root, folder)
    got = profile_reports.weekly_trend_smoothed(spark, data_dir).toPandas().sort_values("point")
    weekly = profile_reports.weekly_trend(spark, data_dir).toPandas().sort_values("week")
    x = weekly["week"].to_numpy(dtype=float)
    y = weekly["avg_rating"].to_numpy(dtype=float)
    grid = np.linspace(x[0], x[-1], 80)
    at_grid = _loess_direct(x, y, grid)
    at_obs = _loess_direct(x, y, x)
    resid = y - at_obs @ y
    s = np.sqrt(np.sum(resid**2) / (len(x) - 2 * np.trace(at_obs) + np.sum(at_obs**2)))
    fit = at_grid @ y
    se = s * np.sqrt(np.sum(at_grid**2, axis=1))
    assert list(got["point"]) == list(range(80))
    np.testing.assert_allclose(got["x0"], grid, rtol=1e-12)
    np.testing.assert_allclose(got["fit"], fit, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(got["se"], se, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(got["upper"] - got["lower"], 2 * 1.96 * se, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_samples_come_from_train_and_presence_round_trips(spark, data_root, folder):
    data_dir = _dir(data_root, folder)
    train = RatingStudy.of(spark, data_dir).train.toPandas()
    users = profile_reports.sample_users(spark, data_dir).toPandas()["user_id"]
    assert len(users) == min(100, train["user_id"].nunique())
    assert users.is_unique and set(users) <= set(train["user_id"])
    cells = profile_reports.presence_sample(spark, data_dir).toPandas()
    assert set(cells["user_id"]) <= set(users)
    items = set(cells["item_id"])
    assert len(items) <= 100
    rated = train[train["user_id"].isin(users) & train["item_id"].isin(items)]
    want = rated.groupby(["user_id", "item_id"]).size().to_dict()
    assert {(u, i): n for u, i, n in cells.itertuples(index=False)} == want
    wide = profile_reports.presence_matrix(spark, data_dir).toPandas()
    assert set(wide["user_id"]) == set(users)
    long = wide.melt(id_vars="user_id", var_name="item_id", value_name="x").dropna()
    assert {(int(u), int(i)) for u, i in long[["user_id", "item_id"]].itertuples(index=False)} == set(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hit_rate_counts_recommended_items_that_were_rated_later(spark, data_root, folder):
    data_dir = _dir(data_root, folder)
    study = RatingStudy.of(spark, data_dir)
    given = recommend(study.enriched, study.items, study.refit("history", study.enriched)).toPandas()
    seen = set(zip(*(study.enriched.select("user_id", "item_id").toPandas()[c] for c in ("user_id", "item_id"))))
    assert not seen & set(zip(given.user_id, given.item_id))
    later: dict = {}
    for r in study.feed_events.select("user_id", "item_id", "rating").collect():
        later.setdefault(r.user_id, {}).setdefault(r.item_id, []).append(r.rating)
    want = {}
    for r in given.itertuples():
        if r.user_id in later:
            users, hits = want.setdefault(r.rank, ([], []))
            users.append(r.user_id)
            if r.item_id in later[r.user_id]:
                hits.append(later[r.user_id][r.item_id])
    got = {r["rank"]: r for r in recommendation_reports.recommendation_hit_rate(spark, data_dir).collect()}
    assert got.keys() == want.keys() and sum(r.n_hits for r in got.values()) > 0
    for rank, (users, hits) in want.items():
        events = [x for h in hits for x in h]
        assert (got[rank].n_users, got[rank].n_hits) == (len(users), len(hits))
        assert got[rank].avg_rating == (pytest.approx(np.mean(events)) if events else None)
