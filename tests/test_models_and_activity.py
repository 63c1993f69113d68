"""Factor model, joint fit, intervals, active users, and all reports on empty tables."""

import inspect
import os
import random

import numpy as np
import pytest
from ratekit.operators.bootstrap import rmse_gaps
from ratekit.operators.effects import fit_effects
from ratekit.operators.factorize import predict_factors
from ratekit.operators.timeline import with_earlier_ratings

SCHEMA = "user_id long, item_id long, rating double, genres string, week long"


@pytest.fixture(scope="module")
def rows():
    """Made-up ratings in which two kinds of users like opposite items; ids need more than 32 bits."""
    random.seed(3)
    out = []
    for _ in range(4000):
        u, i = random.randrange(80), random.randrange(40)
        rating = 3.0 + (0.9 if u % 2 == i % 2 else -0.9) + 0.05 * (i % 5) + random.gauss(0, 0.1)
        out.append((u * 2**33 + 7, i * 2**34, rating, None if i == 3 else f"g{i % 6}", 604800 * (u // 8 + random.randrange(2))))
    return out


def test_factor_model_learns_tastes(spark, rows):
    train, rest = spark.createDataFrame(rows[:3500], SCHEMA), spark.createDataFrame(rows[3500:] + [(5, 5, 1.0, "g", 0)], SCHEMA)
    model = fit_effects(train, ("item_id", "user_id"), (1.0,))
    got = predict_factors(model, train, rest).toPandas()
    assert len(got) == 501 and np.isfinite(got.pred).all()
    known = got[got.user_id != 5]
    assert ((known.rating - known.pred) ** 2).mean() < 0.1 < 0.5 < ((known.rating - model.mu) ** 2).mean()
    assert got.pred[got.user_id == 5].item() == pytest.approx(model.mu)


def test_gaps_have_the_right_width(spark):
    rng = np.random.default_rng(9)
    sizes = rng.integers(1, 9, 400)
    users = np.repeat(np.arange(400), sizes)
    good, bad = rng.normal(0, 1, len(users)), rng.normal(0, 1, len(users)) * np.repeat(rng.uniform(0.8, 1.6, 400), sizes)
    table = spark.createDataFrame([(int(u), 0.0, float(b), float(g)) for u, b, g in zip(users, bad, good)], "user_id long, rating double, a double, b double")
    got = rmse_gaps(table, ["a", "b"]).collect()
    sums = np.stack([np.bincount(users), np.bincount(users, bad**2), np.bincount(users, good**2)])
    drawn = np.stack([sums[:, rng.integers(0, 400, 400)].sum(axis=1) for _ in range(20_000)])
    gaps = np.sqrt(drawn[:, 1] / drawn[:, 0]) - np.sqrt(drawn[:, 2] / drawn[:, 0])
    assert got[0].gap == pytest.approx(np.sqrt((bad**2).mean()) - np.sqrt((good**2).mean()))
    assert np.quantile(gaps, 0.01) < got[0].lower < np.quantile(gaps, 0.04)
    assert np.quantile(gaps, 0.96) < got[0].upper < np.quantile(gaps, 0.99)
    assert tuple(rmse_gaps(table.repartition(7), ["a", "b"]).first()) == pytest.approx(tuple(got[0]))
    assert rmse_gaps(table.limit(0), ["a", "b"]).count() == 0


def test_earlier_ratings_match_brute_force_with_few_shuffles(spark):
    """Made-up ratings with repeats, equal times, periods without ratings and missing ids."""
    random.seed(5)
    rows = [(random.randrange(6), random.randrange(4), random.randrange(1, 11) / 2, random.randrange(12) * 900_000) for _ in range(150)]
    rows += rows[:5] + [(None, 1, 5.0, 0), (2, None, 1.0, 0)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    want = []
    for r in rows:
        if None not in r:
            past = [[x[2] for x in rows if x[k] == r[k] and x[3] < r[3]] for k in (0, 1)]
            want.append((*r, *(v for p in past for v in (len(p), sum(p) / len(p) if p else None))))
    got = with_earlier_ratings(ratings)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert got._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 3  # the ratings, and two tables of sums
