"""Vector search against brute force on small rows made up for the tests."""

import math
import tracemalloc

import numpy as np

from ratekit.llm import search
from ratekit.llm.search import top_products

SCHEMA = "label int, vec_id long, embedding array<float>"


def brute(rows, k=10):
    good = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for _, i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in good:
        if q % 10 == 0:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b) and a)
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(found[:k])}
    return out


def test_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    for spread in (0.0, 2.0):  # lengths alike, and far apart
        centres = rng.normal(size=(4, 6))
        vectors = [(centres[i % 4] + 0.1 * rng.normal(size=6)) * math.exp(spread * rng.normal()) for i in range(400)]
        rows = [(1, i, [float(x) for x in v]) for i, v in enumerate(vectors)]
        rows[20:40] = [(1, i, rows[5][2]) for i in range(20, 40)]  # ties
        rows += [(1, 1000, None), (1, 1010, [1.0, None] * 3), (1, 1020, [math.inf] * 6), (1, 1030, [1.0, 2.0]), (1, 1031, [1.0, 3.0]), (1, None, [1.0] * 6), (1, 1040, [0.0] * 6), (1, 1050, [])]
        table = spark.createDataFrame(rows, SCHEMA).repartition(3)
        for blocks in (4096, 15):
            monkeypatch.setattr(search, "QUERIES", blocks)
            got = top_products(table.where("vec_id % 10 = 0"), table)
            assert {tuple(r) for r in got.collect()} == brute(rows)


def test_small_buckets_prune_without_loss():
    rng = np.random.default_rng(3)
    vectors = search.scaled(rng.normal(size=(3000, 8)) * np.exp(rng.normal(size=(3000, 1))))
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms)
    vectors, norms = vectors[order], norms[order]
    queries = vectors[::100]
    best = search.Best(len(queries), 5)
    for at in range(0, 3000, 50):
        part = slice(at, at + 50)
        search.search_bucket(best, queries, np.linalg.norm(queries, axis=1), np.full(len(queries), -1), vectors[part], norms[part], np.arange(3000)[part])
    want = np.sort(queries @ vectors.T, axis=1)[:, :-6:-1]
    assert (best.score.reshape(-1, 5) == want).all()


def test_many_queries_stay_within_memory():
    rng = np.random.default_rng(5)
    vectors = search.scaled(rng.normal(size=(2048, 64)))
    vectors[:700] = vectors[0]  # ties
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    queries, best = search.scaled(rng.normal(size=(4096, 64))), search.Best(4096, 10)
    tracemalloc.start()
    search.search_bucket(best, queries, np.linalg.norm(queries, axis=1), np.full(4096, -1), vectors[order], norms[order], np.arange(2048)[order])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
    ranked = np.lexsort((np.broadcast_to(np.arange(2048), (4096, 2048)), -(queries @ vectors.T)))[:, :10]
    assert (best.ids.reshape(-1, 10) == ranked).all()


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert top_products(table, table).count() == 0
