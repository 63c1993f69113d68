"""Hard negatives against brute force on small rows made up for the tests."""

import math
import random
from fractions import Fraction

import numpy as np

from ratekit.llm import negatives
from ratekit.llm.negatives import PRIMES, hard_negatives, products, residues

SCHEMA = "label int, vec_id long, embedding array<double>, rank string"


def brute(anchors, rows, positives=5, wanted=3):
    def good(rows):
        return [(r[1], r[0], [math.floor(256 * x) for x in r[2]]) for r in rows if r[0] is not None and r[1] is not None and r[2] and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in r[2])]

    out = []
    for i, label, v in set((i, x, tuple(v)) for i, x, v in good(anchors)):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in good(rows) if j != i and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2]][:positives]:
            near = [x for x in scored if not x[2] and Fraction(-p, 2) <= -x[0] <= Fraction(-95 * p, 100)]
            out += [(i, positive, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(near[:wanted])]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 5))
    rows = [(i % 3, i, [float(x) for x in centres[i % 4 % 3] + 0.4 * rng.normal(size=5)], "") for i in range(300)]
    rows[30:60] = [(i % 3, i, rows[5][2], "") for i in range(30, 60)]  # ties
    rows += [rows[7], rows[7], rows[40]]  # repeated rows, one of them an anchor
    odd = [None, [], [1.0, None] * 2, [math.nan] * 5, [math.inf] * 5, [1e30] * 5, [0.0] * 5, [1.0, 2.0], [1.0, 2.5], [1.5, 2.0]]
    rows += [(k % 2, 1000 + 10 * k, v, "x") for k, v in enumerate(odd)] + [(None, 2000, [1.0] * 5, ""), (1, None, [1.0] * 5, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    asked = [r for r in rows if r[1] is not None and r[1] % 10 == 0]
    for block in (4096, 9):
        monkeypatch.setattr(negatives, "ANCHORS", block)
        got = hard_negatives(table.where("vec_id % 10 = 0"), table)
        assert sorted(tuple(r) for r in got.collect()) == brute(asked, rows)


def test_products_are_exact():
    random.seed(2)
    for size, high in ((3, 10), (700, 2**20), (40, 2**27)):
        a, b = ([[random.randint(-high, high) for _ in range(size)] for _ in range(4)] for _ in range(2))
        want = [[sum(x * y for x, y in zip(u, v)) for v in b] for u in a]
        got = products(*(residues(np.array(m, np.float64)) for m in (a, b)), size * high**2)
        assert got.tolist() == want
    assert math.prod(PRIMES) > 2**64


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(table, table).count() == 0
