"""Choosing the highest of many whole-number scores in bounded memory."""

from __future__ import annotations

import numpy as np

#: Stands for no score at all.
NONE = np.iinfo(np.int64).min
#: Scores that are held at a time.
CELLS = 1 << 20


def leading(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest scores of each row, on ties the first ones; NONE is never marked."""
    real = scores > NONE
    if scores.shape[1] <= k:
        return real
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, tie = scores > least, scores == least
    return (above | tie & (np.cumsum(tie, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))) & real


class Best:
    """The best ``k`` scores of each query so far, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.full(n, NONE)
        self.query, self.score, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in a row of scores for each of ``queries``, whose columns belong to ascending ``ids``.  Changes ``scores``."""
        scores[scores < self.least[queries, None]] = NONE
        row, column = np.nonzero(leading(scores, self.k))
        if len(row):
            self.add(queries[row], scores[row, column], ids[column])

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.query, self.score, self.ids = query[keep], score[keep], ids[keep]
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
