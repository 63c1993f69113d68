"""Toxicity scores from a subsequence-kernel support vector machine.

The kernel compares two words by the letter triples they share in order, gaps allowed: a triple
counts ``DECAY`` to the power of the letters skipped.  So "st.u-pid" and "stuupid" stay close to
"stupid", and an insult's stem is known behind any ending.  A Nyström approximation on
landmark words makes the machine linear.  As its kernel has explicit features, the trained
machine folds into one weight for each (hashed) triple, which scores every word of a text at array speed.

Labels are for whole texts.  Words that stand in toxic texts far more often than chance
allows are the machine's positive examples; other words are negative ones, chosen anew
among those it took for toxic.  How a text's highest word scores make it toxic is then learned by
logistic regression from labelled texts that had no part in choosing the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import as_bytes, count_terms, folded_words, per_text, saved

THRESHOLD = 0.7
DECAY = 0.5
GAPS = [(a, b, DECAY ** (a + b - 2)) for a in (1, 2, 3) for b in (1, 2, 3)]
FEATURES = 1 << 16
TEXTS = 10_000  # labelled texts of each class that are learned from, at most
WORDS = 3_000  # words of each class, at most
LANDMARKS = 400
SIGNIFICANT = 10.0  # log-likelihood ratio from which on a word counts as toxic
TOP = 3

_LETTER = np.random.Generator(np.random.PCG64(11)).integers(0, FEATURES, (3, 256), np.uint16)
#: Lower case, all white space as a space.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def _norms(longest: int = 64) -> np.ndarray:
    """Length of the feature vector of a word of n letters without repeated triples."""
    sizes = np.arange(longest + 1)
    return np.sqrt(sum(d * d * np.maximum(0, sizes + 2 - a - b) for a, b, d in GAPS) + 1e-9)


_NORM = _norms()


def triples(word: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed triples of a word, its two ends included, and their weights (of length 1)."""
    letters = _LOWER[np.frombuffer(b" " + word + b" ", np.uint8)]
    a, b, c = (table[letters] for table in _LETTER)
    n = len(letters)
    at = [(a[: n - g - h] ^ b[g : n - h] ^ c[g + h :], d) for g, h, d in GAPS if n > g + h]
    feature = np.concatenate([f for f, _ in at])
    weight = np.concatenate([np.full(len(f), d) for f, d in at]) / _NORM[min(len(word), len(_NORM) - 1)]
    return feature, weight


@dataclass
class WordMachine:
    """One weight for each triple, and the offset."""

    weights: np.ndarray
    offset: float

    def scores(self, text: bytes) -> np.ndarray:
        """The decision value of each white-space separated word of a text."""
        letters = _LOWER[np.frombuffer(b" " + text + b" ", np.uint8)]
        a, b, c = (table[letters] for table in _LETTER)
        space = letters == 32
        word = np.cumsum(space, dtype=np.int32)
        total = np.zeros(len(letters), np.float32)
        for g, h, d in GAPS:
            n = len(letters) - g - h
            if n <= 0:
                continue
            value = self.weights[a[:n] ^ b[g : g + n] ^ c[g + h :]]
            value *= np.float32(d)
            value *= word[g + h - 1 : g + h - 1 + n] == word[:n]  # no space between the ends
            total[:n] += value
        starts = np.flatnonzero(space[:-1] & ~space[1:])
        if not len(starts):
            return np.empty(0)
        sizes = np.diff(np.flatnonzero(space))
        sizes = sizes[sizes > 1] - 1
        sums = np.add.reduceat(np.append(total, 0), np.column_stack((starts, starts + sizes + 1)).ravel())[::2]
        return sums / _NORM[np.minimum(sizes, len(_NORM) - 1)] + self.offset

    def top(self, text: bytes, piece: int = 1 << 20) -> np.ndarray:
        """The ``TOP`` highest word scores of a whole text, each at least -1."""
        best, at = np.full(TOP, -1.0), 0
        while at < len(text):
            to = at + piece
            if to < len(text):  # long texts in pieces that end at a space, if there is one
                to = max(text.rfind(b" ", at + 1, to), text.rfind(b"\n", at + 1, to))
                to = at + piece if to < 0 else to
            best = np.sort(np.concatenate((best, self.scores(text[at:to]))))[-TOP:]
            at = to
        return np.clip(best[::-1], -1, 2)


def train_machine(toxic: dict[bytes, int], clean: list[bytes], cost: float = 10.0) -> WordMachine:
    """Fits the support vector machine (squared hinge loss, by Newton steps).

    ``toxic`` gives the number of texts that hold each word: frequent ones weigh more, and are
    landmarks first.
    """
    words = [*toxic, *clean]
    target = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    held = np.array([*toxic.values()], float)
    importance = np.concatenate((0.25 / len(toxic) + 0.25 * held / held.sum(), np.full(len(clean), 0.5 / len(clean)))) * len(words)
    random = np.random.Generator(np.random.PCG64(3))
    quarter = LANDMARKS // 4
    frequent = np.argsort(-held, kind="stable")
    chosen = [*frequent[:quarter], *random.permutation(frequent[quarter:])[:quarter], *(len(toxic) + random.permutation(len(clean))[: 2 * quarter])]
    # Only triples that a landmark has get a row; the first row stands for all others.
    parts = [triples(words[i]) for i in chosen]
    held_features = np.unique(np.concatenate([feature for feature, _ in parts]))
    row_of = np.zeros(FEATURES, np.int32)
    row_of[held_features] = np.arange(1, len(held_features) + 1)
    landmarks = np.zeros((len(held_features) + 1, len(chosen)), np.float32)
    for k, (feature, weight) in enumerate(parts):
        np.add.at(landmarks[:, k], row_of[feature], weight)
    kernel = np.empty((len(words), len(chosen)))
    for i, (feature, weight) in enumerate(map(triples, words)):
        kernel[i] = weight @ landmarks[row_of[feature]]
    values, vectors = np.linalg.eigh(kernel[chosen])
    good = values > 1e-4 * values.max()
    project = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack((kernel @ project, np.ones(len(words))))
    del kernel
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * len(words) / (cost * 100)
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        near = target * (x @ w) < 1
        some = x[near]
        weighted = some * importance[near, None]
        new = np.linalg.solve(ridge + weighted.T @ some, weighted.T @ target[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return WordMachine((landmarks @ (project @ w[:-1]).astype(np.float32))[row_of], float(w[-1]))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weights, the offset last, of a logistic regression with both classes of equal weight."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    importance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - y)) + ridge * w
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def held_out(doc_id: str = "doc_id"):
    """Rows that no label is ever learned from: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _labelled(documents: DataFrame, labels: DataFrame, text: str) -> DataFrame:
    """(text, toxic, second) of a bounded sample of the labelled texts outside the held-out third."""
    known = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id", F.lit(7))
    some = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(TEXTS) for t in (0, 1)]
    sample = some[0].union(some[1]).withColumn("second", F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(3)) == 0)
    return saved(documents.select("doc_id", F.col(text).alias("text")).join(F.broadcast(sample), "doc_id").select("text", "toxic", "second"))


def _toxic_words(first: DataFrame) -> tuple[dict[bytes, int], DataFrame]:
    """Words that toxic texts hold more often than chance allows, with the number of texts, and all words of clean ones."""
    sizes = {r.toxic: r["count"] for r in first.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}, first.sparkSession.createDataFrame([], "term binary, n long")
    toxic, clean = (count_terms(first.where(F.col("toxic") == t), "text", lambda text: set(folded_words(text))) for t in (1, 0))
    clean = saved(clean)
    share = F.lit(sizes[1] / (sizes[0] + sizes[1]))
    n1, n0 = F.col("n"), F.coalesce("n0", F.lit(0))
    ratio = n1 * F.log(n1 / (n1 + n0) / share) + F.when(n0 > 0, n0 * F.log(n0 / (n1 + n0) / (1 - share))).otherwise(0)
    both = toxic.join(clean.withColumnRenamed("n", "n0"), "term", "left").withColumn("ratio", ratio)
    found = both.where((n1 / (n1 + n0) > (1 + share) / 2) & (F.col("ratio") >= SIGNIFICANT))
    return {bytes(r.term): r.n for r in found.orderBy(F.desc("ratio"), "term").limit(WORDS).collect()}, clean


def _term_scores(machine: WordMachine):
    """The machine's score of each word in a column of words, a whole batch at a time."""

    def udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for terms in batches:
            yield pa.array(machine.scores(b" ".join(terms.to_pylist())), pa.float64())

    return F.arrow_udf(udf, "double").asNondeterministic()


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1."""

    machine: WordMachine | None
    logistic: np.ndarray

    def score(self, text: bytes) -> float:
        top = self.machine.top(text) if self.machine else np.full(TOP, -1.0)
        return float(1 / (1 + np.exp(-np.clip(top @ self.logistic[:-1] + self.logistic[-1], -30, 30))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text") -> ToxicityModel:
    """Learns from ``labels`` (doc_id, toxic), at most ``TEXTS`` of either class.

    Without labels of both classes, or without any word that tells them apart, every text scores 0.
    """
    sample = _labelled(documents, labels, text)
    toxic, clean = _toxic_words(sample.where("not second"))
    nothing = ToxicityModel(None, np.array([0.0] * TOP + [-30.0]))
    if not toxic:
        return nothing
    other = [bytes(r.term) for r in clean.where(F.length("term") > 2).orderBy(F.xxhash64("term"), "term").limit(WORDS).collect()]
    other = sorted(set(other) - set(toxic)) or [b"the"]
    for _ in range(2):
        machine = train_machine(toxic, other)
        mistaken = clean.withColumn("score", _term_scores(machine)("term")).where("score > -0.5")
        hard = [bytes(r.term) for r in mistaken.orderBy(F.desc("score"), "term").limit(WORDS).collect()]
        other = sorted({*other, *hard} - set(toxic))
    machine = train_machine(toxic, other)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = [machine.top(t).tolist() for t in as_bytes(batch.column(0))]
            yield pa.record_batch([pa.array(top, pa.list_(pa.float64())), batch.column(1).cast(pa.int32())], ["top", "toxic"])

    rows = sample.where("second").select("text", "toxic").mapInArrow(features, "top array<double>, toxic int").collect()
    if len({r.toxic for r in rows}) < 2:
        rows = sample.select("text", "toxic").mapInArrow(features, "top array<double>, toxic int").collect()
    return ToxicityModel(machine, fit_logistic(np.array([r.top for r in rows]), np.array([r.toxic for r in rows])))


def score_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", result: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1 in column ``result``, higher for toxic texts.

    Every row is kept; NULL and empty texts score like texts without any insult.  A
    column already called ``result`` is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_toxicity(documents, labels, text))
    return documents.withColumn(result, per_text(lambda: model.value.score, pa.float64())(F.col(text)))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its label was held out, its score and the verdict."""
    scored = score_toxicity(documents.select("doc_id", "text"), labels, result="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
