"""Group spelling variants: words one edit apart, each tied to its far more frequent form.

Of two words that differ by one replaced, inserted or deleted character, either half is the same.
So words meet in shards of equal first halves and of equal last halves, and the words of a shard are
searched with an FM-index: the half matches exactly, then the search goes on across the other half
and may take one error.  Last halves are searched in the words, first halves in the words
read backwards, so the index serves both directions.

A half that very many words share is split up: the error lies in the rest of the word, of which again one
half is the same.  In the end at most one character is free, which few words differ in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import as_bytes, saved
from ratekit.sources.ratings import fits_broadcast

LETTERS = "[A-Za-zÀ-ÿ]"
LEAST = 7
OFTEN = 2
TIMES = 10
SHARD = 20_000  # words in a shard, about; words that share a half are split up beyond as many

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class SuffixIndex:
    """An FM-index over different words, each behind a delimiter (code 0).

    The suffixes of all words, each up to the word's end, are sorted; equal ones by place.  A search keeps the
    range of ranks whose suffixes begin with what it has read, and reads on to the left.
    """

    def __init__(self, text: np.ndarray, letters: int):
        n = self.size = len(text)
        self.letters = letters
        ends = np.flatnonzero(text == 0)
        left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n) + 1  # up to the delimiter and with it
        bits = max(1, int(letters - 1).bit_length())
        key, width = np.zeros(n, np.int64), 0
        while width < min(62 // bits, left.max()):
            key = key << bits | np.where(left > width, np.roll(text, -width), 0)
            width += 1
        while True:
            order = np.argsort(key, kind="stable")
            if width >= left.max():
                break
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            key = rank * (n + 1) + np.where(left > width, np.roll(rank, -width) + 1, 0)
            width *= 2
        self.before = text[order - 1]
        self.ranks = np.sort(self.before * n + np.arange(n))
        self.words = len(ends) - 1
        self.starts = np.flatnonzero((self.before == 0) & (text[order] != 0))
        self.word_at = np.searchsorted(ends, order[self.starts]) - 1

    def read(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes with one more letter in front."""
        return np.searchsorted(self.ranks, letter * self.size + low), np.searchsorted(self.ranks, letter * self.size + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range, letter) for all letters in front of the suffixes of each range, and maybe more."""
        few = high - low <= self.letters
        small, large = np.flatnonzero(few), np.flatnonzero(~few)
        size = (high - low)[small]
        row = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low[small], size)
        seen = np.unique(np.repeat(small, size) * self.letters + self.before[row])
        seen = np.concatenate((seen, np.repeat(large * self.letters, self.letters) + np.tile(np.arange(self.letters), len(large))))
        return seen // self.letters, seen % self.letters

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that each range of one word's suffixes stands for, or -1 if it is only the end of words."""
        if not len(self.starts):
            return np.full(len(low), -1)
        first = np.searchsorted(self.starts, low)
        real = first < np.searchsorted(self.starts, high)
        return np.where(real, self.word_at[np.minimum(first, len(self.starts) - 1)], -1)


def near_words(words: list[str], listed: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, listed word), by place in ``words``, that are one edit apart.

    A listed word asks for listed words with one letter replaced, any other for listed words that lack one of its
    letters.  The last ``exact`` letters must agree.
    """
    listed_at = np.flatnonzero(listed)
    if not len(listed_at):
        return listed_at, listed_at
    symbols, text = np.unique(np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le", "surrogatepass"), "<u4"), return_inverse=True)
    text = text.astype(np.int64)
    ends = np.flatnonzero(text == 0)
    inside = np.append(np.repeat(listed, np.diff(ends)), True)
    index, size, ends = SuffixIndex(text[inside], len(symbols)), np.diff(ends) - 1, ends[1:]

    asking = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words + 1)
    wrong = [np.empty(0, np.int64)] * 3  # the same for searches that have taken their error
    found = []
    for at in range(int(size.max())):
        letter = text[ends[asking] - 1 - at]
        far = np.flatnonzero(at >= exact[asking])
        skips, swaps = far[~listed[asking[far]]], far[listed[asking[far]]]
        which, other = index.next_letters(low[swaps], high[swaps])
        new = (other != 0) & (other != letter[swaps[which]])
        which, other = swaps[which[new]], other[new]
        parts = [
            (asking[skips], low[skips], high[skips]),
            (asking[which], *index.read(other, low[which], high[which])),
            (wrong[0], *index.read(text[ends[wrong[0]] - 1 - at], *wrong[1:])),
        ]
        wrong = [np.concatenate(x) for x in zip(*parts, strict=True)]
        wrong = [x[wrong[1] < wrong[2]] for x in wrong]
        done = size[wrong[0]] == at + 1
        found.append((wrong[0][done], index.whole_words(wrong[1][done], wrong[2][done])))
        wrong = [x[~done] for x in wrong]
        low, high = index.read(letter, low, high)
        going = (low < high) & (size[asking] > at + 1)
        asking, low, high = asking[going], low[going], high[going]
    asked, word = (np.concatenate(x) for x in zip(*found, strict=True))
    return asked[word >= 0], listed_at[word[word >= 0]]


def _shard_pairs(shard: pa.Table) -> pa.Table:
    """Pairs (word, near, near_n) of one shard; those of a shorter and a longer word in both directions."""
    backwards = shard.column("side")[0].as_py() == "first"
    words, n = shard.column("word").to_pylist(), shard.column("n").to_numpy()
    listed, exact = shard.column("listed").to_numpy(), shard.column("exact").to_numpy()
    a, b = near_words([w[::-1] for w in words] if backwards else words, listed, exact)
    longer = ~listed[a]
    a, b = np.concatenate((a, b[longer])), np.concatenate((b, a[longer]))
    text = shard.column("word").combine_chunks()
    return pa.table([text.take(pa.array(a)), text.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])


def near_pairs(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """Rows (word, near, near_n) for any two of the different ``words`` (word, n) that are one edit apart, in both directions."""
    # ``m`` is the length of the shorter word, ``a`` and ``b`` how many first and last letters agree
    routes = words.selectExpr("word", "n", "inline(array(struct(length(word) AS m, true AS listed), struct(length(word) - 1 AS m, false AS listed)))").where("m > 0")
    routes = routes.selectExpr("*", "inline(array(struct('first' AS side, m div 2 AS exact), struct('last' AS side, m - m div 2 AS exact)))")
    routes = routes.selectExpr("*", "int(if(side = 'first', exact, 0)) AS a", "int(if(side = 'last', exact, 0)) AS b")
    settled = None
    while True:
        routes = routes.withColumn("key", F.expr("xxhash64(side, m, a, b, substring(word, 1, a), right(word, b))"))
        full = saved(routes.where("m - a - b > 1").groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > shard).select("key"))
        if fits_broadcast(full, 8):
            full = F.broadcast(full)
        if full.isEmpty():
            settled = routes if settled is None else settled.union(routes)
            break
        calm = routes.join(full, "key", "left_anti").select(*routes.columns)
        settled = calm if settled is None else settled.union(calm)
        split = routes.join(full, "key", "left_semi").selectExpr("word", "n", "m", "listed", "side", "exact", "a AS a0", "b AS b0", "(m - a - b) div 2 AS half")
        halves = "inline(array(struct(int(a0 + half) AS a, b0 AS b), struct(a0 AS a, int(m - a0 - half) AS b)))"
        routes = saved(split.selectExpr("word", "n", "m", "listed", "side", "exact", halves))
    shards = 4 * words.count() // shard + 1
    placed = settled.withColumn("shard", F.pmod("key", F.lit(shards))).select("shard", "side", "word", "n", "listed", "exact")
    return placed.groupBy("shard", "side").applyInArrow(_shard_pairs, "word string, near string, near_n long").distinct()


def count_words(documents: DataFrame, text: str = "text", letters: str = LETTERS, least: int = LEAST, held: int = 200_000) -> DataFrame:
    """Occurrences (word, n) of each run of at least ``least`` letters, A-Z lower-cased.  Tasks add up before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        words = re.compile(f"{letters}{{{least},}}").findall

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for content in as_bytes(batch.column(0)):
                seen.update(words(content.translate(_LOWER).decode()))
                if len(seen) > held:
                    yield flush()
        yield flush()

    return documents.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(documents: DataFrame, text: str = "text", letters: str = LETTERS, least: int = LEAST, often: int = OFTEN, times: int = TIMES) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n), one per word of at least ``least`` letters that occurs ``often`` or more.

    Words are runs of ``letters`` with A-Z lower-cased.  ``n_near`` counts the words one edit away.  The most frequent of them (on
    ties the first in code-point order) is the word's ``form`` if it occurs at least ``times`` as often; else form and form_n are
    NULL.  ``root`` is where following the forms ends, the word itself if it has none.  NULL and empty texts have no words;
    repeated rows count each.
    """
    words = saved(count_words(documents, text, letters, least).where(F.col("n") >= often))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("first"))
    formed = -F.col("first.rank") >= times * F.col("n")
    table = saved(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("first.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, -F.col("first.rank")).alias("form_n")
    ))
    roots = saved(table.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each turn doubles the steps taken; a form is more frequent, so the steps end
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
