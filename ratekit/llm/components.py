"""Connected components of a large graph, by alternating star contractions.

Each step links all neighbours of a node to the smallest one; after about log(n) steps every
node links to the smallest node of its component.  Links stay spread over the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import saved

SMALL = 200_000

def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of every node to the smallest of its component, for links that fit in one task."""
    above: dict = {}

    def top(node: object) -> object:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    kind = None
    for batch in batches:
        kind = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    if kind is not None:
        nodes = [n for n in above if top(n) != n]
        yield pa.record_batch([pa.array(nodes, kind.types[0]), pa.array(map(top, nodes), kind.types[1])], names=["a", "b"])


def components(links: DataFrame, small: int = SMALL) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b) but the smallest of each component.

    A component is named by its smallest node.  Direction, repeats and loops don't matter.
    Up to ``small`` links are joined up in one task, more by star contractions; the rows are the same.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    if links.count() <= small:
        links = saved(links.coalesce(1).mapInArrow(_forest, links.schema))
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while True:
        links = saved(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
