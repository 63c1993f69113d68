"""Mix sources of documents to target weights by pivotal rounding.

Each source's target says how often its documents are taken on average, say 1.3 times.  All are taken once,
and the remaining 0.3 are shares to be rounded to no or one more copy.  Two documents at a time pass
words of their shares on to each other, in a random direction, until one share is 0 or 1; the
other one meets the next document.  So a source's words stay what they were, but for the one share that is
left in the end, and each document's chance is its share.  This is done in chunks of
documents; what they leave open is rounded in the same way, level by level.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.fingerprints import word_places
from ratekit.llm.texts import per_text, saved
from ratekit.operators.recommend import with_positions
from ratekit.sources.ratings import fits_broadcast

WEIGHTS = (5, 2, 1)
SHARE, MOST = 1.5, 2
CHUNK = 5000  # documents, or open shares, that are rounded together

SETTLED = "number long, chunk long, doc_id long, size long, draw double, share double, extra int"

_count_words = per_text(lambda: lambda text: len(word_places(text)[0]), pa.int64())


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``sizes`` (source, source_size, ...) with ``target`` and ``number``.

    ``share`` times all words are dealt out by weight, ``weights`` being repeated over the sources in code-point
    order, NULL last.  No source gets over ``most`` times its size; the others share the excess by weight.
    """
    numbered = with_positions(saved(sizes).withColumn("_none", F.col("source").isNull()), "_none", "source").withColumnRenamed("position", "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = saved(numbered.select("*", weight.cast("double").alias("weight"), (most * F.col("source_size")).cast("double").alias("most")).drop("_none"))
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > F.col("most")
        row = sources.agg(F.sum("source_size").alias("all"), F.count_if(over).alias("full"), F.sum(F.when(over, F.col("most"))).alias("given"), F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if row.full == full or not row.weight:
            return sources.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most")
        full, level = row.full, (share * row["all"] - (row.given or 0.0)) / row.weight


def settle(sizes: list[int], shares: list[float], draws: list[float]) -> tuple[list[int | None], int, float]:
    """Rounds all shares but one: (0 or 1 for each, None for the open one, its place and share).

    The sum of size times share stays the same.  Sizes are positive.
    """
    out: list[int | None] = [None] * len(sizes)
    held, p = 0, shares[0]
    for j in range(1, len(sizes)):
        a, b, q = sizes[held], sizes[j], shares[j]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        gains = draws[j] * (up + down) < down
        if gains and (1 - p) * a <= q * b or not gains and p * a <= (1 - q) * b:
            out[held] = int(gains)
            held, p = j, min(1.0, max(0.0, q - (up if gains else -down) / b))
        else:
            out[j] = int(not gains)
            p = min(1.0, max(0.0, p + (up if gains else -down) / a))
    return out, held, p


def _settled(rows: pa.Table) -> pa.Table:
    """The rows of one chunk with ``extra``; the open one has none, but its new share.  Large documents come first, so that a small one is left."""
    rows = rows.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending"), ("chunk", "ascending")])
    extra, held, p = settle(*(rows.column(c).to_pylist() for c in ("size", "share", "draw")))
    shares = rows.column("share").to_pylist()
    shares[held] = p
    return pa.table([*(rows.column(c) for c in ("number", "chunk", "doc_id", "size", "draw")), pa.array(shares, pa.float64()), pa.array(extra, pa.int32())], [c.split()[0] for c in SETTLED.split(", ")])


def mix_sources(documents: DataFrame, text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Rows (doc_id, size, source_size, target, copies, taken), one per document.

    ``size`` counts the words of the text (runs without ASCII white space), ``target`` is the source's share of the mix in words (see
    :func:`source_targets`), ``copies`` how often the mix takes the document and ``taken`` the words that makes.  A source's
    ``taken`` differ from its target by less than the words of one document.  Documents without words,
    NULL texts among them, take none; a NULL source is a source.  The same rows give the same
    mix in whatever order; repeated rows count each.
    """
    sized = saved(documents.select(F.col("doc_id").cast("long"), F.col(source).cast("string").alias("source"), _count_words(text).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = saved(source_targets(sizes, weights, share, most)).withColumnRenamed("source", "_source")
    known = F.broadcast(sources) if fits_broadcast(sources, 100) else sources
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).select(
        "number", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("rows") / CHUNK)).alias("chunk"), "doc_id", "size",
        (F.shiftrightunsigned(F.xxhash64("size", "doc_id", F.lit(1)), 11) * 2.0**-53).alias("draw"), (wanted - F.floor(wanted)).alias("share"), F.lit(None).cast("int").alias("extra"),
    )
    settled = saved(rows.where("size > 0").groupBy("number", "chunk").applyInArrow(_settled, SETTLED))
    left, rounded = settled.where("extra is null"), []
    parts = (left.agg(F.max("chunk")).first()[0] or 0) + 1
    while parts > 1:
        parts = -(-parts // CHUNK)
        level = saved(left.groupBy("number", F.pmod("chunk", F.lit(parts)).alias("part")).applyInArrow(_settled, SETTLED))
        rounded.append(level.where("extra is not null"))
        left = level.where("extra is null")
    rounded.append(left.withColumn("extra", (F.col("draw") < F.col("share")).cast("int")))
    last = reduce(DataFrame.union, rounded).select("number", "chunk", F.col("extra").alias("_last"))
    done = settled.join(last, ["number", "chunk"], "left").withColumn("extra", F.coalesce("extra", "_last")).drop("_last")
    done = done.unionByName(rows.where("size = 0").withColumn("extra", F.lit(0)))
    facts = known.select("number", "source_size", "target")
    copies = (F.floor(wanted) + F.col("extra")).cast("int")
    return done.join(facts, "number").select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` as often as ``mix`` (of :func:`mix_sources`) takes them; their doc_ids must differ."""
    copies = mix.where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), "copies")))
    return documents.join(copies, documents["doc_id"].cast("long") == copies["taken_id"]).select(*[documents[c] for c in documents.columns])
