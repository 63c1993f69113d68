"""Groups of near-duplicate documents, by BagMinHash.

A document is a bag of five-word shingles, and two documents are near duplicates when
their weighted Jaccard similarity (shared shingles with their counts, over all) is at
least 0.8.

Signatures: every shingle has its own Poisson process over (time, weight), made up of
independent processes on the weight intervals (0, 1], (1, 2], (2, 4], (4, 8] and so on.  A
shingle that occurs w times sees the points of weight up to w, and every point falls into
one of the signature's slots.  Each slot keeps its earliest point, so two
documents agree in a slot with a probability of exactly their similarity.  Points come in order
of time, and a shingle stops once its next one is too late for every slot.

Candidates share a band of slots.  They are compared by their full bags.  First come a few
turns in which the members of each band's bucket meet one hub, or one in finer buckets of two
bands; that joins up most copies.  Then, in every bucket whose members are not all connected,
each pair from different components is compared, so no link between candidates is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.components import components
from ratekit.llm.fingerprints import mix, rolling, word_values
from ratekit.llm.texts import FOLD, as_bytes, free_memory, free_name, saved
from ratekit.session import LOOKUP_BYTES

U64 = np.uint64
SHINGLE = 5
SIMILARITY = 0.8
BROADCAST_PAIRS = 200_000  # of some 60 bytes each
ID_BYTES, KEY_BYTES = 48, 130  # of a row with an id, or with an id and a text key, in a broadcast table
CELL = 400  # texts of a large bucket that are compared with as many others in one go
HELD_CELLS = 4_000_000  # of four bytes
BANDS, ROWS = 25, 5  # a pair at 0.8 shares no band once in 20,000 times


def bag(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of a text and how often each occurs; a shorter text is one shingle."""
    words = word_values(content.translate(FOLD))
    return np.unique(rolling(words, min(SHINGLE, len(words)) or 1), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``slots`` values for each bag; none of the bags may be empty."""
    doc = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    shingle = np.concatenate([b[0] for b in bags])
    weight = np.concatenate([b[1] for b in bags]).astype(np.float64)
    parts = []
    low, high = 0.0, 1.0
    while len(shingle_now := np.flatnonzero(weight > low)):
        parts.append((shingle_now, np.full(len(shingle_now), low), np.full(len(shingle_now), high - low)))
        low, high = high, 2 * high
    at, low, rate = (np.concatenate(x) for x in zip(*parts, strict=True))
    doc, weight = doc[at], weight[at]
    state = mix(shingle[at] + (low + rate).astype(U64) * U64(0x9E3779B97F4A7C15))
    time = np.zeros(len(at))
    best = np.full(len(bags) * slots, np.inf)
    while len(state):
        state = mix(state + U64(0xA0761D6478BD642F))
        time = time - np.log(((state >> U64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        more = mix(state ^ U64(0xE7037ED1A0B428DB))
        level = low + rate * ((more >> U64(32)).astype(np.float64) + 1) * 2.0**-32
        seen = np.ceil(level) <= weight
        slot = ((more & U64(0xFFFFFFFF)) * U64(slots)) >> U64(32)
        np.minimum.at(best, doc[seen] * slots + slot[seen].astype(np.int64), time[seen])
        active = time < best.reshape(-1, slots).max(axis=1)[doc]
        state, time, low, rate, doc, weight = (x[active] for x in (state, time, low, rate, doc, weight))
    return best.view(U64).reshape(-1, slots)


def _bands(signature: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=U64), rows.shape[:2])
    for r in range(ROWS):
        key = mix(key * U64(0x9E3779B97F4A7C15) + rows[:, :, r])
    return key.view(np.int64)


def text_key(content: bytes) -> bytes | None:
    """The same for texts of the same words in the same order; None without words."""
    words = content.translate(FOLD).split()
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, node, bands) for each row."""
    for batch in batches:
        ids, nodes, bands = [], [], []

        def flush(chunk: list) -> None:
            keys = iter(_bands(signatures([b for *_, b in chunk if b is not None])).tolist() if any(b is not None for *_, b in chunk) else ())
            for doc, node, b in chunk:
                ids.append(doc)
                nodes.append(node)
                bands.append(None if b is None else next(keys))

        chunk, size, done = [], 0, set()
        for doc, content in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
            node = text_key(content)
            b = None if node is None or node in done else bag(content)
            done.add(node)
            chunk.append((doc, node, b))
            size += 0 if b is None else len(b[0])
            if size > 200_000:
                flush(chunk)
                chunk, size = [], 0
        flush(chunk)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "node", "bands"])
    free_memory()


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, bag): the bag as ascending 32-bit values, repeats of a shingle as values of their own."""
    for batch in batches:
        nodes, bags = [], []
        for content in as_bytes(batch.column(0)):
            shingles, counts = bag(content)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            values = mix(np.repeat(shingles, counts) + nth.astype(U64) * U64(0x9E3779B97F4A7C15)) >> U64(32)
            nodes.append(text_key(content))
            bags.append(np.sort(values.astype("<u4")).tobytes())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(bags, pa.binary())], ["node", "bag"])
    free_memory()


def _similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for first, second in batches:
        out = []
        for a, b in zip(first.to_pylist(), second.to_pylist(), strict=True):
            x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
            both = np.concatenate((x, y))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared / (len(both) - shared))
        yield pa.array(out, pa.float64())


def similarity(a: str, b: str):
    """Weighted Jaccard similarity of two columns of bags."""

    def udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _similarity(batches)

    return F.arrow_udf(udf, "double")(a, b)


def _to_look_up(rows: DataFrame, row_bytes: int) -> DataFrame:
    """``rows`` saved, and broadcast if their number allows, so that a join with them doesn't shuffle whole texts."""
    rows = saved(rows)
    return F.broadcast(rows) if rows.count() * row_bytes <= LOOKUP_BYTES else rows


def _links(documents: DataFrame, text: str, sketches: DataFrame) -> DataFrame:
    """Components of the different texts: (node, component)."""
    # with each band, 16 bits of each of the next three
    following = " | ".join(f"shiftleft(bands[(i + {t}) % {BANDS}] & 65535, {16 * t - 16})" for t in (1, 2, 3))
    texts = sketches.where("bands is not null").select("node", "bands").dropDuplicates(["node"])
    bands = texts.select("node", F.expr(f"inline(transform(sequence(0, {BANDS - 1}), i -> struct(bands[i] AS band, {following} AS following)))"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(bands.join(shared, "band").drop("n"))
    wanted = members.select("node").distinct().join(sketches.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "node")
    texts = documents.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    unnamed = texts.where("doc_id is null").select("text")  # a join on doc_id doesn't find these
    texts = texts.join(_to_look_up(wanted.select("doc_id").distinct(), ID_BYTES), "doc_id").select("text").union(unnamed)
    bags = saved(texts.mapInArrow(_bags, "node binary, bag binary").dropDuplicates(["node"]))

    labels = saved(members.select("node", F.col("node").alias("component")).distinct())
    for turn in range(5):
        # whole buckets first and last; between, buckets of two bands each, whose members are more alike
        bucket = F.xxhash64("band", F.shiftright("following", 16 * turn - 16).bitwiseAND(65535)) if turn in (1, 2, 3) else F.col("band")
        known = members.join(labels, "node").withColumn("bucket", bucket)
        hub = (F.max_by if turn % 2 else F.min_by)(F.struct("node", "component"), F.struct("component", "node")).alias("hub")
        hubs = known.groupBy("bucket").agg(hub, F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        asked = known.join(hubs, "bucket").where("component <> hub.component")
        ends = F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")
        pairs = saved(asked.select(*ends, F.col("component").alias("from"), F.col("hub.component").alias("to")).dropDuplicates(["a", "b"]))
        links = _similar(pairs, bags)
        joined = components(links.select(F.col("from").alias("a"), F.col("to").alias("b"))).toDF("component", "new")
        labels = saved(labels.join(joined, "component", "left").select("node", F.coalesce("new", "component").alias("component")))
    return _settled(members, bags, labels)


def _settled(members: DataFrame, bags: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` after comparing all members of a bucket that are in different components.

    One of any such two is outside the bucket's most common component.  Chunks of those outsiders
    meet chunks of all members, so a large bucket is spread over many groups.
    """
    known = members.select("node", "band").join(labels, "node")
    sizes = known.groupBy("band", "component").agg(F.count("*").alias("n"))
    buckets = sizes.groupBy("band").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main")).where("n > most")
    chunks = buckets.selectExpr("band", "main", f"ceil((n - most) / {CELL}) AS outer_chunks", f"ceil(n / {CELL}) AS all_chunks")
    placed = known.join(chunks, "band").selectExpr("*", "pmod(xxhash64(node), outer_chunks) AS x", "pmod(xxhash64(node, 1), all_chunks) AS y")
    as_member = "transform(sequence(0L, outer_chunks - 1), i -> i * all_chunks + y)"
    as_outsider = "transform(sequence(0L, all_chunks - 1), i -> x * all_chunks + i)"
    cells = F.expr(f"explode(if(component = main, {as_member}, array_union({as_member}, {as_outsider})))")
    compared = placed.join(bags, "node").select("band", cells.alias("cell"), "component", "bag")
    links = compared.groupBy("band", "cell").applyInArrow(_cell_links, "a binary, b binary")
    joined = components(links).toDF("component", "new")
    return labels.join(joined, "component", "left").select("node", F.coalesce("new", "component").alias("component"))


def _cell_links(cell: pa.Table) -> pa.Table:
    """Pairs of components (a, b) with texts that reach the similarity."""
    names = cell.column("component").combine_chunks().dictionary_encode()
    group = names.indices.to_numpy()
    bags = [np.frombuffer(b, "<u4") for b in cell.column("bag").to_pylist()]
    size = np.array([len(b) for b in bags])
    outside = np.flatnonzero(group != np.bincount(group).argmax())
    _, value, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(bags)), size)[count[value] > 1]
    value = (np.cumsum(count > 1) - 1)[value[count[value] > 1]]  # only values that several texts may share
    order = np.argsort(value, kind="stable")
    text, value = text[order], value[order]
    shared = np.zeros((len(outside), len(bags)), np.float32)
    step = HELD_CELLS // len(bags) + 1
    for low in range(0, int((count > 1).sum()), step):
        a, b = np.searchsorted(value, (low, low + step))
        holds = np.zeros((len(bags), value[b - 1] - low + 1), np.float32)
        holds[text[a:b], value[a:b] - low] = 1
        shared += holds[outside] @ holds.T
    alike = shared / (size[outside, None] + size - shared) >= SIMILARITY
    x, y = np.nonzero(alike & (group[outside, None] != group))
    pairs = np.unique(np.stack((group[outside[x]], group[y])), axis=1)
    return pa.table([names.dictionary.take(pa.array(p)) for p in pairs], ["a", "b"])


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b, ...) whose bags reach the similarity."""
    first, second = bags.toDF("a", "bag_a"), bags.toDF("b", "bag_b")
    if pairs.count() <= BROADCAST_PAIRS:  # the bags stay where they are, but for those compared
        sides = F.broadcast(pairs).join(first, "a"), F.broadcast(pairs.select("a", "b")).join(second, "b")
        both = sides[0].join(sides[1], ["a", "b"])
    else:
        both = pairs.join(first, "a").join(second, "b")
    return saved(both.where(similarity("bag_a", "bag_b") >= SIMILARITY).drop("bag_a", "bag_b"))


def group_near_duplicates(documents: DataFrame, text: str = "text") -> DataFrame:
    """Rows (doc_id, class_id, kept), one per input row.

    Documents joined by links of similarity 0.8 or more form a class, named by its smallest
    doc_id.  Texts of the same words are always together.  ``kept`` marks one text
    of each class, that of the smallest doc_id (of several rows with that id and text, all).
    Texts without words, NULL among them, resemble nothing: each is a class
    of its own and kept.
    """
    return _classes(documents, text).select("doc_id", "class_id", "kept")


def _classes(documents: DataFrame, text: str) -> DataFrame:
    rows = documents.select(F.col("doc_id").cast("long"), text)
    sketches = saved(rows.mapInArrow(_sketches, "doc_id long, node binary, bands array<long>"))
    groups = _links(documents, text, sketches)
    plain = sketches.select("doc_id", "node")
    named = plain.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.where("node is not null").groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    joined = named.join(first, "component", "left")
    alone = F.col("node").isNull()
    return joined.select(
        "doc_id",
        "node",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("node") == F.col("first.node")))).alias("kept"),
    )


def _text_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([text_key(t) for t in as_bytes(texts)], pa.binary())


def drop_near_duplicates(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one row of each class of near duplicates; texts without words all stay."""

    def udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _text_keys(batches)

    node, gone_id, dropped = (free_name(documents, n) for n in ("text_key", "dropped_id", "dropped_key"))
    classes = saved(_classes(documents, text).select("doc_id", "node", "kept"))
    gone = _to_look_up(classes.where("not kept").select(F.col("doc_id").alias(gone_id), F.col("node").alias(dropped)).distinct(), KEY_BYTES)
    keyed = documents.withColumn(node, F.arrow_udf(udf, "binary")(text))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(gone_id)) & (F.col(node) == F.col(dropped))
    left = keyed.join(gone, same, "left_anti")
    if classes.where("kept AND node IS NOT NULL").groupBy("doc_id", "node").count().where("count > 1").isEmpty():
        return left.select(*documents.columns)
    worded = left.where(F.col(node).isNotNull()).dropDuplicates(["doc_id", node])
    return worded.union(left.where(F.col(node).isNull())).select(*documents.columns)
