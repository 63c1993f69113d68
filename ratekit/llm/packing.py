"""Pack documents into training sequences, with similar documents side by side.

Each document is projected from its hashed token counts to three dimensions and ordered along a Hilbert
curve through them, so neighbours in the order are alike.  The ordered token
stream is cut every ``SEQUENCE`` tokens.  Only the very last sequence can be short.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import free_memory, saved

SEQUENCE = 1024
END = 0  # the id behind each document
DIMENSIONS, BITS = 3, 12
TEXT_BYTES = 24 << 20  # texts encoded together, about

#: How byte-level tokenizers split a text before they merge.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LINES = re.compile(r"\S+(?:\n\S+)*").fullmatch
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")


class WordTokenizer:
    """Token ids of a byte-level tokenizer, each different word of many texts encoded once.

    Such tokenizers never join characters across the start of a space that follows a
    non-space, so a text's ids are those of its pieces between these places.
    """

    HELD = 100_000  # words encoded in one go
    GATHERED = 1 << 20  # words whose ids are put together in one go, unless a single text has more
    _open: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = _id_type(self.tokenizer)
        plan = json.loads(self.tokenizer.to_str())
        self.added = re.compile("|".join(re.escape(t["content"]) for t in plan["added_tokens"]) or "(?!)").search
        self.quick = _quick_encoding(plan)
        self.line_break = self.quick("\n")[0] if self.quick else None

    @classmethod
    def at(cls, path: str) -> WordTokenizer:
        """The tokenizer of this file, kept while the Python worker lives."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def __call__(self, text: str) -> bytes:
        """The ids of a text as packed integers of ``kind``."""
        return next(self.encode_all(pa.array([text])))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, NULL as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        pieces = pc.split_pattern(texts, " ")
        coded = pieces.flatten().dictionary_encode()
        bounds, codes = pieces.offsets.to_numpy().astype(np.int64), coded.indices.to_numpy().copy()
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), pa.scalar(" ", pa.large_string()))[0].as_py().split(" ")

        spaced = np.array([not w or w[-1].isspace() for w in words])[codes]
        spaced[bounds[1:] - 1] = False  # no space follows
        unsafe = set((np.searchsorted(bounds, np.flatnonzero(spaced), "right") - 1).tolist())

        ids = self._behind_spaces(words) + [self._ids(words[c]) for c in codes[bounds[:-1]]]
        codes[bounds[:-1]] = len(words) + np.arange(len(texts))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        starts, known = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), self.kind)
        del ids, words
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + self.GATHERED, "right")) - 1)
            some = codes[bounds[first] : bounds[last]]
            ends = np.cumsum(sizes[some])
            found = known[np.repeat(starts[some] - ends + sizes[some], sizes[some]) + np.arange(ends[-1])]
            cuts = [0, *ends[bounds[first + 1 : last + 1] - bounds[first] - 1].tolist()]
            for k, (start, end) in enumerate(pairwise(cuts), first):
                yield self._in_pieces(texts[k].as_py()) if k in unsafe else found[start:end].tobytes()
            first = last

    def _in_pieces(self, text: str) -> bytes:
        first, *rest = _SAFE_CUT.split(text)
        return self._ids(first) + b"".join(self._behind_spaces([p[1:] for p in rest]))

    def _behind_spaces(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        return [ids for some in batched(words, self.HELD) for ids in self._joined(some)]

    def _joined(self, words: tuple[str, ...]) -> Iterator[bytes]:
        """Encodes words, each behind a space, in one go: a line break between two words or lines is always a token of its own."""
        plain = [w.isalnum() or bool(_LINES(w)) and not self.added(w) for w in words] if self.quick else [False] * len(words)
        lines = [w.count("\n") + 1 for w in compress(words, plain)]
        ids = np.array(self.quick(" " + "\n ".join(compress(words, plain)) + "\n") if lines else [], self.kind)
        breaks = np.flatnonzero(ids == self.line_break) if lines else ids
        if len(breaks) != sum(lines):
            plain, lines = [False] * len(words), []
        ends = breaks[np.cumsum(lines, dtype=np.int64) - 1] * self.kind.itemsize
        data, starts = ids.tobytes(), [0, *(ends + self.kind.itemsize).tolist()]
        cuts = map(slice, starts, ends.tolist())
        return (data[next(cuts)] if p else self._ids(" " + w) for w, p in zip(words, plain, strict=True))

    def _ids(self, piece: str) -> bytes:
        if self.quick and not self.added(piece):
            return np.array(self.quick(piece), self.kind).tobytes()
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, self.kind).tobytes() if piece else b""


def _id_type(tokenizer) -> np.dtype:
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _quick_encoding(plan: dict):
    """A faster encoder of the same ids for plain byte-level tokenizers whose ids follow their merges, else None."""
    model, split = plan["model"], plan["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not plan["normalizer"]
    if not plain or model.get("ignore_merges") or model.get("dropout"):
        return None
    import tiktoken

    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in {a["content"] for a in plan["added_tokens"]}}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    order = [vocabulary.get(m, -1) for m in merged]
    if order != sorted(set(order)) or len(order) + 256 != len(vocabulary):
        return None
    ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}
    return tiktoken.Encoding("words", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def hilbert_key(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with coordinates below ``2**bits``."""
    x = places.astype(np.int64).T.copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):  # undo the turns of each level, coarsest first
        one, low = 1 << b, (1 << b) - 1
        for i in range(n):
            turned = (x[i] & one) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _tokenized(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer.at(path)
        axes = np.random.Generator(np.random.PCG64(5)).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32).T.copy()
        end = np.array([END], encode.kind).tobytes()
        for whole in batches:
            rows = max(1, whole.num_rows * TEXT_BYTES // max(1, whole.nbytes))
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                tokens = [ids + end for ids in encode.encode_all(batch.column(1))]
                points = np.zeros((len(tokens), DIMENSIONS))
                for k, t in enumerate(tokens):
                    places = np.frombuffer(t, encode.kind) & 0xFFFF
                    points[k] = [np.add.accumulate(axis[places])[-1] for axis in axes]
                points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
                keys = hilbert_key(np.minimum((points + 1) * (1 << BITS - 1), (1 << BITS) - 1))
                spread = np.array([zlib.crc32(str(i).encode()) for i in batch.column(0).to_pylist()], np.int64)
                keys = keys << 26 | spread >> 6  # copies of one text stay neighbours, and can still be dealt out
                sizes = [len(t) // encode.kind.itemsize for t in tokens]
                yield pa.record_batch([batch.column(0), pa.array(keys), pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "key", "doc_tokens", "ids"])
        free_memory()

    return run


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    Columns: doc_id, start (the document's tokens before the piece), length, ids_crc32 (of the
    piece's ids as little-endian 32-bit integers), doc_tokens (with the closing id), sequence_id,
    offset (in the sequence), token_ids.  ``tokenizer`` is the path of a byte-level tokenizer file that
    all executors can read.  NULL and empty texts have the closing id only; repeated rows
    are packed each.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    kind = _id_type(Tokenizer.from_file(tokenizer))  # not kept open here: only tasks encode
    free_memory()
    tokenized = saved(documents.select(F.col("doc_id").cast("long"), text).mapInArrow(_tokenized(tokenizer), "doc_id long, key long, doc_tokens long, ids binary"))
    order = saved(tokenized.select("key", "doc_tokens"))
    total = order.agg(F.sum("doc_tokens")).first()[0] or 0
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // 8_000_000 + 1)
    cuts = np.unique(np.array(order.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts) if total else [], np.int64))

    def part_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    def part(column: str):
        def udf(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return part_of(keys)

        return F.arrow_udf(udf, "int")(column).alias("part")

    sizes = dict(order.select(part("key"), "doc_tokens").groupBy("part").agg(F.sum("doc_tokens")).collect())
    before, starts = 0, {}
    for p in sorted(sizes):
        starts[p] = before
        before += sizes[p]

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("ids", "ascending")])
        at, rows = starts[table.column("part")[0].as_py()], []
        for doc, size, data in zip(table.column("doc_id").to_pylist(), table.column("doc_tokens").to_pylist(), table.column("ids"), strict=True):
            ids = np.frombuffer(data.as_py(), kind).astype("<u4")
            done = 0
            while done < size:
                length = min(size - done, SEQUENCE - at % SEQUENCE)
                piece = ids[done : done + length].tobytes()
                rows.append((doc, done, length, zlib.crc32(piece), size, at // SEQUENCE, at % SEQUENCE, piece))
                done += length
                at += length
        names = [c.split()[0] for c in PIECES.split(", ")]
        columns = list(zip(*rows, strict=True))
        return pa.table([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], [*names, "token_ids"])

    return tokenized.select(part("key"), "*").groupBy("part").applyInArrow(cut, PIECES + ", token_ids binary")


def packing_report(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, without the tokens themselves."""
    return pack_documents(documents, tokenizer).drop("token_ids")
