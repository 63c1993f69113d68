"""Packing and tokenizing: exact round trips on small rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ratekit.llm import packing
from ratekit.llm.packing import SEQUENCE, WordTokenizer, hilbert_key, pack_documents, packing_report

SCHEMA = "doc_id long, text string"
ODD = ["", " ", "a  b", "a \n b", "x  y", "it's  <|endoftext|> we'll\tgo ", " lead", "\n\n  \nend  ", "naïve — “quote” 12345 ½", "a<|endoftext|>b", "so, end. end.. a's, ʼn! ª: 你好， 你好, \u00ad \u00a0x"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return f"{folder}/byte_bpe_50k.json"


def test_ids_are_the_tokenizers_own(tokenizer):
    rng = random.Random(1)
    encode = WordTokenizer(tokenizer)
    assert encode.quick
    texts = ODD + ["".join(rng.choice("ab'sé \n\t1.") for _ in range(80)) for _ in range(300)]
    for t in texts:
        want = encode.tokenizer.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(encode(t), encode.kind).tolist() == want, repr(t)


def test_new_words_of_many_texts_are_encoded_in_one_go(tokenizer):
    encode = WordTokenizer(tokenizer)
    texts = [*ODD, None, *(f"the w{i} stone\nx{i} wall" for i in range(500))]
    quick, calls = encode.quick, []
    encode.quick = lambda piece: calls.append(piece) or quick(piece)
    found = list(encode.encode_all(pa.array(texts)))
    assert [np.frombuffer(i, encode.kind).tolist() for i in found] == [encode.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sum("w7 " in c or "w7\n" in c for c in calls) == 1 and sum(len(c) > 1000 for c in calls) == 1
    assert len(calls) < len(texts) + 100  # one for each text's first word, which has no space before it


def test_ids_stay_right_when_known_words_are_dropped(tokenizer, monkeypatch):
    monkeypatch.setattr(WordTokenizer, "HELD", 3)
    encode = WordTokenizer(tokenizer)
    for t in ("the sea and a stone wall", "old sea stone", "a new wall and the sea"):
        assert np.frombuffer(encode(t), encode.kind).tolist() == encode.tokenizer.encode(t, add_special_tokens=False).ids


def test_a_task_with_more_words_than_it_remembers(tokenizer, monkeypatch):
    monkeypatch.setattr(packing.WordTokenizer, "HELD", 100)
    monkeypatch.setattr(packing.WordTokenizer, "_open", {})
    texts = [" ".join(f"w{i * j % 997}" for j in range(60)) for i in range(1, 200)]
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    (out,) = packing._tokenized(tokenizer)(iter([batch]))
    encode = WordTokenizer(tokenizer)
    for text, data in zip(texts, out["ids"].to_pylist(), strict=True):
        assert np.frombuffer(data, encode.kind).tolist() == [*encode.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_neighbours_on_the_curve_touch():
    side = range(8)
    points = np.array([(x, y, z) for x in side for y in side for z in side])
    key = hilbert_key(points, 3)
    assert sorted(key) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(key)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_pieces_put_the_documents_together_again(spark, tokenizer):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["sea", "stone", "Übung", "42"]) for _ in range(rng.randrange(900))) for _ in range(40)]
    rows = [*enumerate([*texts, *texts[:5], *ODD, None]), (None, "x")]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).selectExpr("1 as key", "*", "2 as part"), tokenizer).collect()
    encode, docs, sequences = WordTokenizer(tokenizer), {}, {}
    for p in pieces:
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
        assert p.ids_crc32 == zlib.crc32(p.token_ids) and p.length * 4 == len(p.token_ids)
    for i, t in rows:
        own = sorted(docs[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in own), "<u4").tolist()
        assert ids == [*encode.tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert len(ids) == own[0].doc_tokens
    for s, own in sequences.items():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == SEQUENCE or s == max(sequences)


def test_no_rows(spark, tokenizer):
    assert packing_report(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_only_tasks_keep_the_tokenizer_open(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(WordTokenizer, "_open", {})
    assert packing_report(spark.createDataFrame([(1, "so be it")], SCHEMA), tokenizer).count() == 1
    assert not WordTokenizer._open
