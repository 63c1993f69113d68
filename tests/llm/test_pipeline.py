"""The whole pipeline over the smallest tables."""

import os

import pytest

import corpus_pipeline


def test_stages_keep_what_they_should(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert before * 0.4 < docs.count() <= before
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_odd_rows_and_clashing_names(spark, small_dir):
    # texts made up for the test
    rows = [(1, "Some plain words about a river.", 1), (1, "Some plain words about a river.", 1), (None, "Another text without an id, about boats.", 2), (3, None, 3), (4, "", 4), (None, None, 5)]
    names = ["toxicity", "passages", "clean", "_clean", "text_key", "dropped_id", "_doc_id", "n"]
    docs = spark.createDataFrame([(*r, *"x" * len(names)) for r in rows], f"doc_id long, text string, size long, {' string, '.join(names)} string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "size", *names], name
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
    assert sorted(r.size for r in docs.collect()) == [1, 2, 3, 4, 5]
    assert {r.size: r.text for r in docs.collect()} == {s: t for _, t, s in rows}
    assert all(r[n] == "x" for r in docs.collect() for n in names)
