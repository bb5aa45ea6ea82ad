"""The stages one after the other over a folder of documents."""

from __future__ import annotations

import os

import pytest

PROSE = ("the quick brown fox jumps over a lazy dog and the old man of the sea was in the house with his friends "
         "when it began to rain on the hills and they had to stay there for the night")


def test_stages_judge_rows(spark, small_dir):
    """Rows made up for the test: repeated, sharing an id, null, empty, very long, and a column that a stage also uses."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    import corpus_pipeline

    other = " ".join(reversed(PROSE.split()))
    last = other + " " * 1_100_000 + PROSE + " and this is the end of a text with its token=abcdef123"
    rows = [(1, PROSE, "x"), (1, PROSE, "x"), (2, other, "y"), (2, PROSE + "\n", "y"), (3, None, None), (4, "", "z"), (5, last, "z")]
    docs = spark.createDataFrame([(i, t, None if t is None else len(t), s) for i, t, s in rows],
                                 "doc_id long, text string, n_chars long, secret_spans string")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small_dir).count() == 0
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts == [5, 3, 3, 3]
    assert sorted(r.secret_spans for r in docs.collect())[1:] == ["y", "z"]
    assert docs.where("text like '%[secret]' and n_chars = length(text)").count() == 1
    pack = corpus_pipeline.STAGES[-1][1]
    assert pack(spark, docs.limit(0), small_dir).count() == 0
    assert pack(spark, docs, small_dir).where("doc_id = 5").count() > 500


def test_stages_keep_columns_and_only_drop_what_they_judge(spark, small_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    import corpus_pipeline

    docs = first = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count() < first.count()
