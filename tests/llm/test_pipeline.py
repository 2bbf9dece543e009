"""End-to-end tests for the corpus pipeline. The credential is a dummy value."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from changewatch.llm import tokenization
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def test_each_stage_applies_its_transformation(spark, documents, tmp_path):
    secret_row = (
        20,
        f'{generate_text(20)} token = "{"0123456789abcdef" * 2}"',
        "en",
        "a",
    )
    uppercase_duplicate = (21, generate_text(1).upper(), "en", "b")
    docs = with_conflicting_columns(
        documents([*EDGE_CASE_DOCUMENTS, secret_row, uppercase_duplicate])
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_outputs.append(spark.read.parquet(str(tmp_path / name)))
        docs = with_conflicting_columns(stage_outputs[-1])
    identified_df, deduplicated_df, redacted_df, mixed_df, encoded_df = stage_outputs

    assert all(df.dtypes == documents([]).dtypes for df in stage_outputs[:-1])
    assert rows(identified_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 1, 2, 6, 20, 21)
    ]
    assert rows(deduplicated_df, "doc_id") == [(1,), (2,), (6,), (20,)]
    redacted_text = f'{generate_text(20)} token = "<SECRET>"'
    assert rows(redacted_df) == [
        *rows(deduplicated_df)[:3],
        (20, redacted_text, "en", "a", len(redacted_text)),
    ]
    assert set(rows(mixed_df)) <= set(rows(redacted_df))
    assert Counter(rows(mixed_df.filter("source = 'a'"), "doc_id")) == {
        (1,): 2,
        (20,): 2,
    }
    decoded_df = tokenization.decode(encoded_df, tokenization.load_vocabulary(spark))
    assert rows(decoded_df, "doc_id", "text") == rows(mixed_df, "doc_id", "text")


def test_empty_input_returns_no_rows(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
