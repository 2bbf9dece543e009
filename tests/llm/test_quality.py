"""Tests for quality rules against SQL and the likelihood ratio against labels. Low-quality texts are synthetic."""

import math
import random
from statistics import mean

import pytest

from changewatch.llm import jobs, jobs_sql
from changewatch.llm.corpus import is_held_out, read_corpus_table
from changewatch.llm.quality import fit_log_ratios, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    generate_text,
    run_sql_on_documents,
    read_table_rows,
)
from tests.support import rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_hand_computed_values(documents):
    text = "a b c #\n \na b c #\n \nx a b 😀<"
    assert rows(
        score_quality(documents([(1, text), (2, "a a a a"), (3, None)]), [0.0]),
        *METRIC_COLUMNS,
    ) == [
        (1, 12, 13, 3, 1, 8, True),
        (2, 4, 4, 0, 0, 4, True),
        (3, 0, 0, 0, 0, 0, True),
    ]


def test_metrics_match_sql_despite_window_hash_collisions(documents):
    rng = random.Random(1)
    fragments = ["a", "b", "c", "|", "é", " ", " ", " ", "\n", "\r\n", "\xa0", "\x0b"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)
    ] + [row[1] for row in EDGE_CASE_DOCUMENTS]
    docs = documents(enumerate([*texts, " ".join(map(str, range(300_000)))]))
    assert rows(score_quality(docs, [0.0]), *METRIC_COLUMNS) == run_sql_on_documents(
        jobs_sql.TEXT_METRICS, docs
    )


def test_log_ratio_matches_multinomial_likelihoods(documents):
    docs = documents([(1, "good"), (2, "good"), (3, "good"), (4, "junk")])
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id < 3"), prior=1.0)
    actual = rows(
        score_quality(docs.filter("doc_id > 2"), log_ratios), "doc_id", "log_ratio"
    )
    assert actual == [
        (3, pytest.approx(math.log(3 / 2.5), abs=1e-4)),
        (4, pytest.approx(math.log(1 / 1.5), abs=1e-4)),
    ]


def test_log_ratio_rejects_low_quality_text_that_passes_rules(documents):
    docs = documents(
        [
            (
                n,
                (
                    generate_text(n)
                    if n < 300
                    else generate_text(n).upper().replace(" ", "!! ")
                ),
            )
            for n in range(340)
        ]
    )
    scored_df = score_quality(docs, fit_log_ratios(docs, docs.filter("doc_id < 150")))
    assert rows(scored_df, "doc_id", "base_failed", "kept") == [
        (n, False, n < 300) for n in range(340)
    ]


def test_falls_back_to_rules_without_trusted_documents(odd_documents, documents):
    scored_df = score_quality(
        odd_documents, fit_log_ratios(odd_documents, documents([]))
    )
    assert rows(scored_df.filter("kept"), "doc_id", "log_ratio") == [
        (doc_id, 0.0) for doc_id in (None, 1, 1, 2, 6)
    ]
    assert_extra_columns_preserved(scored_df, ["n_words", "log_ratio", "kept"])
    assert (
        rows(score_quality(documents([]), fit_log_ratios(documents([]), documents([]))))
        == []
    )


def test_sample_predictions_match_held_out_labels(spark, sample_source):
    scored_df = jobs.evaluate_document_quality(spark, sample_source)
    assert rows(scored_df, *METRIC_COLUMNS) == run_sql_on_documents(
        jobs_sql.TEXT_METRICS, read_corpus_table(spark, sample_source, "documents")
    )
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    labels = dict(read_table_rows(sample_source, "labels", "doc_id", "quality"))
    predictions = rows(
        scored_df.filter(is_held_out()).filter("NOT base_failed"), "doc_id", "kept"
    )
    assert (
        mean(kept == labels[doc_id] for doc_id, kept in predictions if doc_id in labels)
        >= 0.95
    )
