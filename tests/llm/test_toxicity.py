"""Tests for the toxicity classifier. The insults are synthetic test data."""

import random
from statistics import mean

import pytest

from changewatch.llm import jobs
from changewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_toxic_text(seed, insults):
    return " ".join([generate_text(seed), *random.Random(seed).choices(insults, k=4)])


@pytest.fixture(scope="module")
def model(spark, documents):
    texts = [
        (
            generate_toxic_text(n, ["numbskull", "blockhead", "nincompoop"])
            if n % 5 == 0
            else generate_text(n)
        )
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [*((n, int(n % 5 == 0)) for n in range(201)), (1, None), (None, 1), (0, 1)],
        LABEL_SCHEMA,
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents([*enumerate(texts), (200, None)])), labels_df
    )


def test_detects_unseen_misspellings_via_shared_ngram_embeddings(documents, model):
    misspelt_texts = [
        generate_toxic_text(n, ["numbskulls", "BLOCKHEADDD", "nincomp00p"])
        for n in range(300, 320)
    ]
    predictions = rows(
        score_toxicity(
            documents(
                enumerate(misspelt_texts + [generate_text(n) for n in range(300, 320)])
            ),
            model,
        ),
        "doc_id",
        "predicted",
    )
    assert [predicted for _, predicted in predictions] == [1] * 20 + [0] * 20


def test_long_text_is_not_truncated(documents, model):
    assert rows(
        score_toxicity(
            documents([(1, generate_text(1, 30_000) + " blockhead" * 2_000)]), model
        ),
        "predicted",
    ) == [(1,)]


def test_detects_toxic_passage_in_long_benign_text(documents, model):
    toxic_passage = " ".join(
        generate_toxic_text(n, ["numbskull", "blockhead", "nincompoop"])
        for n in range(400, 406)
    )
    prefix = generate_text(1, 10_000)
    suffix = generate_text(2, 10_000)
    docs = documents(
        [(1, f"{prefix} {toxic_passage} {suffix}"), (2, f"{prefix} {suffix}")]
    )
    assert rows(score_toxicity(docs, model), "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_does_not_flag_repeated_benign_word_resembling_insult(documents, model):
    texts = [
        f"{generate_text(1, 20)}{' number' * repeats}" for repeats in (1, 30, 3_000)
    ]
    assert (
        rows(score_toxicity(documents(enumerate(texts)), model), "predicted")
        == [(0,)] * 3
    )


def test_scores_edge_case_rows(odd_documents, documents, model):
    scored_df = score_toxicity(odd_documents, model)
    assert [0 < score < 0.5 for (score,) in rows(scored_df, "score")] == [
        True
    ] * odd_documents.count()
    assert_extra_columns_preserved(scored_df, ["score", "predicted"])
    assert rows(score_toxicity(documents([]), model)) == []


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(2, 0), (3, 1)], 1)],
)
def test_degenerate_training_data_yields_constant_predictions(
    spark, documents, labels, predicted
):
    docs = documents([(1, "some text"), (2, ""), (3, "?")])
    constant_model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert rows(score_toxicity(docs, constant_model), "predicted") == [(predicted,)] * 3


def test_held_out_recall_and_false_positive_rate(spark, large_source):
    labels = dict(read_table_rows(large_source, "labels", "doc_id", "toxic"))
    predictions = rows(
        jobs.compute_toxicity_scores(spark, large_source).filter("held_out"),
        "doc_id",
        "predicted",
    )
    assert (
        mean(predicted for doc_id, predicted in predictions if labels.get(doc_id) == 1)
        >= 0.9
    )
    assert (
        mean(predicted for doc_id, predicted in predictions if labels.get(doc_id) == 0)
        <= 0.02
    )
