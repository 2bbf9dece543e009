"""Tests for language identification against a reference scorer and held-out documents."""

import math
from collections import Counter
from statistics import mean

import pytest

from changewatch.llm import jobs
from changewatch.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_confidence,
)
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_preserved,
    generate_text,
    read_table_rows,
)
from tests.support import rows

TRAINING_TEXTS = {lang: generate_text(0, 300, lang) for lang in sorted(SYLLABLES)}
LEVELS = (None, 5, 4, 3, 2, 1)


@pytest.fixture(scope="module")
def model(documents):
    labelled = [
        (n, text, lang) for n, (lang, text) in enumerate(TRAINING_TEXTS.items())
    ]
    return fit_language_model(
        documents(
            [
                *labelled,
                labelled[0],
                (7, "unlabelled", None),
                (8, None, "xx"),
                (9, "12", "yy"),
            ]
        )
    )


def features(word, ngram_size):
    padded = word if ngram_size == 1 else f" {word} "
    return (
        [
            padded[start : start + ngram_size]
            for start in range(len(padded) - ngram_size + 1)
        ]
        if ngram_size
        else [word]
    )


def word_scores(word):
    for ngram_size in LEVELS:
        language_counts = [
            Counter(
                feature
                for token in text.split()
                for feature in features(token, ngram_size)
            )
            for text in TRAINING_TEXTS.values()
        ]
        if known_features := [
            feature
            for feature in features(word, ngram_size)
            if any(feature in counts for counts in language_counts)
        ]:
            return [
                mean(
                    math.log(counts[feature] / counts.total() or 2e-7)
                    for feature in known_features
                )
                for counts in language_counts
            ]
    return [0] * len(TRAINING_TEXTS)


def test_scores_back_off_from_words_to_shorter_ngrams(documents, model):
    texts = [
        TRAINING_TEXTS["de"].split()[0],
        "thewhingstouedly",
        "xxçxx",
        "ungx eaux zzz",
        generate_text(1, 5, "fr") + " " + generate_text(1, 4),
    ]
    predictions = rows(
        identify_language(
            documents(enumerate(f"{text.upper()}!" for text in texts)), model
        ),
        "doc_id",
        "lang_pred",
        "score",
    )
    for text, (_, language, score) in zip(texts, predictions, strict=True):
        likelihoods = [
            math.exp(mean(column))
            for column in zip(*map(word_scores, text.split()), strict=True)
        ]
        assert (language, score) == (
            list(TRAINING_TEXTS)[likelihoods.index(max(likelihoods))],
            pytest.approx(max(likelihoods) / sum(likelihoods), rel=1e-5),
        )


def test_long_text_is_not_truncated(documents, model):
    text = generate_text(1, 5_000, "en") + " " + generate_text(1, 20_000, "fr")
    assert rows(
        identify_language(documents([(1, text, "en")]), model), "lang_pred"
    ) == [("fr",)]


def test_handles_edge_case_rows_and_unknown_scripts(odd_documents, documents, model):
    identified_df = identify_language(odd_documents, model)
    predictions = {
        doc_id: prediction
        for doc_id, *prediction in rows(identified_df, "doc_id", "lang_pred", "score")
    }
    assert [predictions[doc_id] for doc_id in (3, 4, 5, 8)] == [["und", 0.0]] * 4
    assert [predictions[doc_id][0] for doc_id in (None, 1, 2, 6)] == [
        "en",
        "en",
        "de",
        "en",
    ]
    assert_extra_columns_preserved(identified_df, ["score"])
    assert rows(
        filter_by_language_confidence(
            documents([(1, "漢字"), (2, None), (3, generate_text(3))]), model
        ),
        "doc_id",
    ) == [(3,)]


def test_filter_keeps_mixed_known_languages_and_drops_out_of_vocabulary_text(
    documents, model
):
    mixed_text = " ".join(generate_text(1, 80, lang) for lang in TRAINING_TEXTS)
    docs = documents(
        [
            (1, mixed_text),
            (2, generate_text(2)),
            (3, generate_text(3, 10) + " слово" * 30),
            (4, "qqçq qçqç"),
        ]
    )
    assert rows(filter_by_language_confidence(docs, model), "doc_id") == [(1,), (2,)]
    assert rows(
        filter_by_language_confidence(docs, model, min_score=0.6), "doc_id"
    ) == [(2,)]
    assert rows(
        identify_language(docs.filter("doc_id > 2"), model), "doc_id", "known_share"
    ) == [(3, 0.25), (4, 0.0)]


def test_filter_evaluates_prediction_udf_once(documents, model):
    plan = (
        filter_by_language_confidence(documents([(1, "a")]), model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("predict(") == 1


def test_empty_model_predicts_undetermined_language(documents):
    empty_model = fit_language_model(documents([]))
    assert rows(
        identify_language(documents([(1, "word")]), empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert rows(identify_language(documents([]), empty_model)) == []


def test_held_out_accuracy(spark, sample_source):
    labels = dict(read_table_rows(sample_source, "documents", "doc_id", "lang"))
    predictions = rows(jobs.languages(spark, sample_source))
    assert [row[0] for row in predictions] == sorted(labels)
    assert (
        mean(
            labels[doc_id] == language
            for doc_id, held_out, language, _ in predictions
            if held_out
        )
        >= 0.98
    )
