"""Tests for source mixing with entropy balancing: target sizes, sampling rates and copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changewatch.llm import jobs, jobs_sql
from changewatch.llm.corpus import read_corpus_table
from changewatch.llm.mixing import mix_sources, rotating_weights, with_copy_counts
from tests.llm.support import assert_extra_columns_preserved, run_sql_on_documents
from tests.support import rows

COLUMNS = ["doc_id", "source", "size", "target", "rate", "copies"]


def compute_expected_targets(sizes, pattern, share, cap):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: pattern[rank % len(pattern)]
        for rank, source in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = (share * sum(sizes.values()) - sum(targets.values())) / (
            sum(weights.values()) or 1
        )
        capped_targets = {
            source: cap * sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > cap * sizes[source]
        }
        targets |= capped_targets or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_balanced(actual, pattern, share, cap):
    by_source = defaultdict(list)
    for _, source, *values in actual:
        by_source[source].append(values)
    targets = compute_expected_targets(
        {
            source: sum(row[0] for row in source_rows)
            for source, source_rows in by_source.items()
        },
        pattern,
        share,
        cap,
    )
    for source, source_rows in by_source.items():
        assert [target for _, target, _, _ in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert sum(size * rate for size, _, rate, _ in source_rows) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (
            abs(
                sum(size * copies for size, _, _, copies in source_rows)
                - targets[source]
            )
            <= max(source_rows)[0] / 2
        )
        assert all(
            math.floor(rate) <= copies <= math.ceil(rate) <= cap
            for _, _, rate, copies in source_rows
        )
        tilts = [
            math.log(rate) / size
            for size, _, rate, _ in source_rows
            if size and 1e-200 < rate < cap
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_source):
    mixed_df = jobs.compute_source_mix(spark, sample_source)
    assert_balanced(rows(mixed_df, *COLUMNS), (3, 1, 2), 1.5, 2)
    expected = run_sql_on_documents(
        jobs_sql.DOCUMENT_SIZES, read_corpus_table(spark, sample_source, "documents")
    )
    assert rows(mixed_df, "doc_id", "size", "source_size") == expected
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("like_a_cluster", "losses")
@pytest.mark.parametrize(
    ("pattern", "share", "cap"),
    [((1, 50, 0), 0.3, 4), ((1,), 3.0, 2)],
    ids=["steep", "beyond_the_caps"],
)
def test_mix_is_order_independent_with_skewed_sources_and_sizes(
    documents, pattern, share, cap
):
    rng = random.Random(1)
    sources = ["hot"] * 4 + [None, "￿", "😀", "Z", "a"]
    input_rows = [
        (n, "w " * int(rng.paretovariate(1.2) * 5), None, rng.choice(sources))
        for n in range(1500)
    ]
    actual = rows(
        with_copy_counts(documents(input_rows), rotating_weights(pattern), share, cap),
        *COLUMNS,
    )
    assert_balanced(actual, pattern, share, cap)
    assert (
        rows(
            with_copy_counts(
                documents(input_rows[::-1]).repartition(5),
                rotating_weights(pattern),
                share,
                cap,
            ),
            *COLUMNS,
        )
        == actual
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_ranks_and_balances_many_sources_across_tasks(documents, monkeypatch):
    monkeypatch.setattr("changewatch.llm.corpus.NARROW_ROWS_PER_TASK", 100)
    rng = random.Random(2)
    sources = [None, "", "😀", "￿", *(f"host{n}" for n in range(300))]
    input_rows = [
        (n, "w " * rng.randrange(30), None, rng.choice(sources)) for n in range(2000)
    ]
    copy_counts_df = with_copy_counts(
        documents(input_rows), rotating_weights((3, 1, 2)), 1.5, 2
    )
    assert_balanced(rows(copy_counts_df, *COLUMNS), (3, 1, 2), 1.5, 2)


def test_rounds_copy_counts_per_row_for_null_ids(documents):
    docs = documents([(None, f"text {n}") for n in range(100)])
    assert mix_sources(docs, F.lit(1), 1.5, 2).count() == 150


def test_replicates_edge_case_rows_by_copy_count(odd_documents):
    weight = F.when(F.col("source") != "é", 1).when(F.col("source").isNull(), 2)
    copy_counts_df = with_copy_counts(odd_documents, weight, 1.5, 2)
    assert set(rows(copy_counts_df, "doc_id", "copies")) >= {
        (None, 2),
        (1, 2),
        (3, 1),
        (4, 1),
        (5, 1),
        (7, 0),
        (8, 2),
    }
    assert_extra_columns_preserved(copy_counts_df, ["size", "target", "rate", "copies"])

    mixed_df = mix_sources(odd_documents, weight, 1.5, 2)
    assert mixed_df.dtypes == odd_documents.dtypes
    assert Counter(rows(mixed_df, "doc_id")) == Counter(
        (row[0],)
        for row in rows(copy_counts_df, "doc_id", "copies")
        for _ in range(row[1])
    )


def test_empty_input_returns_empty_mix(documents):
    assert rows(mix_sources(documents([]), rotating_weights([1]), 1.5, 2)) == []
