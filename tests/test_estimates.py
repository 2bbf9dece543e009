"""Tests for the error bounds of jobs that produce approximate results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from changewatch.plans import health, health_sql, tuning, tuning_sql, watch_sql
from changewatch.streaming.counts import stream_heavy_tokens
from changewatch.streaming.runner import Pace
from tests.support import (
    append_parquet_file,
    remove_last_commit,
    rows,
    fetch_sql_rows,
    write_source,
)


@pytest.fixture(params=["large_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_token_counts_are_within_five_percent(spark, source):
    exact = sorted(fetch_sql_rows(tuning_sql.EXACT_DISTINCT_TOKENS, source))
    assert rows(tuning.approx_distinct_tokens(spark, source)) == [
        (
            tick,
            occurrences,
            *(pytest.approx(count, rel=0.05) for count in distinct_counts),
        )
        for tick, occurrences, *distinct_counts in exact
    ]


def test_changed_row_counts_are_within_five_percent(spark, source):
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05)
        for row in fetch_sql_rows(health_sql.EXACT_CHANGED_ROWS, source)
    }
    assert {
        row[:3]: row[3] for row in rows(health.approx_changed_rows(spark, source))
    } == expected


def test_lag_percentiles_are_observed_values_within_rank_error(spark, source):
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(health_sql.EXACT_LAGS, source)}
    actual = {
        row[:2]: row[2:] for row in rows(health.approx_replication_lag(spark, source))
    }
    assert actual.keys() == exact.keys()
    for group_key, (implausible_count, lags) in exact.items():
        assert actual[group_key][:3] == (
            len(lags),
            implausible_count,
            max(lags, default=None),
        )
        for quantile, lag in zip((0.5, 0.95, 0.99), actual[group_key][3:], strict=True):
            assert lag in (lags or [None])
            assert bisect_left(lags, lag) <= (quantile + 0.005) * len(lags)
            assert bisect_right(lags, lag) >= (quantile - 0.005) * len(lags)


def test_heavy_hitter_bounds_hold_across_batches_and_crash_recovery(
    spark, sample_source, tmp_path, target
):
    lines = fetch_sql_rows("SELECT * FROM feed_lines ORDER BY line", sample_source)
    source = write_source(tmp_path, feed_lines=lines[:1000])
    inverse_support = 200
    stream_heavy_tokens(spark, source, target, one_in=inverse_support)
    remove_last_commit(target)
    for start in range(1000, len(lines), 1000):
        append_parquet_file(source, "feed_lines", lines[start : start + 1000])
    actual = rows(
        stream_heavy_tokens(
            spark,
            source,
            target,
            one_in=inverse_support,
            pace=Pace(max_files_per_batch=1),
        )
    )

    exact = {
        token: count
        for token, count, *_ in fetch_sql_rows(watch_sql.TOKEN_COUNTS, source)
    }
    total = sum(exact.values())
    heavy_hitters = {
        token for token, count in exact.items() if count > total / inverse_support
    }
    assert {token for token, _, _ in actual} >= heavy_hitters != set()
    for token, estimate, total_tokens in actual:
        assert total_tokens == total
        assert exact[token] >= total / (2 * inverse_support)
        assert 0 <= exact[token] - estimate <= total / (4 * inverse_support)
    assert (
        max(
            rows(
                spark.read.parquet(f"{target}/summary/versions").select(
                    F.size("counters")
                )
            )
        )
        <= (4 * inverse_support,)
        < (len(exact),)
    )


def test_empty_feed_has_no_heavy_hitters(spark, empty_source):
    assert rows(stream_heavy_tokens(spark, empty_source)) == []
