"""Tests for threshold alerting against hand-computed results and, for other windows, a per-tick reference loop."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from changewatch.functions.ticks import DAY_MS, SlidingWindow
from changewatch.plans import watch, watch_sql
from changewatch.session import temporary_settings
from changewatch.streaming import watch as live_watch
from changewatch.streaming.runner import Pace
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    make_change_event,
    cell,
    line,
    rows,
    second,
    fetch_sql_rows,
    write_source,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
OTHER_WINDOWS = [
    SlidingWindow(10_000, 5_000, 2_000),
    SlidingWindow(25_000, 10_000, -1),
    SlidingWindow(7_000, 7_000),
]


def tokenize(text):
    tokens = [] if text is None else re.split(r"[ \t\n\x0b\f\r+]", text)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def compute_expected_alerts(lines, window, threshold):
    """Compute the reference alerts in plain Python.

    At each tick, add the window's token counts to the running totals and emit every token above the threshold.
    """
    duration, slide, phase = (
        timedelta(milliseconds=ms)
        for ms in (window.window_ms, window.slide_ms, window.phase_ms)
    )
    timestamps = [ts for _, ts, *_ in lines]
    tick = min(timestamps) - (min(timestamps) - EPOCH - phase) % slide
    totals, alerts = Counter(), []
    while tick - duration <= max(timestamps):
        totals.update(
            token
            for _, ts, _, _, text in lines
            if tick - duration <= ts < tick
            for token in tokenize(text)
        )
        alerts += [
            (token, tick, count) for token, count in totals.items() if count > threshold
        ]
        tick += slide
    return sorted(alerts)


def test_each_occurrence_is_counted_in_two_windows(spark, tmp_path):
    source = write_source(tmp_path, feed_lines=[line(1, 1, "a"), line(2, 5, "b")])
    assert rows(watch.running_counts(spark, source)) == [
        ("a", second(5), 1, 1),
        ("a", second(10), 1, 2),
        ("b", second(10), 1, 1),
        ("b", second(15), 1, 2),
    ]


def test_running_count_ranges_expand_to_every_tick(
    spark, awkward_source, awkward_tables
):
    slide = timedelta(seconds=5)
    per_tick_counts = [
        (token, first_tick + step * slide, count)
        for token, first_tick, last_tick, count in rows(
            watch.running_counts_every_tick(spark, awkward_source)
        )
        for step in range((last_tick - first_tick) // slide + 1)
    ]
    assert sorted(per_tick_counts) == compute_expected_alerts(
        awkward_tables["feed_lines"], SlidingWindow(), 0
    )


def test_outliers_are_scored_against_prior_minutes_even_for_large_values(
    spark, tmp_path
):
    def make_update(change_id, qualifier, values):
        return make_change_event(
            change_id,
            "update",
            cells=[None, *(cell("k", "f", qualifier, value, 1) for value in values)],
        )

    large_value = "999999999999999.00"
    first_minute = [
        make_update(1, "q", [f"{large_value}1", f"{large_value}3"] * 5),
        make_update(2, "flat", ["7", "7.0"] * 5),
    ]
    second_minute = [
        make_update(61, "q", [f"{large_value}5", f"{large_value}9", " 1", "1e9"]),
        make_update(62, "flat", ["8"]),
    ]
    actual = rows(
        watch.value_outliers(
            spark,
            write_source(tmp_path, change_events=first_minute * 2 + second_minute),
        )
    )
    assert actual == [
        (
            61,
            2,
            second(61),
            "k",
            "f",
            "q",
            f"{large_value}9",
            10,
            pytest.approx(7 / (10 / 9) ** 0.5),
        )
    ]


def test_outliers_match_reference_sql(spark, sample_source, empty_source):
    actual = rows(watch.value_outliers(spark, sample_source))
    expected = fetch_sql_rows(watch_sql.VALUE_OUTLIERS, sample_source)
    assert (
        actual
        == [(*row[:-1], pytest.approx(row[-1])) for row in sorted(expected)]
        != []
    )
    assert rows(watch.value_outliers(spark, empty_source)) == []


def test_six_occurrences_alert_indefinitely_and_five_never_alert(spark, tmp_path):
    source = write_source(
        tmp_path, feed_lines=[line(1, 1, "six " * 6 + "five " * 5), line(2, 11, None)]
    )
    assert rows(watch.anomalies(spark, source)) == [
        ("six", second(tick), 12, "anomaly detected on six") for tick in (10, 15, 20)
    ]


def test_long_idle_period_emits_each_tick_once(spark, tmp_path):
    source = write_source(
        tmp_path, feed_lines=[line(1, 1, "a " * 11), line(2, 50_000, None)]
    )
    assert rows(watch.anomalies(spark, source), "tick") == [
        (second(tick),) for tick in range(5, 50_011, 5)
    ]


@pytest.mark.parametrize("window", OTHER_WINDOWS, ids=str)
def test_custom_windows_match_reference(spark, awkward_source, awkward_tables, window):
    alerts_df = watch.anomalies(spark, awkward_source, window=window, threshold=7).drop(
        "message"
    )
    assert rows(alerts_df) == compute_expected_alerts(
        awkward_tables["feed_lines"], window, 7
    )


@pytest.mark.parametrize("window", OTHER_WINDOWS, ids=str)
def test_window_counts_match_spark_builtin_window(spark, awkward_source, window):
    # Spark's offset applies to the window start, whereas phase_ms applies to the window end.
    start_offset_ms = (window.phase_ms - window.window_ms) % window.slide_ms
    durations = (
        f"{ms} milliseconds"
        for ms in (window.window_ms, window.slide_ms, start_offset_ms)
    )
    expected_df = (
        watch.tokenize(spark, awkward_source)
        .groupBy("token", F.window("ts", *durations))
        .count()
    )
    counts_df = watch.window_counts(spark, awkward_source, window=window)
    assert rows(counts_df) == rows(expected_df, "token", "window.end", "count")


def test_daily_ticks_ignore_daylight_saving(spark, tmp_path):
    lines = [line(1, 1, "a"), line(2, 70 * 86_400, "a")]
    window = SlidingWindow(2 * DAY_MS, DAY_MS)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        alerts_df = watch.anomalies(
            spark, write_source(tmp_path, feed_lines=lines), window=window, threshold=0
        )
        assert rows(alerts_df.drop("message")) == compute_expected_alerts(
            lines, window, 0
        )


def test_streaming_watch_matches_reference_when_slide_does_not_divide_window(
    spark, awkward_tables, tmp_path
):
    lines = sorted(awkward_tables["feed_lines"], key=lambda row: row[1])
    window = OTHER_WINDOWS[1]
    source = write_source(tmp_path, feed_lines=lines[:150])
    append_parquet_file(source, "feed_lines", lines[150:])
    alerts_df = live_watch.stream_anomalies(
        spark, source, window=window, threshold=7, pace=Pace(max_files_per_batch=1)
    )
    closed_tick_alerts = [
        alert
        for alert in compute_expected_alerts(lines, window, 7)
        if alert[1] <= lines[-1][1]
    ]
    assert rows(alerts_df.drop("message")) == closed_tick_alerts


def test_rerun_overwrites_alerts(spark, tmp_path, target):
    watch.anomalies(
        spark,
        write_source(tmp_path / "one", feed_lines=[line(1, 1, "old " * 6)]),
        target,
    )
    watch.anomalies(
        spark,
        write_source(tmp_path / "two", feed_lines=[line(1, 1, "new " * 6)]),
        target,
    )
    assert rows(spark.read.parquet(f"{target}/alerts"), "token") == [("new",)]


def test_rules_share_wide_panes_without_pruning_tokens_that_can_cross_threshold(
    spark, awkward_tables, tmp_path
):
    # A token needs at least three occurrences to exceed a threshold here: 3 * 3 windows > 8.
    watch_rules = [
        (1, 10_000, 5_000, 0, 30, None),
        (2, 25_000, 10_000, -1_000, 8, 2),
        (3, 500, 500, 0, 3, 2),
    ]
    lines = [
        *awkward_tables["feed_lines"],
        line(6000, 4, "thrice " * 3 + "twice " * 2, gateway_id=2),
    ]
    source = write_source(tmp_path, feed_lines=lines, watch_rules=watch_rules)
    crossings_df = watch.rule_anomalies(spark, source)
    assert_matches_sql(crossings_df, watch_sql.RULE_CROSSINGS, source)
    assert rows(
        crossings_df.filter(F.col("token").endswith("ice")), "rule_id", "token"
    ) == [(2, "thrice")]


def test_invalid_rules_are_reported(spark, awkward_source, target, caplog):
    watch.rule_anomalies(spark, awkward_source, target)
    assert rows(
        spark.read.parquet(f"{target}/rejected_rules"), "rule_id", "reason"
    ) == [
        (6, "slide_not_positive"),
        (7, "slide_wider_than_window"),
        (8, "negative_threshold"),
    ]
    assert "3 watch rule(s) cannot be run" in caplog.text
