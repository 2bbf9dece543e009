"""Tests for the incremental behavior of streaming jobs: console output, late data, state and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from time import monotonic, sleep

import pytest

from changewatch.learning.thresholds import stream_learned_anomalies
from changewatch.plans.recovery import replay_sink_logs
from changewatch.sources.commits import UpsertTable, read_output
from changewatch.streaming import (
    counts,
    counts_sql,
    monitors,
    receiver,
    replication,
    sink,
    tail,
    watch,
    watch_sql,
)
from changewatch.streaming.runner import Pace
from tests.support import (
    BASE_TIME,
    append_parquet_file,
    assert_matches_sql,
    make_change_event,
    cell,
    line,
    rows,
    second,
    write_source,
)


def test_tail_prints_one_page_per_interval(spark, tmp_path, capsys):
    lines = [line(n, 1, f"line {n}") for n in range(12)] + [line(20, 2, None)]
    tail.stream_tail(
        spark,
        write_source(tmp_path, feed_lines=lines),
        pace=Pace(batch_interval_ms=2_000),
    )
    output_lines = [
        text for text in capsys.readouterr().out.splitlines() if text.strip("-")
    ]
    first_page = ["Time: 1738627202000 ms", *(f"line {n}" for n in range(10)), "..."]
    assert output_lines == [*first_page, "Time: 1738627204000 ms", "null"]


def test_tail_lines_prints_ten_lines_per_micro_batch(spark, tmp_path, capsys):
    tail.tail_lines(
        spark,
        write_source(tmp_path, feed_lines=[line(n, n, f"line {n}") for n in range(12)]),
    )
    header, *page = [
        text for text in capsys.readouterr().out.splitlines() if text.strip("-")
    ]
    assert header.startswith("Time: ")
    assert page == [*(f"line {n}" for n in range(10)), "..."]


def test_watch_prints_ten_alerts_per_tick_without_repeating_ticks(
    spark, tmp_path, target, capsys
):
    source = write_source(
        tmp_path,
        feed_lines=[line(n, 1, f"t{n} " * 11) for n in range(12)] + [line(20, 5, None)],
    )
    assert watch.stream_anomalies(spark, source, target).count() == 12
    append_parquet_file(source, "feed_lines", [line(21, 2, "t0"), line(22, 10, None)])
    assert watch.stream_anomalies(spark, source, target).count() == 24
    output = capsys.readouterr().out
    assert (output.count("Time: "), output.count("anomaly detected on")) == (2, 20)


def test_first_crossing_is_emitted_on_tick_close_and_updated_by_late_data(
    spark, tmp_path, target
):
    source = write_source(tmp_path, feed_lines=[line(1, 1, "a " * 6)])

    def append_and_get_alerts(*lines):
        append_parquet_file(source, "feed_lines", lines)
        return rows(watch.stream_first_crossing(spark, source, target).drop("message"))

    assert append_and_get_alerts() == []
    assert append_and_get_alerts(line(2, 30, "b")) == [("a", second(10), 12)]
    assert append_and_get_alerts(line(3, 2, "a " * 5)) == [("a", second(5), 11)]


def test_watch_matches_sql_after_many_out_of_order_batches(
    spark, awkward_tables, tmp_path, target
):
    lines = sorted(awkward_tables["feed_lines"], key=lambda row: row[1])
    source = write_source(tmp_path / "source")
    for start in (0, 140, 70, 280, 350, 210):
        append_parquet_file(source, "feed_lines", lines[start : start + 70])
    watch.stream_anomalies(spark, source, target, pace=Pace(max_files_per_batch=1))
    assert_matches_sql(
        read_output(spark, f"{target}/alerts"), watch_sql.CLOSED_ANOMALIES, source
    )


def test_backfill_is_not_recounted_on_restart(spark, tmp_path, target):
    source = write_source(
        tmp_path,
        feed_lines=[line(1, -60, "a " * 5), line(2, -1, "a"), line(3, 5, None)],
    )
    assert rows(watch.backfill_then_stream(spark, source, target)) == [
        ("a", second(5), 12)
    ]
    append_parquet_file(source, "feed_lines", [line(4, 6, "a"), line(5, 10, None)])
    assert rows(watch.backfill_then_stream(spark, source, target)) == [
        ("a", second(5), 12),
        ("a", second(10), 13),
    ]


def test_partial_line_is_buffered_across_batches_and_its_alert_retracted(
    spark, tmp_path, target
):
    source = write_source(tmp_path, wire_messages=[(1, 1, second(1), "x\na a a a a a")])
    assert rows(
        watch.stream_wire_anomalies(spark, source, target), "token", "tick"
    ) == [("a", second(10))]
    append_parquet_file(
        source, "wire_messages", [(1, 2, second(6), "b ab ab ab ab ab\n")]
    )
    assert rows(
        watch.stream_wire_anomalies(spark, source, target), "token", "tick"
    ) == [("ab", second(15))]


def test_expired_tokens_are_evicted_and_late_line_still_merges_their_runs(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path,
        feed_lines=[line(1, 1, "a " * 6), line(2, 101, "a " * 6), line(3, 500, "b")],
    )
    assert watch.stream_expiring_anomalies(spark, source, target).count() == 2
    assert set(rows(read_output(spark, f"{target}/state/open_runs"), "token")) == {
        ("b",)
    }
    append_parquet_file(source, "feed_lines", [line(4, 51, "a")])
    merged_df = watch.stream_expiring_anomalies(spark, source, target)
    assert rows(merged_df) == [("a", second(5), second(110), second(10), 26)]


@pytest.mark.parametrize("job", [counts.stream_window_counts, stream_learned_anomalies])
def test_counts_update_without_reading_previous_results(
    spark, tmp_path, target, monkeypatch, job
):
    original_read, lookups = UpsertTable.read, []

    def read_spy(table, session, before=None):
        if before is not None:
            lookups.append(table.path)
        return original_read(table, session, before)

    monkeypatch.setattr(UpsertTable, "read", read_spy)
    source = write_source(tmp_path, feed_lines=[line(1, 1, "a a")])
    job(spark, source, target)
    append_parquet_file(source, "feed_lines", [line(2, 2, "a")])
    job(spark, source, target)
    assert rows(read_output(spark, f"{target}/window_counts")) == [
        ("a", second(5), 3),
        ("a", second(10), 3),
    ]
    assert len(lookups) == 0


def test_lines_reclassified_as_late_by_out_of_order_data_are_quarantined(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path, feed_lines=[line(1, 20, "early"), (2, second(20), None, 1, "undated")]
    )
    assert set(
        rows(counts.stream_event_time_counts(spark, source, target), "token")
    ) == {("early",)}
    append_parquet_file(source, "feed_lines", [(3, second(1), second(51), 1, "ahead")])
    assert set(
        rows(counts.stream_event_time_counts(spark, source, target), "token")
    ) == {("ahead",)}
    quarantined_df = spark.read.parquet(f"{target}/set_aside_lines").select(
        "line_id", "sent_at", "line", "reason"
    )
    assert_matches_sql(
        quarantined_df,
        f"SELECT * FROM ({counts_sql.CLASSIFIED_LINES}) WHERE reason IS NOT NULL",
        source,
    )


def test_gateway_silence_is_reported_before_traffic_resumes(spark, tmp_path, target):
    source = write_source(
        tmp_path,
        feed_lines=[line(1, 0, "", gateway_id=1), line(2, 31, "", gateway_id=None)],
    )

    def append_and_get_silences(*lines):
        append_parquet_file(source, "feed_lines", lines)
        return rows(
            monitors.stream_gateway_silences(spark, source, target),
            "last_seen",
            "resumed_at",
        )

    assert append_and_get_silences() == [(second(0), None)]
    assert append_and_get_silences(line(3, 60, "")) == [(second(0), second(60))]
    assert append_and_get_silences(line(4, 30, "")) == []


def test_stream_quarantines_malformed_lines(spark, tmp_path, target):
    # The truncated update is synthetic test data.
    source = write_source(
        tmp_path, feed_lines=[line(1, 0, "update:=|Ke"), line(2, 0, "update:=|")]
    )
    replication.stream_lines_to_cells(spark, source, target)
    assert rows(spark.read.parquet(f"{target}/unsound_lines"), "line", "reason") == [
        ("update:=|Ke", "unsound_update")
    ]


def test_backfill_counts_history_that_arrives_after_first_run(spark, tmp_path, target):
    source = write_source(
        tmp_path, feed_lines=[line(1, -60, "a a a"), line(2, 1, "a"), line(3, 5, None)]
    )
    assert rows(watch.backfill_then_stream(spark, source, target)) == []
    append_parquet_file(source, "feed_lines", [line(4, -2, "a a a"), line(5, 10, None)])
    assert rows(watch.backfill_then_stream(spark, source, target)) == [
        ("a", second(5), 13),
        ("a", second(10), 14),
    ]


def test_late_line_is_printed_only_if_it_sorts_into_first_page(
    spark, tmp_path, target, capsys
):
    source = write_source(
        tmp_path, feed_lines=[line(n, 1, f"line {n}") for n in range(10, 20)]
    )
    tail.stream_tail(spark, source, target, pace=Pace(silent=True))
    append_parquet_file(source, "feed_lines", [line(30, 1, "too late")])
    tail.stream_tail(spark, source, target)
    assert capsys.readouterr().out == ""
    append_parquet_file(source, "feed_lines", [line(1, 1, "first of all")])
    tail.stream_tail(spark, source, target)
    assert [text for text in capsys.readouterr().out.splitlines() if text.strip("-")][
        1:
    ] == ["first of all", "..."]


def test_feed_anomalies_report_idle_ticks_and_reopen_them_if_closing_line_is_retracted(
    spark, tmp_path, target, capsys
):
    burst_event = make_change_event(
        1, "update", cells=[cell("k", "f", "q", " " + "a " * 6, 1)]
    )
    source = write_source(
        tmp_path, change_events=[burst_event, make_change_event(21, "flush", conn_id=2)]
    )
    alerts_df = watch.stream_feed_anomalies(spark, source, target)
    assert rows(alerts_df, "token", "tick") == [
        ("a", second(tick)) for tick in (10, 15, 20)
    ]
    assert capsys.readouterr().out.count("anomaly detected on a (12)") == 3
    append_parquet_file(
        source, "change_events", [make_change_event(12, "update", conn_id=2)]
    )
    assert rows(
        watch.stream_feed_anomalies(spark, source, target), "token", "tick"
    ) == [("a", second(10))]


def test_message_older_than_all_retained_line_breaks_is_still_framed(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(receiver, "_STRETCHES_HELD", 2)
    source = write_source(
        tmp_path, wire_messages=[(1, 10, second(1), "x\na a a a a a")]
    )
    for seq in (20, 30, 40):
        append_parquet_file(source, "wire_messages", [(1, seq, second(seq), "\n")])
    assert (
        watch.stream_wire_anomalies(
            spark, source, target, pace=Pace(max_files_per_batch=1)
        ).count()
        == 1
    )
    append_parquet_file(source, "wire_messages", [(1, 15, second(2), "b")])
    assert watch.stream_wire_anomalies(spark, source, target).count() == 0


def test_late_line_restores_evicted_runs_that_had_not_alerted(spark, tmp_path, target):
    early_lines = [line(n, 60 * n, "a") for n in range(5)]
    source = write_source(tmp_path, feed_lines=[*early_lines, line(9, 5000, "b")])
    assert rows(watch.stream_expiring_anomalies(spark, source, target)) == []
    append_parquet_file(source, "feed_lines", [line(5, 300, "a")])
    assert rows(watch.stream_expiring_anomalies(spark, source, target)) == [
        ("a", second(5), second(310), second(305), 12)
    ]


@pytest.mark.parametrize(
    "job",
    [
        watch.stream_expiring_anomalies,
        counts.stream_event_time_counts,
        monitors.stream_hot_rows,
    ],
)
def test_state_size_stays_bounded_as_input_grows(spark, tmp_path, job):
    def count_state_rows(duration_s):
        offsets = range(0, duration_s, 10)
        lines = [line(n, n, f"word{n}") for n in offsets]
        changes = [make_change_event(n, "delete", f"row{n}") for n in offsets]
        target = tmp_path / f"target-{duration_s}"
        job(
            spark,
            write_source(
                tmp_path / f"source-{duration_s}",
                feed_lines=lines,
                change_events=changes,
            ),
            str(target),
        )
        return sum(
            read_output(spark, str(table)).count() for table in target.glob("state/*")
        )

    assert count_state_rows(6000) == count_state_rows(600) < 100


def test_streaming_sink_log_is_replayable_text(spark, tmp_path, target):
    update_event = make_change_event(2, "update", cells=[cell("k", "f", "q", "é", 7)])
    lookup_tables = {
        "sink_connections": [(1, 4, second(0), None, None)],
        "gateways": [(4, "north", "sink.invalid", 9)],
    }
    source = write_source(tmp_path, change_events=[update_event], **lookup_tables)
    sink.stream_sink_logs(spark, source, target)
    append_parquet_file(
        source,
        "change_events",
        [
            make_change_event(1, "flush"),
            update_event,
            make_change_event(3, "close"),
            make_change_event(4, "unheard of"),
        ],
    )

    update_text = "update:=|Key:k|Family:f|Qualifier:q|Value:é|Timestamp:7|"
    expected = [
        (1, 0, f"connected to host:port sink.invalid:9flush{update_text}", 1),
        (1, 1, "close: ", 0),
    ]
    assert rows(sink.stream_sink_logs(spark, source, target)) == expected
    log_text = "".join(
        path.read_text("utf-8") for path in Path(target, "live_logs").rglob("*.txt")
    )
    assert (log_text.count("connected to"), log_text.count(update_text)) == (1, 1)
    assert rows(
        spark.read.parquet(f"{target}/rejected_calls"), "change_id", "reason"
    ) == [(4, "unknown_op")]
    for folder in (target, f"{target}/live_logs"):
        assert rows(replay_sink_logs(spark, folder)) == [
            (1, 0, 0, "k", "f", "q", "é", 7, "sink.invalid:9")
        ]


def test_wall_clock_watch_in_follow_mode_alerts_on_burst_without_further_input(
    spark, tmp_path, target
):
    recent_offset_s = (datetime.now(UTC) - BASE_TIME).total_seconds() - 5
    source = write_source(tmp_path, feed_lines=[line(1, recent_offset_s, "a " * 11)])

    def has_alerted():
        return (
            Path(target, "alerts", "view.sql").exists()
            and not read_output(spark, f"{target}/alerts").isEmpty()
        )

    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(batch_interval_ms=500, follow=True)
        future = pool.submit(
            watch.stream_anomalies, spark, source, target, wall_clock=True, pace=trigger
        )
        deadline = monotonic() + 120
        try:
            while not future.done() and monotonic() < deadline and not has_alerted():
                sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert set(rows(read_output(spark, f"{target}/alerts"), "token")) == {("a",)}


def test_follow_mode_processes_new_files_until_stopped(spark, tmp_path, target):
    source = write_source(tmp_path, feed_lines=[line(1, 0, "first")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            tail.tail_lines,
            spark,
            source,
            target,
            pace=Pace(batch_interval_ms=100, follow=True),
        )
        deadline = monotonic() + 60
        while not spark.streams.active and not future.done() and monotonic() < deadline:
            sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(source, "feed_lines", [line(2, 0, "second")])
            while query.lastProgress.batchId < 1 and monotonic() < deadline:
                query.processAllAvailable()
        finally:
            query.stop()
        assert rows(future.result(), "line") == [("first",), ("second",)]


def test_job_rejects_restart_with_different_parameters(spark, empty_source, target):
    monitors.stream_hot_rows(spark, empty_source, target, threshold=10)
    with pytest.raises(ValueError, match="use a new target"):
        monitors.stream_hot_rows(spark, empty_source, target, threshold=5)


def test_job_restores_session_config(spark, empty_source):
    original_conf = spark.conf.getAll
    watch.stream_first_crossing(spark, empty_source)
    assert spark.conf.getAll == original_conf
