"""Every streaming job with an exact result against the SQL that states it, however the rows arrive."""

import random

import pytest

from changewatch.streaming import (
    counts,
    counts_sql,
    monitors,
    monitors_sql,
    receiver,
    receiver_sql,
    replication,
    replication_sql,
    sink,
    sink_sql,
    tail,
    tail_sql,
    watch,
    watch_sql,
)
from changewatch.streaming.runner import Pace
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    TABLE_SCHEMAS,
    append_parquet_file,
    assert_matches_sql,
    remove_last_commit,
    write_source,
)

INPUT_AND_SQL_BY_JOB = {
    sink.stream_change_sink: ("change_events", sink_sql.DELIVERED_MESSAGES),
    sink.fanout_lines: ("feed_lines", sink_sql.RELAYED_LINES),
    sink.stream_dedup_changes: ("change_events", sink_sql.DEDUPLICATED_CALLS),
    sink.stream_sink_logs: ("change_events", sink_sql.REPLAYABLE_LOG_LINES),
    receiver.stream_receive_first_line: ("wire_messages", receiver_sql.RECEIVED_LINES),
    receiver.stream_archive_lines: ("feed_lines", receiver_sql.ARCHIVED_LINES),
    tail.tail_lines: ("feed_lines", tail_sql.PASSTHROUGH_LINES),
    tail.stream_tail: ("feed_lines", tail_sql.DISPLAYED_LINES),
    tail.stream_feed_tail: ("change_events", tail_sql.DISPLAYED_FEED_LINES),
    counts.stream_window_counts: ("feed_lines", counts_sql.ARRIVAL_TIME_COUNTS),
    counts.stream_event_time_counts: ("feed_lines", counts_sql.EVENT_TIME_COUNTS),
    watch.stream_anomalies: ("feed_lines", watch_sql.CLOSED_ANOMALIES),
    watch.stream_first_crossing: ("feed_lines", watch_sql.CLOSED_FIRST_CROSSINGS),
    watch.backfill_then_stream: ("feed_lines", watch_sql.ALERTS_AFTER_CUTOVER),
    watch.stream_wire_anomalies: ("wire_messages", watch_sql.WIRE_ANOMALIES),
    watch.stream_feed_anomalies: ("change_events", watch_sql.CLOSED_FEED_ANOMALIES),
    watch.stream_expiring_anomalies: ("feed_lines", watch_sql.EXPIRING_ANOMALIES),
    monitors.stream_hot_rows: ("change_events", monitors_sql.HOT_ROWS),
    monitors.stream_gateway_silences: ("feed_lines", monitors_sql.GATEWAY_SILENCES),
    replication.stream_apply_changes: ("change_events", replication_sql.LIVE_REPLICA),
    replication.stream_table_totals: ("change_events", replication_sql.TABLE_TOTALS),
    replication.stream_value_index: ("change_events", replication_sql.VALUE_INDEX),
    replication.stream_lines_to_cells: ("feed_lines", replication_sql.NEWEST_CELLS),
}

pytestmark = pytest.mark.parametrize(
    "job", INPUT_AND_SQL_BY_JOB, ids=lambda job: job.__name__
)


def split_into_three_batches(job, table_rows):
    """Deal the rows out roughly by time, a third of them at random."""
    time_of = list(TABLE_SCHEMAS[INPUT_AND_SQL_BY_JOB[job][0]]).index("ts")
    rng, deliveries = random.Random(3), ([], [], [])
    for rank, row in enumerate(sorted(table_rows, key=lambda row: row[time_of])):
        turn = rng.randrange(3) if rng.random() < 1 / 3 else 3 * rank // len(table_rows)
        deliveries[turn].append(row)
    return deliveries


def as_trades(value):
    """Give two of the odd columns the names that the table totals follow."""
    if isinstance(value, dict):
        return {name: as_trades(each) for name, each in value.items()}
    if isinstance(value, list | tuple):
        return type(value)(map(as_trades, value))
    return {"meter": "trade", "temp": "total", "logins": "stage"}.get(value, value)


def make_sql_check(source, may_be_empty=False):
    return lambda spark, job: assert_matches_sql(
        job(spark, source), INPUT_AND_SQL_BY_JOB[job][1], source, may_be_empty
    )


def test_sample_tables(check_job, sample_source):
    check_job(make_sql_check(sample_source))


def test_odd_rows_out_of_order_across_a_crash(check_job, awkward_tables, tmp_path):
    def check(spark, job):
        table, sql = INPUT_AND_SQL_BY_JOB[job]
        tables = (
            as_trades(awkward_tables)
            if job is replication.stream_table_totals
            else awkward_tables
        )
        first, second, third = split_into_three_batches(job, tables[table])
        source = write_source(
            tmp_path / job.__name__ / "source", **{**tables, table: first}
        )
        target = str(tmp_path / job.__name__ / "target")
        append_parquet_file(source, table, second)
        job(spark, source, target, pace=Pace(max_files_per_batch=1))

        remove_last_commit(target)
        append_parquet_file(source, table, third)
        assert_matches_sql(
            job(spark, source, target, pace=Pace(max_files_per_batch=1)), sql, source
        )

    check_job(check, CLUSTER_LIKE_SETTINGS)


def test_empty_tables(check_job, empty_source):
    check_job(make_sql_check(empty_source, may_be_empty=True))
