"""Compare every batch job that produces exact results against its reference SQL."""

import pytest

from changewatch.plans import (
    health,
    health_sql,
    receiver,
    receiver_sql,
    recovery,
    recovery_sql,
    replicas,
    replicas_sql,
    replication,
    replication_sql,
    sink,
    sink_sql,
    tuning,
    tuning_sql,
    watch,
    watch_sql,
)
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    sink.encode_changes: sink_sql.ENCODED_CHANGES,
    sink.encode_markers: sink_sql.ENCODED_MARKERS,
    sink.encode_compare: sink_sql.ENCODED_COMPARES,
    sink.bootstrap_feed: sink_sql.BOOTSTRAP_MESSAGES,
    sink.write_sink_logs: sink_sql.SINK_LOG_LINES,
    sink.export_changes_json: sink_sql.DISTINCT_CALLS,
    sink.unsafe_cell_audit: sink_sql.UNSAFE_FIELDS,
    receiver.frame_lines: receiver_sql.FRAMED_LINES,
    receiver.receive_first_line: receiver_sql.FIRST_LINES,
    receiver.head_per_tick: receiver_sql.TAIL_PAGES,
    receiver.line_quality_report: receiver_sql.LINE_QUALITY,
    watch.tokenize: watch_sql.TOKENS,
    watch.token_counts: watch_sql.TOKEN_COUNTS,
    watch.window_counts: watch_sql.WINDOW_COUNTS,
    watch.running_counts: watch_sql.RUNNING_COUNTS,
    watch.running_counts_every_tick: watch_sql.RUNNING_COUNT_SPANS,
    watch.anomalies: watch_sql.ANOMALIES,
    watch.feed_anomalies: watch_sql.FEED_ANOMALIES,
    watch.rule_anomalies: watch_sql.RULE_CROSSINGS,
    watch.alert_evidence: watch_sql.ALERT_EVIDENCE,
    watch.alert_groups: watch_sql.ALERT_GROUPS,
    tuning.state_growth: tuning_sql.STATE_GROWTH,
    tuning.threshold_sweep: tuning_sql.THRESHOLD_SWEEP,
    tuning.burst_episodes: tuning_sql.BURST_EPISODES,
    tuning.top_tokens_per_window: tuning_sql.TOP_TOKENS,
    tuning.token_spikes: tuning_sql.TOKEN_SPIKES,
    recovery.decode_update_lines: recovery_sql.DECODED_CELLS,
    recovery.decode_wire_messages: recovery_sql.DECODED_CALLS,
    recovery.split_glued_records: recovery_sql.CONCATENATED_RECORDS,
    recovery.replay_sink_logs: recovery_sql.RECOVERED_CELLS,
    replication.apply_changes: replication_sql.MERGED_REPLICA,
    replication.compact_change_feed: replication_sql.COMPACTED_FEED,
    replication.cells_changed_between: replication_sql.CHANGED_CELLS,
    replication.cell_history: replication_sql.CELL_HISTORY,
    replication.answer_compares: replication_sql.COMPARE_RESULTS,
    replication.stale_writes: replication_sql.STALE_WRITES,
    replicas.replica_compare: replicas_sql.REPLICA_DIFFERENCES,
    replicas.replica_repair_feed: replicas_sql.REPAIR_MESSAGES,
    replicas.retain_versions: replicas_sql.RETAINED_VERSIONS,
    replicas.cells_to_typed_rows: replicas_sql.TYPED_ROWS,
    health.call_gaps: health_sql.CALL_GAPS,
    health.connection_summary: health_sql.CONNECTION_SUMMARY,
    health.flush_batches: health_sql.FLUSH_BATCHES,
    health.first_line_loss: health_sql.FIRST_LINE_LOSS,
    health.reconcile_log_and_wire: health_sql.LOG_AND_WIRE_AGREEMENT,
    health.reconnect_chains: health_sql.RECONNECT_CHAINS,
    health.column_profile: health_sql.COLUMN_PROFILE,
    health.row_key_split_points: health_sql.SPLIT_POINTS,
}

pytestmark = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def make_sql_check(source, may_be_empty=False):
    return lambda spark, job: assert_matches_sql(
        job(spark, source), REFERENCE_SQL_BY_JOB[job], source, may_be_empty
    )


def test_sample_tables(check_job, sample_source):
    check_job(make_sql_check(sample_source))


def test_edge_cases(check_job, awkward_source):
    check_job(make_sql_check(awkward_source))


def test_edge_cases_with_hot_key_splitting(check_job, awkward_source):
    check_job(make_sql_check(awkward_source), CLUSTER_LIKE_SETTINGS)


def test_empty_tables(check_job, empty_source):
    check_job(make_sql_check(empty_source, may_be_empty=True))
