"""Test that multi-step jobs keep no unrecoverable data on executors."""

import pytest

from changewatch.plans import health, health_sql, receiver, receiver_sql
from changewatch.streaming import receiver as live_receiver
from changewatch.streaming import watch, watch_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    receiver.frame_lines: receiver_sql.FRAMED_LINES,
    health.reconnect_chains: health_sql.RECONNECT_CHAINS,
    live_receiver.stream_receive_first_line: receiver_sql.FIRST_LINES,
    watch.stream_anomalies: watch_sql.CLOSED_ANOMALIES,
}


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_results_are_correct_after_executor_loss(spark, awkward_source, losses, job):
    assert_matches_sql(
        job(spark, awkward_source), REFERENCE_SQL_BY_JOB[job], awkward_source
    )
    assert len(losses) > 1
