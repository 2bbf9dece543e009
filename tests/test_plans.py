"""Tests for scans and shuffle counts in the physical plans of high-volume jobs."""

import re

import pytest

from changewatch.plans import (
    health,
    receiver,
    recovery,
    replicas,
    replication,
    sink,
    watch,
)


@pytest.fixture
def plan_of(spark, sample_source, capsys):
    def explain(job):
        job(spark, sample_source).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (watch.tokenize, 0),
        (recovery.split_glued_records, 0),
        (watch.token_counts, 1),
        (receiver.frame_lines, 1),
        (health.flush_batches, 1),
        (replicas.replica_compare, 1),
        (replication.stale_writes, 1),
        (replication.cells_changed_between, 1),
        (watch.running_counts, 2),
        (receiver.receive_first_line, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_number_of_shuffles(plan_of, job, shuffles):
    plan = plan_of(job)
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE)) == shuffles
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_running_counts_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<ts:timestamp,line:string>" in plan_of(
        watch.running_counts
    )


def test_encode_compare_pushes_down_filter_and_prunes_cells_column(plan_of):
    plan = plan_of(sink.encode_compare)
    assert "EqualTo(op,compare)" in plan
    assert "cells" not in re.search("ReadSchema: .*", plan).group()


def test_head_per_tick_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial.*\) Exchange",
        plan_of(receiver.head_per_tick),
        re.DOTALL,
    )
