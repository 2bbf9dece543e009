"""Tests for the invariants that the replica jobs guarantee."""

from decimal import Decimal
from itertools import permutations

import pytest

from changewatch.operators.summaries import compute_index_changes
from changewatch.plans import recovery, replicas, replicas_sql, replication
from changewatch.sources.commits import read_output
from changewatch.streaming import replication_sql
from changewatch.streaming.replication import (
    search_value_index,
    stream_apply_changes,
    stream_table_totals,
    stream_value_index,
)
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    make_change_event,
    cell,
    rows,
    second,
    fetch_sql_rows,
    write_source,
)

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "ts_ms"]


def write(change_id, value, ts_ms):
    return make_change_event(
        change_id, "update", cells=[cell("k", "f", "q", value, ts_ms)]
    )


def test_merge_is_idempotent(spark, awkward_source, target):
    first_result = rows(replication.apply_changes(spark, awkward_source, target))
    assert (
        rows(replication.apply_changes(spark, awkward_source, target)) == first_result
    )
    assert rows(read_output(spark, f"{target}/replica")) == first_result
    assert spark.read.parquet(f"{target}/replica/changes/batch=1").isEmpty()
    reasons = set(rows(spark.read.parquet(f"{target}/ignored_changes"), "reason"))
    assert reasons == {("incomplete_cell",), ("incomplete_delete",), ("unknown_op",)}


def test_replaying_feed_prefix_does_not_restore_deleted_cells(spark, tmp_path, target):
    feed = [write(1, "erased", 5), make_change_event(2, "delete", "k")]
    for name, changes in {
        "whole": feed,
        "start": feed[:1],
        "start_again": feed[:1],
    }.items():
        source = write_source(tmp_path / name, change_events=changes)
        assert rows(replication.apply_changes(spark, source, target)) == []


def test_incremental_merge_matches_full_merge(
    spark, awkward_tables, awkward_source, tmp_path, target
):
    changes = awkward_tables["change_events"]
    earlier_changes = [row for row in changes if row[0] < 2500]
    later_changes = [row for row in changes if row[0] >= 2000]
    initial_source = write_source(
        tmp_path / "one",
        change_events=earlier_changes,
        replica_cells=awkward_tables["replica_cells"],
    )
    replication.apply_changes(spark, initial_source, target)
    merged_df = replication.apply_changes(
        spark, write_source(tmp_path / "two", change_events=later_changes), target
    )
    assert rows(merged_df) == rows(replication.apply_changes(spark, awkward_source))


def test_merge_is_independent_of_batch_order(
    spark, awkward_tables, awkward_source, tmp_path, target
):
    for batch_index in (2, 0, 1):
        changes = [
            row for row in awkward_tables["change_events"] if row[0] % 3 == batch_index
        ]
        source = write_source(
            tmp_path / str(batch_index),
            change_events=changes,
            replica_cells=awkward_tables["replica_cells"],
        )
        merged_df = replication.apply_changes(spark, source, target)
    assert rows(merged_df) == rows(replication.apply_changes(spark, awkward_source))


@pytest.mark.parametrize(
    "feeds",
    list(permutations([write(30, "new", 1), make_change_event(20, "delete", "k")])),
)
def test_write_after_delete_is_applied_regardless_of_merge_order(
    spark, tmp_path, target, feeds
):
    for change in feeds:
        source = write_source(
            tmp_path / change[4],
            change_events=[change],
            replica_cells=[("k", "f", "q", "old", 50)],
        )
        merged_df = replication.apply_changes(spark, source, target)
    assert rows(merged_df) == [("k", "f", "q", "new", 1, 30)]


def test_compacted_feed_is_equivalent_to_full_feed(
    spark, awkward_tables, awkward_source, tmp_path
):
    compacted_changes = [
        make_change_event(change_id, op, *fields[:3], cells=[cell(*fields)])
        for op, *fields, change_id in rows(
            replication.compact_change_feed(spark, awkward_source)
        )
    ]
    source = write_source(
        tmp_path,
        change_events=compacted_changes,
        replica_cells=awkward_tables["replica_cells"],
    )
    assert rows(replication.apply_changes(spark, source)) == rows(
        replication.apply_changes(spark, awkward_source)
    )


def test_streaming_replica_orders_late_events_by_change_id(spark, tmp_path, target):
    source = write_source(
        tmp_path,
        source_cells=[("k", "f", "q", "copied", 50)],
        change_events=[write(30, "stale", 1)],
    )

    def apply_and_get_values(*changes):
        append_parquet_file(source, "change_events", changes)
        return rows(stream_apply_changes(spark, source, target), "value")

    assert apply_and_get_values() == [("copied",)]
    assert apply_and_get_values(make_change_event(20, "delete", "k")) == [("stale",)]
    assert apply_and_get_values(write(10, "erased", 99)) == [("stale",)]
    assert (
        apply_and_get_values(make_change_event(40, "deleteColumnFamily", "k", "f"))
        == []
    )


def test_streaming_replica_is_unchanged_by_row_sharding(spark, awkward_source):
    assert_matches_sql(
        stream_apply_changes(spark, awkward_source, lanes_per_row=3),
        replication_sql.LIVE_REPLICA,
        awkward_source,
    )


def test_totals_reassign_amount_when_row_changes_group(spark, tmp_path, target):
    snapshot_cells = [
        ("k", "trade", "stage", "open", 1),
        ("k", "trade", "total", "2.50", 1),
        ("j", "trade", "total", "2,5", 1),
    ]
    source = write_source(tmp_path, source_cells=snapshot_cells)

    def apply_and_get_totals(*changes):
        append_parquet_file(source, "change_events", changes)
        return rows(stream_table_totals(spark, source, target))

    assert apply_and_get_totals() == [(None, 1, 0, 1), ("open", 1, Decimal("2.5"), 0)]
    stage_update = make_change_event(
        1, "update", cells=[cell("k", "trade", "stage", "paid", 2)]
    )
    assert apply_and_get_totals(
        stage_update, make_change_event(2, "deleteColumnFamily", "j", "trade")
    ) == [("paid", 1, Decimal("2.5"), 0)]


def test_value_index_returns_only_current_tokens(spark, tmp_path, target):
    source = write_source(tmp_path, source_cells=[("k", "f", "q", "old+both  both", 5)])
    stream_value_index(spark, source, target)
    assert rows(search_value_index(spark, target, token="both")) == [
        ("both", "k", "f", "q", 2)
    ]
    append_parquet_file(
        source, "change_events", [write(1, "both new", 6), write(2, "stale", 1)]
    )
    assert rows(stream_value_index(spark, source, target), "token", "occurrences") == [
        ("both", 1),
        ("new", 1),
    ]
    assert rows(search_value_index(spark, target, token="old")) == []


def test_index_entries_are_aggregated_and_range_partitioned_in_one_shuffle(
    spark, capsys
):
    schema = "row_key STRING, family STRING, qualifier STRING, value STRING, old_value STRING"
    entries_df = compute_index_changes(
        spark.createDataFrame([("k", "f", "q", "new kept+new", "old kept")], schema)
    )
    entries_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert rows(entries_df, "token", "occurrences") == [("new", 2), ("old", 0)]


def test_repair_feed_syncs_replica_with_source(spark, sample_source, tmp_path):
    # Exclude cells that cannot round-trip through the wire format.
    wire_safe_filter = "NOT contains(concat(row_key, value), '|') AND NOT contains(family || qualifier, ' ')"
    table_names = ("source_cells", "replica_cells")
    snapshots = {
        name: fetch_sql_rows(f"FROM {name} WHERE {wire_safe_filter}", sample_source)
        for name in table_names
    }
    repairs = rows(
        replicas.replica_repair_feed(
            spark, write_source(tmp_path / "drifted", **snapshots)
        )
    )
    wire_source = write_source(
        tmp_path / "sent",
        wire_messages=[(1, n, second(0), row[2]) for n, row in enumerate(repairs)],
    )
    changes = [
        make_change_event(
            seq,
            op,
            *key_fields,
            cells=[
                cell(key, family, qualifier, *rest)
                for family, qualifier, key, *rest in cells or ()
            ],
        )
        for _, seq, op, *key_fields, cells in rows(
            recovery.decode_wire_messages(spark, wire_source)
        )
    ]
    repaired_df = replication.apply_changes(
        spark, write_source(tmp_path / "feed", change_events=changes, **snapshots)
    )
    repaired_tables = {**snapshots, "replica_cells": rows(repaired_df, *CELL_COLUMNS)}
    assert len(changes) == len(repairs) > 0
    assert (
        rows(
            replicas.replica_compare(
                spark, write_source(tmp_path / "repaired", **repaired_tables)
            )
        )
        == []
    )


def test_digests_match_if_and_only_if_cells_match(spark, sample_source, awkward_source):
    for source in (sample_source, awkward_source):
        comparison_df = replicas.range_checksums(spark, source).drop(
            "source_digest", "replica_digest"
        )
        assert_matches_sql(comparison_df, replicas_sql.RANGE_AGREEMENT, source)


def test_digests_distinguish_null_from_empty_and_respect_field_boundaries(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        source_cells=[
            ("null", "f", "q", "", 1),
            ("moved", "ab", "c", "v", 1),
            ("same", "f", "q", "v", 2),
        ],
        replica_cells=[("null", "f", "q", None, 1), ("moved", "a", "bc", "v", 1)]
        + [("same", "f", "q", "v", 2), ("same", "f", "q", "older", 1)] * 2,
    )
    checksums = rows(
        replicas.range_checksums(spark, source), "key_range", "in_sync", "source_digest"
    )
    assert [
        (key_range, in_sync, len(digest)) for key_range, in_sync, digest in checksums
    ] == [
        ("moved", False, 64),
        ("null", False, 64),
        ("same", True, 64),
    ]


def test_version_pruning_is_idempotent(
    spark, awkward_tables, awkward_source, tmp_path, target
):
    pruned_df = replicas.retain_versions(spark, awkward_source, target)
    pruned_source = write_source(
        tmp_path / "again",
        **{**awkward_tables, "replica_cells": rows(pruned_df, *CELL_COLUMNS)},
    )
    assert rows(replicas.retain_versions(spark, pruned_source)) == rows(pruned_df)
    assert rows(spark.read.parquet(f"{target}/unmanaged_families"), "family") == [
        ("",),
        ("leftover",),
        ("two words",),
    ]


def test_only_current_values_with_type_mismatches_are_quarantined(
    spark, tmp_path, target
):
    cells = [
        ("k", "meter", "temp", "1.234", 2),
        ("k", "tally", "logins", "x", 1),
        ("k", "tally", "logins", "-7", 2),
    ]
    typed_df = replicas.cells_to_typed_rows(
        spark, write_source(tmp_path, replica_cells=cells), target
    )
    assert rows(typed_df) == [("k", None, None, -7, None, None, 1, 2, 2)]
    assert rows(spark.read.parquet(f"{target}/misfit_values")) == [
        (*cells[0], "not a decimal(18,2)")
    ]
