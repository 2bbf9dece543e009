"""Test that per-key state stays isolated when keys share a state store entry, including across restarts."""

from changewatch.session import temporary_settings
from changewatch.streaming.receiver import stream_receive_first_line
from changewatch.streaming.replication import stream_apply_changes
from tests.support import (
    append_parquet_file,
    make_change_event,
    cell,
    rows,
    second,
    write_source,
)

SHARED_STATE_SETTINGS = {"spark.changewatch.minStateEntries": "1"}
PER_ITEM_STATE_SETTINGS = {"spark.changewatch.itemsPerStateEntry": "0"}
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def count_state_entries(spark, target, query_name):
    with temporary_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    ):
        return (
            spark.read.format("statestore")
            .load(f"{target}/checkpoints/{query_name}")
            .count()
        )


def test_shared_state_entry_count_scales_with_table_size(spark, tmp_path, target):
    snapshot_cells = [
        (f"row{index:03}", "f", "q", "copied", 50) for index in range(600)
    ]
    stale_updates = [
        make_change_event(
            30 + n, "update", cells=[cell(f"row00{n}", "f", "q", "stale", 1)]
        )
        for n in range(3)
    ]
    source = write_source(
        tmp_path,
        source_cells=snapshot_cells,
        change_events=[*stale_updates, make_change_event(40, "delete", "row001")],
    )
    with temporary_settings(spark, SHARED_STATE_SETTINGS):
        stream_apply_changes(spark, source, target)
    assert count_state_entries(spark, target, "cells") in (4, 5)

    superseded_update = make_change_event(
        10, "update", cells=[cell("row001", "f", "q", "erased", 99)]
    )
    append_parquet_file(
        source,
        "change_events",
        [make_change_event(20, "delete", "row000"), superseded_update],
    )
    expected = [
        ("row000", "f", "q", "stale", 1, 30),
        *((*row, None) for row in snapshot_cells[2:]),
    ]
    assert rows(stream_apply_changes(spark, source, target)) == expected


def test_replica_resumes_from_checkpoint_with_per_row_state(spark, tmp_path, target):
    source = write_source(
        tmp_path,
        source_cells=[("j", "f", "q", "kept", 1), ("k", "f", "q", "erased", 1)],
    )
    with temporary_settings(spark, PER_ITEM_STATE_SETTINGS):
        stream_apply_changes(spark, source, target)
    append_parquet_file(source, "change_events", [make_change_event(1, "delete", "k")])
    assert rows(stream_apply_changes(spark, source, target), "value") == [("kept",)]


def test_connections_sharing_state_entry_reassemble_lines_independently(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path,
        wire_messages=[
            (conn_id, 0, second(conn_id), f"start {conn_id}") for conn_id in (1, 2)
        ],
    )
    with temporary_settings(spark, SHARED_STATE_SETTINGS):
        stream_receive_first_line(spark, source, target)
    append_parquet_file(
        source,
        "wire_messages",
        [(conn_id, 1, second(5), f", end {conn_id}\n") for conn_id in (1, 2)],
    )
    assert rows(stream_receive_first_line(spark, source, target), "line") == [
        ("start 1, end 1",),
        ("start 2, end 2",),
    ]
    assert count_state_entries(spark, target, "first_lines") == 1
