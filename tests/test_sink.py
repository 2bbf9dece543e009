"""Tests for encoding change events as wire messages and delivering them to sinks."""

from collections import defaultdict
from pathlib import Path

from changewatch.plans import receiver, recovery, sink
from changewatch.streaming.sink import stream_change_sink
from tests.support import (
    append_parquet_file,
    make_change_event,
    cell,
    rows,
    second,
    fetch_sql_rows,
    format_update,
    write_source,
)

CHANGE_EVENTS = [
    make_change_event(
        1,
        "update",
        cells=[
            cell("k", "f", "b", "old", 1),
            cell("k", "f", "b", "new", 2),
            cell("k", "f", "a", "", 1),
        ],
    ),
    make_change_event(2, "update", cells=None),
    make_change_event(3, "delete", "k 1"),
    make_change_event(4, "deleteColumnFamily", "k", None),
    make_change_event(5, "deleteColumn", "k", "f", ""),
    make_change_event(6, "compare", "k"),
    make_change_event(7, "flush"),
    make_change_event(8, "close"),
    make_change_event(9, "Update"),
    make_change_event(10, "update", cells=[cell("k", "f", "q", None, 1)]),
]
EXPECTED_MESSAGES = [
    (
        1,
        format_update(
            ("k", "f", "a", "", 1), ("k", "f", "b", "new", 2), ("k", "f", "b", "old", 1)
        )
        + "\n",
    ),
    (2, "update:=|\n"),
    (3, "delete: k 1"),
    (4, "deleteColumnFamily: k null"),
    (5, "deleteColumn: k f "),
    (6, "compare: k"),
    (7, "flush"),
    (8, "close: "),
]
EXPECTED_REJECTIONS = [(9, "unknown_op"), (10, "incomplete_cell")]


def test_each_event_type_is_encoded_or_rejected_once(spark, tmp_path, target):
    encoded_df = sink.encode_changes(
        spark, write_source(tmp_path, change_events=CHANGE_EVENTS * 2), target
    )
    assert rows(encoded_df, "change_id", "msg") == EXPECTED_MESSAGES
    assert (
        rows(spark.read.parquet(f"{target}/rejected_calls"), "change_id", "reason")
        == EXPECTED_REJECTIONS
    )


def test_wire_messages_decode_to_original_operations(spark, tmp_path, target):
    messages = [
        (1, seq, second(0), msg)
        for seq, msg in [*EXPECTED_MESSAGES, (9, "close:"), (10, None), (11, "flush\n")]
    ]
    decoded_df = recovery.decode_wire_messages(
        spark, write_source(tmp_path, wire_messages=messages * 2), target
    )
    assert rows(decoded_df, "seq", "op") == [
        (change[0], change[4]) for change in CHANGE_EVENTS[:8]
    ]
    assert rows(spark.read.parquet(f"{target}/invalid_messages"), "msg", "reason") == [
        (None, "no_text"),
        ("close:", "unknown_tag"),
        ("flush\n", "malformed"),
    ]


def test_framing_concatenates_markers_and_handles_crlf_across_messages(spark, tmp_path):
    texts = ["delete: k", "flush", "update:=|\r", "\nupdate:=|\n", "flush", "close: "]
    source = write_source(
        tmp_path,
        wire_messages=[(1, seq, second(seq), msg) for seq, msg in enumerate(texts)],
    )
    assert rows(receiver.frame_lines(spark, source)) == [
        (1, 0, "delete: kflushupdate:=|", True, 0, second(2)),
        (1, 1, "update:=|", True, 3, second(3)),
        (1, 2, "flushclose: ", False, 4, second(5)),
    ]


def reference_encode_bytes(raw_cells):
    cells_by_update = defaultdict(set)
    for update_id, *fields in raw_cells:
        cells_by_update[update_id].add(tuple(fields))
    for update_id, cells in sorted(cells_by_update.items()):
        if all(value is not None for _, _, _, value, _ in cells):
            sorted_cells = sorted(
                cells,
                key=lambda fields: (
                    fields[1],
                    fields[2],
                    -fields[4],
                    fields[0],
                    fields[3],
                ),
            )
            decoded_cells = [
                (*(field.decode(errors="replace") for field in fields[:4]), fields[4])
                for fields in sorted_cells
            ]
            is_lossy = any(
                field.decode(errors="ignore").encode() != field
                for fields in cells
                for field in fields[:4]
            )
            yield update_id, format_update(*decoded_cells) + "\n", len(cells), is_lossy


def test_byte_updates_match_python_decoding(
    spark, awkward_source, sample_source, target
):
    for source in (awkward_source, sample_source):
        raw_cells = fetch_sql_rows("SELECT * FROM raw_cells", source)
        expected = list(reference_encode_bytes(raw_cells))
        assert rows(sink.encode_update(spark, source, target)) == expected
        rejected_ids = {
            update_id
            for update_id, *_ in rows(spark.read.parquet(f"{target}/rejected_updates"))
        }
        assert rejected_ids == {row[0] for row in raw_cells} - {
            row[0] for row in expected
        }


def test_json_export_has_one_line_per_event(
    spark, awkward_source, awkward_tables, target
):
    sink.export_changes_json(spark, awkward_source, target)
    json_bytes = b"".join(
        path.read_bytes() for path in Path(target, "changes_json").glob("*.json")
    )
    assert len(json_bytes.splitlines()) == len(
        {change[0] for change in awkward_tables["change_events"]}
    )


def test_failing_target_does_not_block_others_and_catches_up(
    spark, tmp_path, target, caplog
):
    source = write_source(tmp_path / "source", change_events=CHANGE_EVENTS[:4])
    blocking_file = tmp_path / "volume"
    blocking_file.write_text("a file where the log's folder should be")

    def run_sink():
        delivered_df = stream_change_sink(
            spark, source, target, log_target=str(blocking_file / "log")
        )
        return rows(delivered_df, "target", "change_id", "msg")

    assert run_sink() == [("wire", *message) for message in EXPECTED_MESSAGES[:4]]
    assert "target 'log'" in caplog.text

    blocking_file.unlink()
    append_parquet_file(source, "change_events", CHANGE_EVENTS)
    assert run_sink() == [
        (name, *message) for name in ("log", "wire") for message in EXPECTED_MESSAGES
    ]
    assert (
        rows(spark.read.parquet(f"{target}/rejected_calls"), "change_id", "reason")
        == EXPECTED_REJECTIONS
    )
