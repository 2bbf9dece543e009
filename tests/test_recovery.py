"""Tests for recovering cells from serialized text. All malformed input here is synthetic."""

import random

from changewatch.plans import recovery
from tests.support import line, rows, second, format_update, write_source

VALID_CELL = ("k", "f", "a", "fine", 7)


def get_salvaged_rows(spark, source):
    salvaged_df = recovery.salvage_broken_updates(spark, source)
    return [row[3:] for row in rows(salvaged_df)]


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path, target):
    truncated_line = " flush" + format_update(VALID_CELL, VALID_CELL)[:-3]
    lines = [
        line(1, 0, format_update(VALID_CELL)),
        line(2, 0, truncated_line),
        line(3, 0, "flush"),
    ]
    source = write_source(tmp_path, feed_lines=lines)
    assert rows(recovery.decode_update_lines(spark, source, target)) == [
        (1, 0, *VALID_CELL)
    ]
    assert rows(spark.read.parquet(f"{target}/unsound_lines"), "line_id", "line") == [
        (2, truncated_line)
    ]


def test_log_replay_adds_only_new_records(spark, tmp_path, target):
    body = (
        f"connected to host:port a.invalid:1{format_update(VALID_CELL)}\nupdate:=|Key\n"
    )
    initial_source = write_source(tmp_path / "short", sink_logs=[(1, second(0), body)])
    extended_source = write_source(
        tmp_path / "longer",
        sink_logs=[(1, second(9), body + format_update(VALID_CELL))],
    )
    for _ in range(2):
        assert rows(recovery.replay_sink_logs(spark, initial_source, target)) == [
            (1, 0, 0, *VALID_CELL, "a.invalid:1")
        ]
    assert rows(
        recovery.replay_sink_logs(spark, extended_source, target), "line_no"
    ) == [(0,), (2,)]
    assert rows(spark.read.parquet(f"{target}/unsound_lines"), "line") == [
        ("update:=|Key",)
    ]


def test_salvage_reports_condition_of_truncated_cells(spark, tmp_path):
    full_line = format_update(VALID_CELL, ("k", "f", "b", "some text", 1234))
    suffixes = ["Timestamp:12", "text|Times", "some t", "Qualifier:b", "7|Ke"]
    lines = [
        line(n, 0, full_line[: full_line.rindex(suffix) + len(suffix)])
        for n, suffix in enumerate(suffixes)
    ]
    assert get_salvaged_rows(
        spark,
        write_source(
            tmp_path, feed_lines=[*lines, line(9, 0, full_line), line(10, 0, None)]
        ),
    ) == [
        (*VALID_CELL, "intact"),
        ("k", "f", "b", "some text", None, "no_timestamp"),
        (*VALID_CELL, "intact"),
        ("k", "f", "b", "some text", None, "no_timestamp"),
        (*VALID_CELL, "intact"),
        ("k", "f", "b", "some t", None, "partial_value"),
        (*VALID_CELL, "intact"),
        (*VALID_CELL, "intact"),
    ]


def test_salvage_preserves_marker_keyword_inside_truncated_value(spark, tmp_path):
    truncated_line = (
        "update:=|Key:k|Family:f|Qualifier:b|Value:cache flush took 5 ms on no"
    )
    actual = get_salvaged_rows(
        spark,
        write_source(
            tmp_path,
            feed_lines=[
                line(1, 0, truncated_line),
                line(2, 0, truncated_line + "flushclose: "),
            ],
        ),
    )
    assert (
        actual
        == [("k", "f", "b", "cache flush took 5 ms on no", None, "partial_value")] * 2
    )


def test_salvage_recovers_update_concatenated_to_truncated_update(spark, tmp_path):
    body = (
        "update:=|Key:k|Family:f|Qualifier:b|Value:so"
        + "flush"
        + format_update(VALID_CELL)
        + "\nclose: "
    )
    assert get_salvaged_rows(
        spark, write_source(tmp_path, sink_logs=[(1, second(0), body)])
    ) == [
        ("k", "f", "b", "so", None, "partial_value"),
        (*VALID_CELL, "intact"),
    ]


def test_replay_and_salvage_together_recover_every_cell_exactly_once(spark, tmp_path):
    rng = random.Random(5)
    delimiters = [
        "|",
        "\n",
        "\r\n",
        "\n\n",
        "update:=|",
        "|Timestamp:1|",
        "flush",
        "delete: ",
        "Key:",
        " ",
        " ",
        " ",
    ]

    def make_random_cell(index):
        value = "".join(
            f"{rng.choice(delimiters)}word" for _ in range(rng.randrange(3))
        )
        return (
            rng.choice(["k", "k", "k|2"]),
            "f",
            f"q{index}",
            value,
            rng.randrange(10**13),
        )

    updates = [
        [make_random_cell(3 * n + i) for i in range(rng.randrange(1, 4))]
        for n in range(300)
    ]
    body = "".join(
        rng.choice(["", "flush", "compare: k"]) + format_update(*cells) + "\n"
        for cells in updates
    )
    source = write_source(tmp_path, sink_logs=[(1, second(0), body)])
    replayed_cells = [
        row[3:8] for row in rows(recovery.replay_sink_logs(spark, source))
    ]
    assert sorted(
        replayed_cells + [row[:5] for row in get_salvaged_rows(spark, source)]
    ) == sorted(sum(updates, []))
