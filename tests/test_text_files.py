"""Tests for ingesting directories of plain text files. The corrupt files are synthetic test data."""

import os

import pytest

from changewatch.plans.receiver import frame_lines
from changewatch.session import temporary_settings
from changewatch.streaming.counts import stream_heavy_tokens
from changewatch.streaming.text import capture_socket_text, stream_text_lines
from tests.support import remove_last_commit, rows, second


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "dropped").mkdir()
    return tmp_path / "dropped"


def drop(folder, name, data, at_second=0):
    (folder / name).write_bytes(data if isinstance(data, bytes) else data.encode())
    os.utime(folder / name, (second(at_second).timestamp(),) * 2)


def read_faulty_files(spark, target):
    return [
        (path.rpartition("/")[2], reason)
        for path, reason in rows(
            spark.read.parquet(f"{target}/faulty_files"), "file", "reason"
        )
    ]


def test_files_of_any_name_and_age_get_unique_line_ids_and_feed_token_counts(
    spark, folder, tmp_path, target
):
    drop(folder, "gateway [1] 100%.log", "a é\r\n\na", at_second=1)
    drop(folder, "empty", "")
    stream_text_lines(spark, str(folder), target)
    remove_last_commit(target)
    drop(folder, "gateway-3.conn-7.txt", "é\r", at_second=-30 * 86_400)
    assert rows(stream_text_lines(spark, str(folder), target)) == [
        (None, 0, "a é", 0, second(5), True),
        (None, 1, "", 1, second(5), True),
        (None, 2, "a", 2, second(5), True),
        (7, 0, "é", 3, second(5 - 30 * 86_400), True),
    ]
    assert rows(spark.read.parquet(f"{target}/feed_lines.parquet"), "gateway_id") == [
        (None,)
    ] * 3 + [(3,)]
    counts_df = stream_heavy_tokens(spark, target, str(tmp_path / "watch"))
    assert rows(counts_df, "token", "est_count") == [("", 1), ("a", 2), ("é", 2)]


def test_large_file_is_read_in_splits_and_first_ten_lines_are_printed(
    spark, folder, capsys
):
    drop(folder, "large.log", "".join(f"line {n}\r\n" for n in range(3000)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4001"}):
        actual = rows(
            stream_text_lines(spark, str(folder)), "line_no", "line", "line_id", "shown"
        )
    assert actual == [(n, f"line {n}", n, n < 10) for n in range(3000)]
    output_lines = [
        text for text in capsys.readouterr().out.splitlines() if text.strip("-")
    ]
    assert output_lines == [
        "Time: 1738627205000 ms",
        *(f"line {n}" for n in range(10)),
        "...",
    ]


def test_corrupt_files_are_reported_without_blocking_others(
    spark, folder, target, caplog
):
    for name, data in {
        "broken.gz": b"not compressed",
        "fine.txt": b"fine",
        "latin.txt": b"caf\xe9",
    }.items():
        drop(folder, name, data)
    assert rows(stream_text_lines(spark, str(folder), target), "line") == [
        ("caf�",),
        ("fine",),
    ]
    assert read_faulty_files(spark, target) == [
        ("broken.gz", "unreadable"),
        ("latin.txt", "not_utf8"),
    ]
    assert "2 file(s)" in caplog.text


def test_captured_socket_text_is_readable_by_downstream_jobs(spark, folder, target):
    for name, text in {
        "7-2.txt": "flushé\r",
        "7-10.txt": "\nclose: ",
        "8-0.txt": "a\n",
        "notes.md": "b",
    }.items():
        drop(folder, name, text)
    capture_socket_text(spark, str(folder), target)
    lines = rows(frame_lines(spark, target), "conn_id", "line_no", "line")
    assert lines == [(7, 0, "flushé"), (7, 1, "close: "), (8, 0, "a")]
    assert read_faulty_files(spark, target) == [("notes.md", "misnamed")]
