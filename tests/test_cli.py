"""Tests for the command-line interface."""

import pytest

from changewatch import cli
from changewatch.sources.commits import read_output
from tests.support import line, rows, second, write_source


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["anomalies", "--source", "in"],
        ["stream_tail", "--target", "out", "--batch-interval-ms", "5000"],
        ["stream_anomalies", "--source", "in", "--target", "out"],
        ["retain_versions", "--source", "in", "--target", "out"],
    ],
)
def test_rejects_missing_required_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "required" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help()
        assert "--source" in capsys.readouterr().out


def test_passes_options_to_batch_job(spark, tmp_path, target):
    source = write_source(tmp_path, feed_lines=[line(1, 1, "a a b")])
    options = ["--window-ms", "2000", "--slide-ms", "2000", "--threshold", "1"]
    cli.main(["anomalies", "--source", source, "--target", target, *options])
    assert rows(spark.read.parquet(f"{target}/alerts")) == [
        ("a", second(2), 2, "anomaly detected on a")
    ]


def test_passes_options_to_streaming_job(spark, tmp_path, target):
    source = write_source(tmp_path, feed_lines=[line(1, 1, "a")])
    cli.main(
        [
            "stream_tail",
            "--source",
            source,
            "--target",
            target,
            "--batch-interval-ms",
            "3000",
        ]
    )
    assert rows(read_output(spark, f"{target}/shown_lines"), "batch_end", "line") == [
        (second(3), "a")
    ]


def test_writes_report_under_job_name(spark, tmp_path, target):
    source = write_source(tmp_path, feed_lines=[line(1, 1, "a a")])
    cli.main(
        ["threshold_sweep", "--source", source, "--target", target, "--thresholds", "3"]
    )
    assert rows(spark.read.parquet(f"{target}/threshold_sweep")) == [
        ("running", 3, 1, 1),
        ("window", 3, 0, 0),
    ]
