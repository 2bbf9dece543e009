"""Jobs that recover calls and cells from lines, captured messages and log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions import parsing
from changewatch.operators import decoding, framing, salvage
from changewatch.operators.skew import skew_join
from changewatch.sources.commits import AppendTable
from changewatch.sources.folders import Folder, materialize, resolve_target_folder
from changewatch.sources.inputs import STORED_CELL_SCHEMA, read_table
from changewatch.sources.outputs import (
    LIVE_LOGS,
    read_live_log,
    overwrite_table,
    quarantine_rows,
)


def decode_update_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse received lines back into typed cells.

    Writes ``cells``. Lines with a malformed or ambiguous update are quarantined in ``unsound_lines``.
    """
    target = resolve_target_folder(spark, target)
    lines = read_table(spark, source, "feed_lines")
    quarantine_rows(
        decoding.unsound_lines(lines),
        target,
        "unsound_lines",
        "line(s) hold an unsound update",
    )
    return overwrite_table(
        decoding.explode_cells(lines.select("line_id", "line")), target, "cells"
    )


def decode_wire_messages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse captured socket messages of all seven types back into calls.

    Messages that are not exactly one complete record are quarantined in ``invalid_messages``.
    """
    messages = read_table(spark, source, "wire_messages")
    invalid_df = decoding.invalid_messages(messages).distinct()
    quarantine_rows(
        invalid_df,
        resolve_target_folder(spark, target),
        "invalid_messages",
        "message(s) cannot be decoded",
    )
    return decoding.decode_messages(messages.dropDuplicates(["conn_id", "seq"]))


def split_glued_records(spark: SparkSession, source: str) -> DataFrame:
    """Split deletes and other markers that are concatenated on one line because they have no terminator."""
    return decoding.split_concatenated_records(read_table(spark, source, "feed_lines"))


def replay_sink_logs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recover updates from collected sink logs after a socket or receiver outage.

    Appends only new rows to ``recovered_cells`` and ``unsound_lines``, so replaying the same log, or a longer
    copy of it, creates no duplicates. Returns all cells recovered so far.

    ``source`` may instead be, or contain, the output folder of ``stream_sink_logs``. That folder has the full log
    history, and a late-arriving call renumbers its lines, so replaying it overwrites ``recovered_live_cells``
    and ``unsound_live_lines``.
    """
    target = resolve_target_folder(spark, target)
    live_folder = (
        source
        if source.rstrip("/").endswith(f"/{LIVE_LOGS}")
        else f"{source}/{LIVE_LOGS}"
    )
    if Folder(spark, live_folder).names():
        return _replay_live_logs(spark, live_folder, target)

    line_key_schema = "conn_id BIGINT, line_no BIGINT"
    recovered_table = AppendTable(
        f"{target}/recovered_cells",
        f"{line_key_schema}, cell_no INT, {STORED_CELL_SCHEMA}, sink STRING",
    )
    quarantine_table = AppendTable(
        f"{target}/unsound_lines", f"{line_key_schema}, line STRING, reason STRING"
    )

    logs = read_table(spark, source, "sink_logs").withColumn(
        "sink", parsing.extract_banner_sink(F.col("body"))
    )
    lines = framing.log_lines(logs, F.col("body"))
    _append_new_rows(
        quarantine_table, decoding.unsound_lines(lines), ["conn_id", "line_no", "line"]
    )
    _append_new_rows(
        recovered_table,
        decoding.explode_cells(lines),
        ["conn_id", "line_no", "cell_no"],
    )
    return recovered_table.read(spark)


def _replay_live_logs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    lines = materialize(framing.join_pieces(read_live_log(spark, folder)), "log-lines")
    quarantine_rows(
        decoding.unsound_lines(lines),
        target,
        "unsound_live_lines",
        "line(s) hold an unsound update",
    )
    sinks = lines.filter(F.col("line_no") == 0).select(
        "conn_id", parsing.extract_banner_sink(F.col("line")).alias("sink")
    )
    return overwrite_table(
        skew_join(decoding.explode_cells(lines), sinks, ["conn_id"]),
        target,
        "recovered_live_cells",
    )


def _append_new_rows(table: AppendTable, df: DataFrame, join_keys: list[str]) -> None:
    spark = df.sparkSession
    table.append(
        df.join(table.read(spark), join_keys, "left_anti"), table.next_commit(spark)
    )


def salvage_broken_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recover cells from updates that are truncated or contain pipes, line breaks or tags in their fields.

    ``origin`` is ``log`` or ``line``, and ``origin_id`` is the corresponding ``conn_id`` or ``line_id``. Writes
    ``salvaged_cells``, which complements the results of ``replay_sink_logs`` and ``decode_update_lines``.
    """
    logs = read_table(spark, source, "sink_logs").select(
        F.lit("log"), "conn_id", "body"
    )
    lines = read_table(spark, source, "feed_lines").select(
        F.lit("line"), "line_id", "line"
    )
    cells = salvage.salvage_cells(logs.union(lines).toDF("origin", "origin_id", "text"))
    return overwrite_table(
        cells, resolve_target_folder(spark, target), "salvaged_cells"
    )
