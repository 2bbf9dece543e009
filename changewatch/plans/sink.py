"""Sender-side jobs that encode calls and exports as wire messages and logs."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.functions import calls
from changewatch.operators import encoding, framing, quality, replica
from changewatch.sources.folders import resolve_target_folder
from changewatch.sources.inputs import read_table
from changewatch.sources.outputs import (
    overwrite_json_changes,
    overwrite_table,
    overwrite_text_log,
    quarantine_rows,
)


def render_and_log(changes: DataFrame, target: str) -> DataFrame:
    """Write deduplicated calls to ``messages``, or to ``rejected_calls`` if they cannot be rendered."""
    _quarantine_rejected(changes, target)
    return overwrite_table(
        encoding.deduplicate_changes(encoding.render_calls(changes)), target, "messages"
    )


def _quarantine_rejected(changes: DataFrame, target: str) -> None:
    rejected = encoding.deduplicate_changes(encoding.rejected_calls(changes))
    quarantine_rows(rejected, target, "rejected_calls", "call(s) cannot be rendered")


def encode_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Render every recorded call as its wire message.

    Writes ``messages``. Calls with an unknown op or an incomplete cell go to ``rejected_calls``.
    """
    return render_and_log(
        read_table(spark, source, "change_events"), resolve_target_folder(spark, target)
    ).drop("ts")


def encode_markers(spark: SparkSession, source: str) -> DataFrame:
    """Render only delete, flush and close calls, for consumers that just evict and sync."""
    markers = read_table(spark, source, "change_events").filter(
        calls.op_in(*calls.DELETE_OPS, *calls.LIFECYCLE_OPS)
    )
    return encoding.render_markers(encoding.deduplicate_changes(markers)).select(
        "change_id", "conn_id", "op", "msg"
    )


def encode_compare(spark: SparkSession, source: str) -> DataFrame:
    """Render only compare calls, along with the sink's reply to each."""
    compares = read_table(spark, source, "change_events").filter(
        calls.op_in(calls.COMPARE)
    )
    return encoding.render_markers(encoding.deduplicate_changes(compares)).select(
        "change_id", "conn_id", "msg", "reply"
    )


def encode_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Render updates from binary cells and flag those that cannot be decoded to text losslessly.

    The cells of an update with a null value go to ``rejected_updates``.
    """
    raw_cells = read_table(spark, source, "raw_cells")
    rejected = encoding.find_rejected_byte_cells(raw_cells)
    quarantine_rows(
        rejected,
        resolve_target_folder(spark, target),
        "rejected_updates",
        "cell(s) are in updates with a null value",
    )
    return encoding.render_byte_updates(raw_cells)


def bootstrap_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Render the source's export as one update per row, to bootstrap a new replica before the live feed starts.

    Only the latest version of each column is sent. Writes ``bootstrap_messages``.
    """
    cells = replica.get_current_cells(
        replica.to_replica_cells(read_table(spark, source, "source_cells"))
    )
    return overwrite_table(
        encoding.render_rows(cells),
        resolve_target_folder(spark, target),
        "bootstrap_messages",
    )


def write_sink_logs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each connection's text log, starting with its banner, and return the lines read back from it.

    Writes ``logs`` as text. Calls that cannot be rendered go to ``rejected_calls``.
    """
    target = resolve_target_folder(spark, target)
    changes = read_table(spark, source, "change_events")
    _quarantine_rejected(changes, target)
    messages = encoding.with_banners(
        encoding.to_wire_messages(encoding.render_calls(changes)),
        read_table(spark, source, "sink_connections"),
        read_table(spark, source, "gateways"),
    )
    lines = framing.frame_lines(
        messages, spread_like=changes.withColumnRenamed("change_id", "seq")
    )
    return overwrite_text_log(lines, target, "logs")


def export_changes_json(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export deduplicated calls as JSON Lines, which is lossless, unlike the wire format.

    Writes ``changes_json`` and returns the calls read back from it.
    """
    changes = encoding.deduplicate_changes(read_table(spark, source, "change_events"))
    return overwrite_json_changes(
        changes, resolve_target_folder(spark, target), "changes_json"
    )


def unsafe_cell_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find calls whose names or values would be malformed or ambiguous in the unescaped wire format."""
    return quality.find_unsafe_fields(read_table(spark, source, "change_events"))
