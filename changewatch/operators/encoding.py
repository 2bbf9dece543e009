"""Sink-side encoding: render calls and table exports as wire messages."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls, wire
from changewatch.operators.skew import skew_join, join_settings

RENDERED_CALL_SCHEMA = "change_id BIGINT, conn_id BIGINT, ts TIMESTAMP, op STRING, msg STRING, reply BOOLEAN"

# Sentinel sequence number that sorts a banner before every change on its connection.
_BANNER_SEQ = -(2**63 - 1)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``. Partial aggregation removes any number of duplicates within each task first."""
    return changes.dropDuplicates(["change_id"])


def rejected_calls(changes: DataFrame) -> DataFrame:
    """Return the calls that the sink cannot render, each with its ``reason``."""
    return changes.withColumn("reason", calls.rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def render_calls(changes: DataFrame) -> DataFrame:
    """Return a ``RENDERED_CALL_SCHEMA`` row for each call that can be rendered."""
    return _to_rendered_calls(
        changes.filter(calls.rejection_reason().isNull()), wire.call_message()
    )


def render_markers(markers: DataFrame) -> DataFrame:
    """Render known non-update calls like ``render_calls``, without reading any cells."""
    return _to_rendered_calls(markers, wire.marker_message())


def _to_rendered_calls(changes: DataFrame, msg: Column) -> DataFrame:
    # The sink stores no data to compare against, so it replies true to every compare call.
    reply = F.when(calls.op_in(calls.COMPARE), True)
    return changes.select(
        "change_id", "conn_id", "ts", "op", msg.alias("msg"), reply.alias("reply")
    )


def to_wire_messages(rendered_calls: DataFrame) -> DataFrame:
    """Convert rendered calls to ``(conn_id, seq, ts, msg)`` messages, sequenced in feed order."""
    return rendered_calls.select(
        "conn_id", F.col("change_id").alias("seq"), "ts", "msg"
    )


def with_banners(
    messages: DataFrame, connections: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Prepend the log banner to the messages of each connection whose receiver is known."""
    senders = (
        messages.groupBy("conn_id")
        .agg(F.min("ts").alias("ts"))
        .join(connections.select("conn_id", "gateway_id"), "conn_id")
    )
    return messages.unionByName(
        build_banners(
            join_settings(senders, gateways, ["gateway_id"], "inner"), keep=["ts"]
        )
    )


def build_banners(senders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the log banner message for each ``(conn_id, sink_host, sink_port)``."""
    text = wire.render_template(wire.BANNER_FORMAT, F.col)
    return senders.select(
        "conn_id", F.lit(_BANNER_SEQ).alias("seq"), *keep, text.alias("msg")
    )


def find_rejected_byte_cells(raw_cells: DataFrame) -> DataFrame:
    """Return all cells of the updates that cannot be rendered because they contain a null value."""
    rejected_ids = (
        raw_cells.filter(F.col("value").isNull()).select("update_id").distinct()
    )
    cells = skew_join(raw_cells, rejected_ids, ["update_id"], "left_semi").distinct()
    return cells.withColumn("reason", F.lit("null_value"))


def render_byte_updates(raw_cells: DataFrame) -> DataFrame:
    """Return ``(update_id, msg, cell_count, lossy)`` for updates given as one row of binary fields per cell.

    Cells are sorted by their raw bytes. Each field is then decoded as UTF-8 separately, and ``lossy``
    indicates that invalid bytes were replaced with U+FFFD.
    """
    text = wire.render_template(
        wire.CELL_FORMAT, lambda name: F.make_valid_utf8(F.col(name).cast("string"))
    )
    sortable_cell = F.struct(
        "family",
        "qualifier",
        wire.descending_version_key(F.col("ts_ms")),
        "row_key",
        "value",
        text.alias("text"),
    )
    is_valid_utf8 = reduce(
        and_,
        (F.is_valid_utf8(F.col(name).cast("string")) for name in calls.TEXT_FIELDS),
    )
    cells = F.collect_set(sortable_cell)
    return (
        raw_cells.groupBy("update_id")
        .agg(
            wire.update_message(cells).alias("msg"),
            F.size(cells).cast("bigint").alias("cell_count"),
            F.bool_or(~is_valid_utf8).alias("lossy"),
            F.bool_and(F.col("value").isNotNull()).alias("is_complete"),
        )
        .filter("is_complete")
        .drop("is_complete")
    )


def render_rows(current_cells: DataFrame) -> DataFrame:
    """Return one update per table row; ``is_safe`` indicates that it can be parsed back unambiguously."""
    has_delimiter = reduce(
        or_, (F.col(name).rlike(r"[|\r\n]") for name in calls.TEXT_FIELDS)
    )
    return (
        current_cells.groupBy("row_key")
        .agg(
            wire.aggregate_update_message().alias("msg"),
            F.count("*").alias("cell_count"),
            F.bool_and(~has_delimiter).alias("is_safe"),
        )
        .select(
            "row_key",
            "msg",
            "cell_count",
            F.octet_length("msg").cast("bigint").alias("msg_bytes"),
            "is_safe",
        )
    )
