"""Decode wire text into calls and cells. All transformations are row-wise and need no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls, parsing

_CELL_LIST_FIELDS = ["family", "qualifier", "row_key", "value", "ts_ms"]


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode well-formed updates into one row per cell, replacing ``line`` with ``cell_no`` and the cell fields."""
    update = parsing.extract_update(F.col("line"))
    return (
        lines.filter(parsing.is_sound(update))
        .select("*", F.posexplode(parsing.split_cells(update)).alias("cell_no", "cell"))
        .withColumns(parsing.parse_cell_fields(F.col("cell")))
        .drop("line", "cell")
    )


def unsound_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose update cannot be parsed unambiguously, with a ``reason`` column added."""
    invalid_lines = lines.filter(
        ~parsing.is_sound(parsing.extract_update(F.col("line")))
    )
    return invalid_lines.withColumn("reason", F.lit("unsound_update"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message that is exactly one complete record into a call."""
    msg = F.col("msg")

    def parse_cell(text: Column) -> Column:
        fields = parsing.parse_cell_fields(text)
        return F.struct(*(fields[name].alias(name) for name in _CELL_LIST_FIELDS))

    return (
        messages.filter(parsing.is_valid_message(msg))
        .withColumn("op", parsing.extract_op(msg))
        .withColumn(
            "cells",
            F.when(
                calls.op_in(calls.UPDATE),
                F.transform(parsing.split_cells(msg), parse_cell),
            ),
        )
        .withColumns(
            {name: parsing.extract_marker_field(msg, name) for name in calls.COLUMN_KEY}
        )
        .withColumn("row_key", F.coalesce("row_key", F.get("cells", 0)["row_key"]))
        .select("conn_id", "seq", "op", *calls.COLUMN_KEY, "cells")
    )


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that are not exactly one complete record, with a ``reason`` column added."""
    msg = F.col("msg")
    reason = (
        F.when(msg.isNull(), "no_text")
        .when(parsing.extract_op(msg).isNull(), "unknown_tag")
        .otherwise("malformed")
    )
    return messages.filter(~parsing.is_valid_message(msg)).withColumn("reason", reason)


def split_concatenated_records(lines: DataFrame) -> DataFrame:
    """Split lines into ``(line_id, record_no, op, record_text)``; concatenating the records in order restores each line."""
    records = lines.select(
        "line_id",
        F.posexplode(parsing.glued_records(F.col("line"))).alias(
            "record_no", "record_text"
        ),
    )
    op = F.coalesce(parsing.extract_op(F.col("record_text")), F.lit("unknown"))
    return records.select("line_id", "record_no", op.alias("op"), "record_text")
