"""Receiver-side framing: reassemble each connection's ``(conn_id, seq, ts, msg)`` messages into lines.

A connection's full text is never concatenated. Messages are split into fragments, and each aggregation
group contains only the fragments of a single line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import wire
from changewatch.operators.ordered import (
    OrderedScan,
    running_max,
    apply_ordered_by_key,
    total,
)
from changewatch.operators.skew import HotKeys


def frame_lines(messages: DataFrame, spread_like: DataFrame | None = None) -> DataFrame:
    """Return every line of every connection: ``(conn_id, line_no, line, terminated, first_seq, ts)``.

    Lines end at LF, CR or CRLF, including a CRLF that spans two messages. Non-empty trailing text without a
    terminator also counts as a line. A line's ``ts`` is that of the latest message that contributed to it.
    Messages are deduplicated. See ``apply_ordered_by_key`` for ``spread_like``.
    """
    return apply_ordered_by_key(
        messages, ["conn_id"], "seq", _assemble_lines, spread_like
    )


def _assemble_lines(messages: DataFrame, scan: OrderedScan) -> DataFrame:
    msg = F.col("msg")
    break_count = F.col("breaks")
    piece_no = F.col("piece_no")
    ending = F.when(msg != "", F.struct("seq", msg.endswith("\r").alias("in_cr")))
    split_msgs = (
        messages.distinct()
        .withColumns(
            {
                "pieces": wire.split_lines(msg),
                "starts_with_lf": msg.startswith("\n"),
                "ending": ending,
            }
        )
        .withColumn("breaks", F.array_size("pieces") - 1)
        .drop("msg")
    )
    # An LF that follows the previous message's trailing CR is not a separate line break.
    completes_crlf = F.when(
        F.col("previous_ending.in_cr") & F.col("starts_with_lf"), 1
    ).otherwise(0)
    split_msgs = scan.running(
        split_msgs, {"previous_ending": running_max("ending")}, exclusive=True
    )
    split_msgs = scan.running(
        split_msgs, {"lines_ended": total(break_count - completes_crlf)}
    )
    return (
        split_msgs.select("*", F.posexplode("pieces").alias("piece_no", "piece"))
        .withColumns(
            {
                "line_no": F.col("lines_ended") - break_count + piece_no,
                "terminated": piece_no < break_count,
            }
        )
        .filter(
            (piece_no >= completes_crlf)
            & (F.col("terminated") | (F.col("piece") != ""))
        )
        .groupBy("conn_id", "line_no")
        .agg(
            _concat_in_order("piece").alias("line"),
            F.bool_or("terminated").alias("terminated"),
            F.min("seq").alias("first_seq"),
            F.max("ts").alias("ts"),
        )
    )


def get_first_line_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that form each connection's first line, truncating the last after its line break.

    The result has the message schema, so it can replace the input when later deliveries are appended. Of
    the messages with a line break, each task emits only the first per connection. For hot connections,
    messages after the first line are filtered out before the shuffle.
    """
    msg, seq = F.col("msg"), F.col("seq")
    first_break_seq = F.min(F.when(wire.has_line_break(msg), seq))
    in_first_line = F.col("end_seq").isNull() | (seq <= F.col("end_seq"))
    if hot_keys := HotKeys.find(messages, ["conn_id"]):
        # Safe to broadcast: one small row per hot connection, and at most a few of those per shuffle partition.
        hot_end_seqs = (
            messages.filter(hot_keys.holds_row())
            .groupBy("conn_id")
            .agg(first_break_seq.alias("end_seq"))
        )
        messages = messages.join(F.broadcast(hot_end_seqs), "conn_id", "left").filter(
            in_first_line
        )
    return (
        messages.filter(msg != "")
        .groupBy("conn_id", F.when(~wire.has_line_break(msg), seq))
        .agg(F.min(F.struct("seq", "ts", "msg")).alias("first"))
        .select("conn_id", "first.*")
        .withColumn("end_seq", first_break_seq.over(Window.partitionBy("conn_id")))
        .filter(in_first_line)
        .select(
            "conn_id",
            "seq",
            "ts",
            F.regexp_extract(msg, r"\A[^\r\n]*+[\r\n]?", 0).alias("msg"),
        )
    )


def join_first_lines(messages: DataFrame) -> DataFrame:
    """Concatenate the output of ``get_first_line_messages`` into ``(conn_id, ts, line, terminated)``."""
    text = F.col("text")
    return (
        messages.groupBy("conn_id")
        .agg(F.max("ts").alias("ts"), _concat_in_order("msg").alias("text"))
        .withColumns(
            {
                "line": F.rtrim(text, F.lit("\r\n")),
                "terminated": wire.has_line_break(text),
            }
        )
        .drop("text")
    )


def first_lines(messages: DataFrame) -> DataFrame:
    """Return each connection's first line, as seen by a receiver that reads only one line per connection."""
    return join_first_lines(get_first_line_messages(messages))


def split_messages(messages: DataFrame) -> DataFrame:
    """Split the sink's messages on line breaks into ``(conn_id, seq, piece_no, terminated, piece)``.

    The sink starts every message with a tag, so no CRLF spans two messages and each can be split independently.
    """
    split_msgs = messages.withColumn("pieces", wire.split_lines(F.col("msg")))
    return (
        split_msgs.select(
            "conn_id",
            "seq",
            F.size("pieces").alias("count"),
            F.posexplode("pieces").alias("piece_no", "piece"),
        )
        .select(
            "conn_id",
            "seq",
            "piece_no",
            (F.col("piece_no") < F.col("count") - 1).alias("terminated"),
            "piece",
        )
        .filter(F.col("terminated") | (F.col("piece") != ""))
    )


def join_pieces(fragments: DataFrame) -> DataFrame:
    """Concatenate the output of ``split_messages`` into ``(conn_id, line_no, line)``."""

    def build_lines(df: DataFrame, scan: OrderedScan) -> DataFrame:
        numbered = scan.running(
            df,
            {"lines_ended": total(F.col("terminated").cast("bigint"))},
            exclusive=True,
        )
        line_no = F.coalesce("lines_ended", F.lit(0)) + F.col("piece_no")
        return numbered.groupBy("conn_id", line_no.alias("line_no")).agg(
            _concat_in_order("piece").alias("line")
        )

    return apply_ordered_by_key(fragments, ["conn_id"], "seq", build_lines)


def log_lines(logs: DataFrame, body: Column) -> DataFrame:
    """Split the text of whole log files into rows with ``line_no`` and ``line``."""
    lines = logs.select(
        "*", F.posexplode(wire.text_lines(body)).alias("line_no", "line")
    )
    return lines.drop("body").withColumn("line_no", F.col("line_no").cast("bigint"))


def _concat_in_order(text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("seq", text_col)))[text_col], ""
    )
