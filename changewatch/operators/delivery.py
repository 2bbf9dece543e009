"""Feed delivery metrics: per-connection traffic, data loss, flush batches and reconnects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls, parsing, wire
from changewatch.operators import framing, graphs
from changewatch.operators.ordered import (
    OrderedScan,
    running_max,
    apply_ordered_by_key,
    total,
)
from changewatch.operators.skew import skew_join, join_settings


def get_connection_origins(connections: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return ``(conn_id, gateway_id, site)``; the site is null for an unknown gateway."""
    senders = connections.select("conn_id", "gateway_id")
    return join_settings(senders, gateways.select("gateway_id", "site"), ["gateway_id"])


def find_call_gaps(changes: DataFrame) -> DataFrame:
    """Return each gap in a connection's call numbers, with the timestamp of the first call after it."""
    return apply_ordered_by_key(
        changes.filter(F.col("call_no") >= 0), ["conn_id"], "call_no", _find_gaps
    )


def _find_gaps(numbered: DataFrame, scan: OrderedScan) -> DataFrame:
    distinct_calls = numbered.groupBy("conn_id", "call_no").agg(
        F.min("ts").alias("resumed_at")
    )
    call_no = F.col("call_no")
    first_missing = F.coalesce(F.col("previous_no") + 1, F.lit(0))
    return (
        scan.running(
            distinct_calls, {"previous_no": running_max("call_no")}, exclusive=True
        )
        .filter(first_missing < call_no)
        .select(
            "conn_id",
            first_missing.alias("first_missing"),
            (call_no - 1).alias("last_missing"),
            (call_no - first_missing).alias("missing_calls"),
            "resumed_at",
        )
    )


def summarize_connections(changes: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each connection's traffic metrics and end state: ``closed``, ``flushed`` or ``cut``."""
    cells_written = F.when(calls.op_in(calls.UPDATE), F.array_size("cells"))
    projected = changes.select(
        "change_id",
        "conn_id",
        "ts",
        "op",
        "row_key",
        cells_written.alias("cells_written"),
    )

    def ends_with(op: str) -> Column:
        return F.max(F.when(calls.op_in(op), F.col("change_id"))) == F.max("change_id")

    metrics = {
        "calls": F.count("*"),
        "updates": F.count_if(calls.op_in(calls.UPDATE)),
        "deletes": F.count_if(calls.op_in(*calls.DELETE_OPS)),
        "cell_count": F.coalesce(F.sum("cells_written"), F.lit(0)),
        "rows_touched": F.count_distinct(
            F.when(calls.op_in(*calls.MUTATION_OPS), F.col("row_key"))
        ),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "ending": F.when(ends_with(calls.CLOSE), "closed")
        .when(ends_with(calls.FLUSH), "flushed")
        .otherwise("cut"),
    }
    summary = (
        projected.distinct()
        .groupBy("conn_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return summary.join(origins, "conn_id", "left").select(
        "conn_id", "gateway_id", "site", *metrics
    )


def group_flush_batches(changes: DataFrame) -> DataFrame:
    """Group each connection's mutations into batches delimited by a flush or close; the last may still be open."""
    relevant = changes.filter(calls.op_in(*calls.LIFECYCLE_OPS, *calls.MUTATION_OPS))
    return apply_ordered_by_key(
        relevant, ["conn_id"], "change_id", _aggregate_flush_batches
    )


def _aggregate_flush_batches(relevant: DataFrame, scan: OrderedScan) -> DataFrame:
    is_batch_end = calls.op_in(*calls.LIFECYCLE_OPS)
    is_mutation = calls.op_in(*calls.MUTATION_OPS)
    deduplicated = relevant.select(
        "change_id", "conn_id", "ts", "op", "row_key"
    ).distinct()
    with_batch_count = scan.running(
        deduplicated, {"seals": total(is_batch_end.cast("int"))}
    )
    batch_end_op = F.coalesce(
        *(F.when(F.bool_or(calls.op_in(op)), op) for op in calls.LIFECYCLE_OPS)
    )
    call_us = F.unix_micros("ts")
    return (
        with_batch_count.groupBy(
            "conn_id", (F.col("seals") - is_batch_end.cast("int")).alias("batch_no")
        )
        .agg(
            F.count_if(is_mutation).alias("mutations"),
            F.count_distinct(F.when(is_mutation, F.col("row_key"))).alias(
                "rows_touched"
            ),
            F.min("change_id").alias("first_change_id"),
            batch_end_op.alias("sealed_by"),
            (
                F.max(F.when(is_batch_end, call_us))
                - F.min(F.when(is_mutation, call_us))
            ).alias("wait_us"),
        )
        .filter(F.col("mutations") > 0)
    )


def compute_first_line_loss(messages: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the data lost per gateway when a receiver reads only the first line of each connection."""
    lost_line = F.when(F.col("line_no") > 0, F.col("line"))
    per_connection = (
        framing.frame_lines(messages)
        .groupBy("conn_id")
        .agg(
            F.count("*").alias("lines_sent"),
            F.count(lost_line).alias("lines_lost"),
            F.count_if(lost_line.contains(wire.UPDATE_TAG)).alias("updates_lost"),
            F.coalesce(F.sum(F.octet_length(lost_line)), F.lit(0)).alias("bytes_lost"),
        )
    )
    return (
        per_connection.join(
            connections.select("conn_id", "gateway_id"), "conn_id", "left"
        )
        .groupBy("gateway_id")
        .agg(
            F.count("*").alias("conn_count"),
            *(F.sum(name).alias(name) for name in per_connection.columns[1:])
        )
        .withColumn("lost_share", F.col("lines_lost") / F.col("lines_sent"))
    )


def reconcile_logs(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each collected log, excluding its banner, with the lines sent over its connection.

    Lines are first matched by line number. Only mismatched lines keep their text in the grouping key, so
    that they can be matched by content regardless of position.
    """
    logged_lines = framing.log_lines(logs, parsing.strip_banner(F.col("body")))
    sent_lines = framing.frame_lines(
        skew_join(messages, logs.select("conn_id"), ["conn_id"], "left_semi"), messages
    )
    aligned_lines = logged_lines.select(
        "conn_id", "line_no", F.col("line").alias("logged")
    ).join(
        sent_lines.select("conn_id", "line_no", F.col("line").alias("sent")),
        ["conn_id", "line_no"],
        "full",
    )
    is_mismatch = ~F.col("logged").eqNullSafe(F.col("sent"))
    line_counts = (
        aligned_lines.withColumn("diff_at", F.when(is_mismatch, F.col("line_no")))
        .unpivot(["conn_id", "diff_at"], ["logged", "sent"], "side", "line")
        .filter(F.col("line").isNotNull())
        .groupBy("conn_id", F.when(F.col("diff_at").isNotNull(), F.col("line")))
        .agg(
            F.count_if(F.col("side") == "logged").alias("in_log"),
            F.count_if(F.col("side") == "sent").alias("on_wire"),
            F.min("diff_at").alias("diff_at"),
        )
    )
    count_diff = F.col("in_log") - F.col("on_wire")
    metrics = {
        "log_lines": F.col("in_log"),
        "wire_lines": F.col("on_wire"),
        "only_log": F.greatest(count_diff, F.lit(0)),
        "only_wire": F.greatest(-count_diff, F.lit(0)),
    }
    summary = line_counts.groupBy("conn_id").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items()),
        F.min("diff_at").alias("first_diff")
    )
    return (
        logs.select("conn_id").join(summary, "conn_id", "left").fillna(0, list(metrics))
    )


def resolve_reconnect_chains(connections: DataFrame) -> DataFrame:
    """Return each connection with the root of its reconnect chain; the root is null if the chain has a cycle."""
    edges = connections.select("conn_id", "resumes_conn_id")
    resolved = graphs.find_roots(edges).toDF("conn_id", "root_conn_id", "hops")
    roots = connections.select(
        F.col("conn_id").alias("root_conn_id"),
        F.col("opened_at").alias("chain_opened_at"),
    )
    chains = (
        resolved.groupBy("root_conn_id")
        .agg(F.count("*").alias("chain_size"))
        .join(roots, "root_conn_id")
    )
    return connections.join(
        skew_join(resolved, chains, ["root_conn_id"], "inner"), "conn_id", "left"
    ).select(
        "conn_id", "gateway_id", "root_conn_id", "hops", "chain_size", "chain_opened_at"
    )
