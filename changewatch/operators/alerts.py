"""Threshold alerting: detect anomalous tokens and find the lines that triggered each alert."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import parsing
from changewatch.functions.ticks import SlidingWindow
from changewatch.operators import counting, graphs
from changewatch.operators.skew import HotKeys, skew_join, with_group_totals
from changewatch.sources.folders import materialize

# A token is anomalous once its running count is strictly above THRESHOLD. Its alert message starts with ALERT_PREFIX.
THRESHOLD = 10
ALERT_PREFIX = "anomaly detected on "


def with_message(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("message", F.concat(F.lit(ALERT_PREFIX), "token"))


def counts_over_threshold(
    lines: DataFrame, window: SlidingWindow, threshold: int
) -> DataFrame:
    """Return the running counts that are strictly above ``threshold``, at ticks whose window contains the token."""
    running_counts = counting.running_counts(
        counting.panes_over_threshold(lines, window, threshold), window
    )
    return running_counts.filter(F.col("running_count") > threshold)


def anomalies(lines: DataFrame, window: SlidingWindow, threshold: int) -> DataFrame:
    """Return an alert per token and tick once above ``threshold``, including idle ticks since counts never expire."""
    active_counts = counts_over_threshold(lines, window, threshold)
    return with_message(
        counting.forward_fill_idle_ticks(
            active_counts, window, counting.final_tick(lines, window)
        )
    )


def first_crossings(over_threshold: DataFrame, threshold: int) -> DataFrame:
    """Return each token's first count above ``threshold`` as ``(token, first_tick, running_count)``."""
    is_first_crossing = F.col("running_count") - F.col("cnt") <= max(threshold, 0)
    return over_threshold.filter(is_first_crossing).select(
        "token", F.col("tick").alias("first_tick"), "running_count"
    )


def get_alert_evidence(
    lines: DataFrame, window: SlidingWindow, threshold: int
) -> DataFrame:
    """Return one row per token and line containing it, within the window of the token's first alert."""
    row_key = parsing.first_row_key(F.col("line")).alias("row_key")
    keyed_lines = lines.select("line_id", "ts", "gateway_id", "line", row_key)
    return (
        _occurrences_at_crossing(keyed_lines, window, threshold)
        .groupBy("token", "line_id", "first_tick", "gateway_id", "row_key")
        .agg(F.count("*").alias("occurrences"))
        .select(
            "token", "line_id", "first_tick", "gateway_id", "occurrences", "row_key"
        )
    )


def groups(lines: DataFrame, window: SlidingWindow, threshold: int) -> DataFrame:
    """Group the tokens whose first alerts share a line, directly or transitively.

    Each token is connected to the minimum token on its line. This gives the same connected components as
    connecting all pairs, but needs only one edge per token.
    """
    edges = _occurrences_at_crossing(
        lines.select("line_id", "ts", "line"), window, threshold
    ).select(
        "token",
        "first_tick",
        F.min("token").over(Window.partitionBy("line_id")).alias("least_token"),
    )
    edges = materialize(edges.distinct(), "alert-links")
    components = graphs.find_connected_components(
        edges.select("token", "least_token")
    ).toDF("token", "group_token")
    members = (
        edges.select("token", "first_tick")
        .distinct()
        .join(components, "token", "left")
        .withColumn("group_token", F.coalesce("group_token", "token"))
    )
    aggregations = {"group_size": F.count("*"), "group_start": F.min("first_tick")}
    grouped = with_group_totals(
        members,
        ["group_token"],
        aggregations,
        HotKeys.find(components, ["group_token"]),
    )
    return grouped.select("token", "first_tick", "group_token", *aggregations)


def _occurrences_at_crossing(
    lines: DataFrame, window: SlidingWindow, threshold: int
) -> DataFrame:
    """Return each occurrence within the window of its token's first alert, along with that alert's ``first_tick``."""
    crossings = materialize(
        first_crossings(counts_over_threshold(lines, window, threshold), threshold),
        "crossings",
    )
    occurrences = skew_join(
        counting.occurrences(lines),
        crossings,
        ["token"],
        "inner",
        counting.find_hot_tokens(lines),
    )
    return occurrences.filter(
        F.col("first_tick").between(
            window.first_tick(F.col("ts")), window.last_tick(F.col("ts"))
        )
    )
