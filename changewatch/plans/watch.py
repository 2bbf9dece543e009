"""Batch jobs that run the threshold watch over stored lines, from tokenization to alerting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.ticks import WATCH_WINDOW, SlidingWindow
from changewatch.operators import alerts, counting, encoding, framing, outliers, rules
from changewatch.operators.alerts import THRESHOLD
from changewatch.plans.sink import render_and_log
from changewatch.sources.folders import resolve_target_folder
from changewatch.sources.inputs import read_table
from changewatch.sources.outputs import overwrite_table, quarantine_rows


def tokenize(spark: SparkSession, source: str) -> DataFrame:
    """Split each line into the tokens that the watch counts, with their positions."""
    return counting.tokenize(read_table(spark, source, "feed_lines"))


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each token over the whole feed, with its first-seen and last-seen timestamps."""
    return counting.token_totals(read_table(spark, source, "feed_lines"))


def window_counts(
    spark: SparkSession, source: str, *, window: SlidingWindow = WATCH_WINDOW
) -> DataFrame:
    """Count each token in every sliding window that contains it."""
    return counting.window_counts(
        counting.pane_counts(read_table(spark, source, "feed_lines"), window), window
    )


def running_counts(
    spark: SparkSession, source: str, *, window: SlidingWindow = WATCH_WINDOW
) -> DataFrame:
    """Return each token's window count and running count at every tick whose window contains it."""
    return counting.running_counts(
        counting.pane_counts(read_table(spark, source, "feed_lines"), window), window
    )


def running_counts_every_tick(
    spark: SparkSession, source: str, *, window: SlidingWindow = WATCH_WINDOW
) -> DataFrame:
    """Return the watch's full state at every tick: the running count of each token seen so far.

    Each row covers an inclusive range, ``from_tick`` to ``to_tick``, over which a token's count is constant. The result
    is therefore no larger than that of ``running_counts``, regardless of how long tokens are inactive.
    """
    lines = read_table(spark, source, "feed_lines")
    counts = counting.running_counts(counting.pane_counts(lines, window), window)
    to_tick = counting.valid_through_tick(window, counting.final_tick(lines, window))
    return counts.withColumn("to_tick", to_tick).select(
        "token", F.col("tick").alias("from_tick"), "to_tick", "running_count"
    )


def anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Run the watch over stored lines and write every alert that it would have raised to ``alerts``."""
    alerts_df = alerts.anomalies(
        read_table(spark, source, "feed_lines"), window, threshold
    )
    return overwrite_table(alerts_df, resolve_target_folder(spark, target), "alerts")


def feed_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Run the end-to-end pipeline: render the calls, take each connection's first line, and detect anomalies.

    Writes ``messages`` (the sink's log), ``rejected_calls``, ``lines`` and ``alerts``.
    """
    target = resolve_target_folder(spark, target)
    rendered = render_and_log(read_table(spark, source, "change_events"), target)
    lines = overwrite_table(
        framing.first_lines(encoding.to_wire_messages(rendered)), target, "lines"
    )
    return overwrite_table(alerts.anomalies(lines, window, threshold), target, "alerts")


def rule_anomalies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Evaluate all ``watch_rules`` together and return each token's first threshold crossing per rule.

    Invalid rules are logged and quarantined in ``rejected_rules``.
    """
    target = resolve_target_folder(spark, target)
    watch_rules = read_table(spark, source, "watch_rules")
    quarantine_rows(
        rules.rejected_rules(watch_rules),
        target,
        "rejected_rules",
        "watch rule(s) cannot be run",
    )
    return rules.find_rule_crossings(
        read_table(spark, source, "feed_lines"), watch_rules
    )


def alert_evidence(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Trace each token's first alert back to the lines, gateways and table rows that triggered it."""
    return alerts.get_alert_evidence(
        read_table(spark, source, "feed_lines"), window, threshold
    )


def alert_groups(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Group first alerts triggered by the same lines, so that each incident produces one notification."""
    return alerts.groups(read_table(spark, source, "feed_lines"), window, threshold)


def value_outliers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_baseline: int = 10,
    max_score: float = 3.0,
) -> DataFrame:
    """Detect outliers in written numeric values by z-score, catching anomalies that token counts cannot.

    A value's baseline is all numeric values of its family and qualifier from earlier minutes. It is reported if the
    baseline has at least ``min_baseline`` values and its absolute z-score exceeds ``max_score``.
    Writes ``value_outliers``.
    """
    outliers_df = outliers.value_outliers(
        read_table(spark, source, "change_events"), min_baseline, max_score
    )
    return overwrite_table(
        outliers_df, resolve_target_folder(spark, target), "value_outliers"
    )
