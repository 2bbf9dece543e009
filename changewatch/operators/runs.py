"""Sessionize activity into runs: token bursts, counts that reset after inactivity, and gateway silences.

All inputs are pre-aggregated to at most a few rows per key and tick before sorting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.ticks import SlidingWindow, period_start, add_millis

RUN_SEGMENT_SCHEMA = (
    "token STRING, first_tick TIMESTAMP, last_tick TIMESTAMP, cnt BIGINT, "
    "run_start TIMESTAMP, run_end TIMESTAMP, alert_tick TIMESTAMP, total_count BIGINT"
)


def assign_run_ids(
    spans: DataFrame, key_col: str, start_col: str, end_col: str, max_gap_ms: int
) -> DataFrame:
    """Add a ``run`` ID shared by a key's spans that overlap or are at most ``max_gap_ms`` apart."""
    key_window = Window.partitionBy(key_col).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", F.col(start_col) > add_millis(previous_max_end, max_gap_ms)
        )
        .withColumn("run", F.count_if("after_gap").over(key_window))
        .drop("after_gap")
    )


def find_burst_episodes(
    counts: DataFrame, window: SlidingWindow, threshold: int
) -> DataFrame:
    """Group consecutive ticks at which a token's window count exceeds ``threshold`` into episodes."""
    bursts = assign_run_ids(
        counts.filter(F.col("cnt") > threshold),
        "token",
        "tick",
        "tick",
        window.slide_ms,
    )
    return (
        bursts.groupBy("token", "run")
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            F.max("cnt").alias("peak_count"),
            F.min_by("tick", F.struct(-F.col("cnt"), "tick")).alias("peak_tick"),
        )
        .drop("run")
    )


def merge_runs(
    segments: DataFrame, counts: DataFrame, max_gap_ms: int, threshold: int
) -> DataFrame:
    """Merge window ``counts``, in any order, into ``segments``. Segments and result use ``RUN_SEGMENT_SCHEMA``.

    A run keeps one segment per tick up to its alert and a single segment for all later ticks. Additional
    counts can only move the alert earlier, so this is enough state for a run of any length.
    """
    new_segments = counts.select(
        "token",
        F.col("tick").alias("first_tick"),
        F.col("tick").alias("last_tick"),
        "cnt",
    )
    with_run_ids = assign_run_ids(
        segments.select(new_segments.columns).union(new_segments),
        "token",
        "first_tick",
        "last_tick",
        max_gap_ms,
    )
    run_window = Window.partitionBy("token", "run")
    tick_over_threshold = F.when(F.col("so_far") > threshold, F.col("first_tick"))
    needs_tick_detail = F.col("alert_tick").isNull() | (
        F.col("first_tick") <= F.col("alert_tick")
    )
    run_aggs = {
        "run_start": F.min("first_tick").over(run_window),
        "run_end": F.max("last_tick").over(run_window),
        "alert_tick": F.min(tick_over_threshold).over(run_window),
        "total_count": F.sum("cnt").over(run_window),
    }
    return (
        with_run_ids.withColumn(
            "so_far", F.sum("cnt").over(run_window.orderBy("first_tick"))
        )
        .withColumns(run_aggs)
        .groupBy(
            "token",
            *run_aggs,
            F.when(needs_tick_detail, F.col("first_tick")).alias("detail_tick")
        )
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.sum("cnt").alias("cnt"),
        )
        .select(*new_segments.columns, *run_aggs)
    )


def get_run_alerts(segments: DataFrame) -> DataFrame:
    """Return one row for each run that exceeded the threshold."""
    is_alerting_run_start = F.col("alert_tick").isNotNull() & (
        F.col("first_tick") == F.col("run_start")
    )
    return segments.filter(is_alerting_run_start).select(
        "token", "run_start", "run_end", "alert_tick", "total_count"
    )


def merge_activity_spans(
    spans: DataFrame, lines: DataFrame, max_gap_ms: int
) -> DataFrame:
    """Merge ``lines`` into ``(gateway_id, first_seen, last_seen)`` spans with no gap longer than ``max_gap_ms``.

    A period of ``max_gap_ms`` cannot contain such a gap, so each period is reduced to its first and last timestamps.
    Lines from unknown gateways also form spans, under a null ``gateway_id``, because they advance event time.
    """
    bounds_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    period_spans = (
        lines.withColumns({"first_seen": F.col("ts"), "last_seen": F.col("ts")})
        .groupBy("gateway_id", period_start(F.col("ts"), max_gap_ms).alias("period"))
        .agg(*bounds_aggs)
        .drop("period")
    )
    with_run_ids = assign_run_ids(
        spans.unionByName(period_spans),
        "gateway_id",
        "first_seen",
        "last_seen",
        max_gap_ms,
    )
    return with_run_ids.groupBy("gateway_id", "run").agg(*bounds_aggs).drop("run")


def silences(spans: DataFrame, gateways: DataFrame, max_gap_ms: int) -> DataFrame:
    """Return the gaps between each gateway's spans, any ongoing gap, and gateways with no recorded activity."""
    resumed_at = F.lead("first_seen").over(
        Window.partitionBy("gateway_id").orderBy("first_seen")
    )
    is_timed_out = spans.agg(F.max("last_seen")).scalar() > add_millis(
        F.col("last_seen"), max_gap_ms
    )
    return (
        spans.filter(F.col("gateway_id").isNotNull())
        .select("gateway_id", "last_seen", resumed_at.alias("resumed_at"))
        .join(gateways.select("gateway_id", "site"), "gateway_id", "full")
        .filter(F.col("last_seen").isNull() | is_timed_out)
    )
