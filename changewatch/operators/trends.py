"""Reports on window counts, for sizing and tuning anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.ticks import SlidingWindow, add_millis
from changewatch.functions.tokens import tokens
from changewatch.operators import counting
from changewatch.operators.ordered import OrderedScan, total


def compute_state_growth(
    lines: DataFrame, window: SlidingWindow, threshold: int
) -> DataFrame:
    """Return, for every tick, how many tokens are stored and reported if state is never evicted.

    Each token adds to the totals only at the tick where it first appears or crosses the threshold, which
    avoids a cross join of tokens and ticks.
    """
    previous_count = F.col("running_count") - F.col("cnt")
    is_new = previous_count == 0
    crosses_threshold = (previous_count <= max(threshold, 0)) & (
        F.col("running_count") > threshold
    )
    tick_deltas = (
        counting.running_counts(counting.pane_counts(lines, window), window)
        .groupBy("tick")
        .agg(
            F.count_if(is_new).alias("new_tokens"),
            F.count("*").alias("active_tokens"),
            F.count_if(crosses_threshold).alias("crossings"),
            F.sum(F.when(is_new, F.octet_length("token"))).alias("new_bytes"),
            F.sum("cnt").alias("occurrences"),
        )
    )
    running_totals = {
        "known_tokens": total("new_tokens"),
        "anomalous_tokens": total("crossings"),
        "key_bytes": total("new_bytes"),
        "running_total": total("occurrences"),
    }
    timeline = (
        _generate_ticks(lines, window).join(tick_deltas, "tick", "left").fillna(0)
    )
    return (
        OrderedScan.hourly("tick")
        .running(timeline, running_totals)
        .select(
            "tick",
            "known_tokens",
            "new_tokens",
            "active_tokens",
            "anomalous_tokens",
            "key_bytes",
            "running_total",
        )
    )


def _generate_ticks(lines: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return every tick from the first non-empty window to the last."""
    first_ms, last_ms = lines.agg(
        F.unix_millis(window.first_tick(F.min("ts"))),
        F.unix_millis(window.last_tick(F.max("ts"))),
    ).first()
    bounds = (0, 0) if first_ms is None else (first_ms, last_ms + 1)
    return lines.sparkSession.range(*bounds, window.slide_ms).select(
        F.timestamp_millis("id").alias("tick")
    )


def get_top_tokens(lines: DataFrame, window: SlidingWindow, top_n: int) -> DataFrame:
    """Return each window's most frequent tokens with their share of its total, breaking ties by token.

    Spark limits each task's rows to the ``top_n`` per tick before shuffling them for the ranking.
    """
    rank = F.row_number().over(
        Window.partitionBy("tick").orderBy(F.desc("cnt"), "token")
    )
    counts = counting.window_counts(counting.pane_counts(lines, window), window)
    top_tokens = counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    window_totals = (
        lines.withColumn("occurrences", F.size(tokens(F.col("line"))))
        .select(
            F.explode(window.ticks_holding(F.col("ts"))).alias("tick"), "occurrences"
        )
        .groupBy("tick")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    share = (F.col("cnt") / F.col("occurrences")).alias("share")
    return top_tokens.join(window_totals, "tick").select(
        "tick", "place", "token", "cnt", share
    )


def detect_spikes(
    panes: DataFrame,
    lines: DataFrame,
    window: SlidingWindow,
    threshold: int,
    baseline_ms: int,
    factor: int,
) -> DataFrame:
    """Return windows where a token's rate exceeds ``factor`` times its rate over the preceding ``baseline_ms``.

    ``panes`` holds the pane counts of ``lines``. Ticks too early to have a full baseline period are excluded.
    """
    if (
        baseline_ms <= 0
        or baseline_ms % window.slide_ms
        or window.window_ms % window.slide_ms
    ):
        raise ValueError(
            "the window and the baseline must each be a whole number of slides"
        )
    lookback_ms = window.window_ms + baseline_ms
    latest_slide_count = F.when(F.col("tick") == F.col("first_tick"), F.col("cnt"))
    baseline_window = (
        Window.partitionBy("token")
        .orderBy(F.unix_millis("tick"))
        .rangeBetween(window.slide_ms - lookback_ms, -window.window_ms)
    )
    counts = (
        counting.explode_panes_by_tick(panes, window)
        .groupBy("token", "tick")
        .agg(F.sum("cnt").alias("cnt"), F.sum(latest_slide_count).alias("newest_slide"))
        .withColumn(
            "baseline",
            F.coalesce(F.sum("newest_slide").over(baseline_window), F.lit(0)),
        )
    )
    rate = F.col("cnt") * baseline_ms
    baseline_rate = F.col("baseline") * window.window_ms
    has_baseline = (
        F.col("tick") >= lines.agg(add_millis(F.min("ts"), lookback_ms)).scalar()
    )
    return counts.filter(
        (F.col("cnt") > threshold) & (rate > factor * baseline_rate) & has_baseline
    ).select(
        "token",
        "tick",
        "cnt",
        "baseline",
        F.try_divide(rate, baseline_rate).alias("ratio"),
    )


def threshold_sweep(
    lines: DataFrame, window: SlidingWindow, thresholds: Sequence[int]
) -> DataFrame:
    """Return the number of alerts and alerting tokens per threshold, for both window and running counts.

    A running count is weighted by the number of ticks it is valid for, so idle ticks need no rows of their own.
    """
    valid_through = counting.valid_through_tick(
        window, counting.final_tick(lines, window)
    )
    running_counts = counting.running_counts(
        counting.panes_over_threshold(lines, window, min(thresholds)), window
    )
    running_counts = running_counts.withColumn(
        "lasts", window.slides_between(F.col("tick"), valid_through) + 1
    )
    metrics_by_basis = {
        "window": (F.col("cnt"), F.lit(1)),
        "running": (F.col("running_count"), F.col("lasts")),
    }
    token_aggs, result_structs = [], []
    for basis, (metric, tick_count) in metrics_by_basis.items():
        for threshold in dict.fromkeys(thresholds):
            alerts_column = f"{basis}_{len(token_aggs)}"
            token_aggs.append(
                F.sum(F.when(metric > threshold, tick_count)).alias(alerts_column)
            )
            result_structs.append(
                F.struct(
                    F.lit(basis).alias("basis"),
                    F.lit(threshold).cast("bigint").alias("threshold"),
                    F.coalesce(F.sum(alerts_column), F.lit(0)).alias("alerts"),
                    F.count(alerts_column).alias("tokens"),
                )
            )
    sweep_results = (
        running_counts.groupBy("token")
        .agg(*token_aggs)
        .agg(F.array(*result_structs).alias("outcomes"))
    )
    return sweep_results.select(F.inline("outcomes"))
