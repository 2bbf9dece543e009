"""Reports for sizing the watch's state and evaluating alternatives to a fixed running-count threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changewatch.functions.ticks import MINUTE_MS, WATCH_WINDOW, SlidingWindow
from changewatch.operators import counting, runs, sketches, trends
from changewatch.operators.alerts import THRESHOLD
from changewatch.sources.inputs import read_table


def state_growth(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Count tracked and anomalous tokens at each tick, to size the watch's unbounded state."""
    return trends.compute_state_growth(
        read_table(spark, source, "feed_lines"), window, threshold
    )


def approx_distinct_tokens(
    spark: SparkSession, source: str, *, window: SlidingWindow = WATCH_WINDOW
) -> DataFrame:
    """Estimate per-window and cumulative distinct token counts without storing the tokens."""
    return sketches.estimate_distinct_tokens(
        read_table(spark, source, "feed_lines"), window
    )


def threshold_sweep(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    thresholds: Sequence[int] = (5, 10, 20, 50, 100, 1000),
) -> DataFrame:
    """Compare how many alerts different thresholds would raise, on running counts and on window counts."""
    return trends.threshold_sweep(
        read_table(spark, source, "feed_lines"), window, thresholds
    )


def burst_episodes(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Merge consecutive windows in which a token exceeds the threshold into episodes, each with its peak count."""
    panes = counting.pane_counts(read_table(spark, source, "feed_lines"), window)
    return runs.find_burst_episodes(
        counting.window_counts(panes, window), window, threshold
    )


def top_tokens_per_window(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    places: int = 10,
) -> DataFrame:
    """Return the most frequent tokens in each window, with their share of the window's total count."""
    return trends.get_top_tokens(
        read_table(spark, source, "feed_lines"), window, places
    )


def token_spikes(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    baseline_ms: int = MINUTE_MS,
    factor: int = 3,
) -> DataFrame:
    """Detect spikes relative to each token's recent baseline rate, so consistently frequent tokens are not flagged."""
    lines = read_table(spark, source, "feed_lines")
    panes = counting.panes_over_threshold(lines, window, threshold)
    return trends.detect_spikes(panes, lines, window, threshold, baseline_ms, factor)
