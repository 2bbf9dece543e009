"""Evaluate multiple watch rules in one pass, each with its own window, slide, phase, threshold and gateway."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.ticks import floor_to_step
from changewatch.operators import counting
from changewatch.operators.skew import join_settings, with_group_totals

_ALL_GATEWAYS = "all"
_TOKEN_RULE_KEYS = ["token", "rule_id"]

# Candidate pane widths in descending order; each evenly divides the previous one.
_PANE_WIDTHS_MS = (60_000, 10_000, 5_000, 1_000, 500, 100, 50, 10, 5, 1)


def _rule_validation_error() -> Column:
    return (
        F.when(F.col("slide_ms") <= 0, "slide_not_positive")
        .when(F.col("slide_ms") > F.col("window_ms"), "slide_wider_than_window")
        .when(F.col("threshold") < 0, "negative_threshold")
    )


def rejected_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that fail validation, each with its ``reason``."""
    return rules.withColumn("reason", _rule_validation_error()).filter(
        F.col("reason").isNotNull()
    )


def find_rule_crossings(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the first tick at which the running count exceeds the rule's threshold, per valid rule and token.

    A window count only changes when lines enter or leave the window, so the running count is piecewise
    linear. The crossing is found by division within a linear segment, so the cost does not depend on
    the number of slides per window.
    """
    running_window = Window.partitionBy(*_TOKEN_RULE_KEYS).orderBy("tick_ms")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_ticks = F.call_function(
        "div",
        F.lead("tick_ms").over(running_window) - F.col("tick_ms"),
        F.col("slide_ms"),
    )
    increment = F.col("cnt") * F.col("ticks")
    segments = (
        _compute_window_count_deltas(
            lines, rules.filter(_rule_validation_error().isNull())
        )
        .withColumns({"cnt": F.sum("change").over(running_window), "ticks": num_ticks})
        .withColumns(
            {
                "before": F.sum(increment).over(running_window) - increment,
                "final_count": F.sum(increment).over(unbounded_window),
            }
        )
    )
    headroom = F.col("threshold") - F.col("before")
    ticks_to_crossing = F.call_function("div", headroom, F.col("cnt"))
    return segments.filter((headroom >= 0) & (headroom < increment)).select(
        "rule_id",
        "token",
        F.timestamp_millis(
            F.col("tick_ms") + ticks_to_crossing * F.col("slide_ms")
        ).alias("first_tick"),
        (F.col("before") + (ticks_to_crossing + 1) * F.col("cnt")).alias(
            "running_count"
        ),
        "final_count",
    )


def _compute_window_count_deltas(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the change in window count per token, rule and ``tick_ms``."""
    gateway = F.col("gateway_id").cast("string")
    slide = F.col("slide_ms")
    scoped_rules = rules.withColumn("scope", F.coalesce(gateway, F.lit(_ALL_GATEWAYS)))
    scoped_panes = _count_shared_panes(lines, rules).select(
        "token",
        "start_ms",
        "cnt",
        F.explode(F.array(F.lit(_ALL_GATEWAYS), gateway)).alias("scope"),
    )

    def build_next_tick_delta(timestamp_ms: Column, delta: Column) -> Column:
        next_tick_ms = (
            floor_to_step(timestamp_ms, slide, F.pmod("phase_ms", slide)) + slide
        )
        return F.struct(next_tick_ms.alias("tick_ms"), delta.alias("change"))

    entry_delta = build_next_tick_delta(F.col("start_ms"), F.col("cnt"))
    exit_delta = build_next_tick_delta(
        F.col("start_ms") + F.col("window_ms"), -F.col("cnt")
    )
    return (
        join_settings(scoped_panes, scoped_rules, ["scope"], "inner")
        .select("*", F.inline(F.array(entry_delta, exit_delta)))
        .groupBy(*_TOKEN_RULE_KEYS, "slide_ms", "threshold", "tick_ms")
        .agg(F.sum("change").alias("change"))
    )


def _count_shared_panes(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Pre-aggregate token counts into panes shared by all rules: ``(token, gateway_id, start_ms, cnt)``.

    Uses the widest pane that aligns with every window boundary. Gateways that no rule references are grouped
    under a null ``gateway_id``. Tokens too rare to trigger even the most sensitive rule are filtered out.
    """
    durations = [F.col(name) for name in ("window_ms", "slide_ms", "phase_ms")]
    aligned_widths = [
        F.when(
            sum(F.pmod(duration, F.lit(width)) for duration in durations) == 0, width
        )
        for width in _PANE_WIDTHS_MS
    ]
    occurrence_limit = F.call_function(
        "div", F.col("threshold"), F.ceil(F.col("window_ms") / F.col("slide_ms"))
    )
    width_ms, min_occurrence_limit = rules.agg(
        F.min(F.coalesce(*aligned_widths)), F.min(occurrence_limit)
    ).first()

    watched_gateways = rules.select(
        "gateway_id", F.col("gateway_id").alias("watched_gateway")
    ).distinct()
    lines_with_pane = join_settings(lines, watched_gateways, ["gateway_id"]).select(
        "line",
        F.col("watched_gateway").alias("gateway_id"),
        floor_to_step(F.unix_millis("ts"), width_ms).alias("start_ms"),
    )
    pane_counts = (
        counting.occurrences(lines_with_pane)
        .groupBy("token", "gateway_id", "start_ms")
        .agg(F.count("*").alias("cnt"))
    )
    with_totals = with_group_totals(
        pane_counts,
        ["token"],
        {"occurrences": F.sum("cnt")},
        counting.find_hot_tokens(lines),
    )
    return with_totals.filter(F.col("occurrences") > min_occurrence_limit)
