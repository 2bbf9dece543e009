"""Sketches for distinct counts and frequent tokens, with bounded size regardless of token cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions.ticks import SlidingWindow
from changewatch.functions.tokens import tokens
from changewatch.operators import counting
from changewatch.operators.ordered import MergeableAggregate, OrderedScan

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14

FREQUENT_TOKENS_SCHEMA = (
    "total_tokens BIGINT, counters ARRAY<STRUCT<est_count: BIGINT, token: STRING>>"
)


def build_distinct_sketch(text_col: str) -> Column:
    """Aggregate a text column into a mergeable HyperLogLog sketch, hashing first so that empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(text_col), _LOG2_REGISTERS)


def estimate_distinct_tokens(lines: DataFrame, window: SlidingWindow) -> DataFrame:
    """Estimate the distinct token count per window and cumulatively up to each tick.

    Each token occurrence is added to one pane's sketch; window and cumulative estimates union those sketches.
    """
    window_sketches = (
        counting.occurrences(counting.with_pane(lines, window))
        .groupBy("first_tick", "last_tick")
        .agg(
            F.count("*").alias("occurrences"),
            build_distinct_sketch("token").alias("sketch"),
        )
        .withColumn(
            "tick",
            F.explode(window.ticks_between(F.col("first_tick"), F.col("last_tick"))),
        )
        .groupBy("tick")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    union_agg = MergeableAggregate(
        "sketch",
        F.hll_union_agg,
        lambda left, right: F.coalesce(F.hll_union(left, right), left, right),
    )
    cumulative = OrderedScan.hourly("tick").running(
        window_sketches, {"so_far": union_agg}
    )
    return cumulative.select(
        "tick",
        "occurrences",
        F.hll_sketch_estimate("sketch").alias("window_distinct"),
        F.hll_sketch_estimate("so_far").alias("total_distinct"),
    )


def update_frequent_tokens(
    summary: DataFrame, lines: DataFrame, capacity: int
) -> DataFrame:
    """Merge ``lines`` into a ``FREQUENT_TOKENS_SCHEMA`` summary (one row or empty) of up to ``capacity`` counters.

    Implements the Misra-Gries merge from Agarwal et al., "Mergeable Summaries" (2012): sum the counters,
    then subtract the count ranked ``capacity + 1`` from each. A counter never overestimates, and it
    underestimates by at most ``total_tokens / (capacity + 1)``, regardless of how the lines are batched.
    """
    occurrences = counting.occurrences(lines).select(
        F.lit(1).alias("est_count"), "token"
    )
    partial_totals = summary.select("total_tokens").union(
        lines.select(F.size(tokens(F.col("line"))))
    )
    top_counters = (
        summary.select(F.inline("counters"))
        .unionByName(occurrences)
        .groupBy("token")
        .agg(F.sum("est_count").alias("est_count"))
        .orderBy(F.desc("est_count"), "token")
        .limit(capacity + 1)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("est_count", "token")), asc=False
            ).alias("counters")
        )
        .withColumn(
            "toll", F.coalesce(F.get("counters", capacity)["est_count"], F.lit(0))
        )
    )
    decremented = F.transform(
        "counters",
        lambda counter: counter.withField(
            "est_count", counter["est_count"] - F.col("toll")
        ),
    )
    return top_counters.select(
        partial_totals.agg(F.sum("total_tokens")).scalar().alias("total_tokens"),
        F.filter(decremented, lambda counter: counter["est_count"] > 0).alias(
            "counters"
        ),
    )


def get_frequent_tokens(summary: DataFrame, one_in_n: int) -> DataFrame:
    """Return ``(token, est_count, total_tokens)`` for tokens with an estimated share of at least ``1 / one_in_n``."""
    counters = summary.select("total_tokens", F.inline("counters")).select(
        "token", "est_count", "total_tokens"
    )
    return counters.filter(F.col("est_count") * one_in_n >= F.col("total_tokens"))
