"""Total, sliding-window and running token counts.

Tokens are pre-aggregated per pane (a time interval whose timestamps share the same windows) before any
shuffle. After that, even the most frequent token has one row per tick, so the per-token steps here and in
downstream modules scale with the length of the timeline rather than with input volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changewatch.functions.ticks import SlidingWindow, add_millis
from changewatch.functions.tokens import tokens
from changewatch.operators.skew import HotKeys, sample_for_hot_keys
from changewatch.session import get_shuffle_partitions

PANE_KEY = ["token", "first_tick", "last_tick"]
PANE_COUNT_SCHEMA = (
    "last_tick TIMESTAMP, token STRING, first_tick TIMESTAMP, cnt BIGINT"
)
WINDOW_COUNT_SCHEMA = "token STRING, tick TIMESTAMP, cnt BIGINT"
RUNNING_COUNT_SCHEMA = f"{WINDOW_COUNT_SCHEMA}, running_count BIGINT"

_TICKS_PER_CHUNK = 4096


def token_window_spec() -> WindowSpec:
    return Window.partitionBy("token").orderBy("tick")


def tokenize(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, pos, token, ts)`` for every token occurrence."""
    return lines.select(
        "line_id", F.posexplode(tokens(F.col("line"))).alias("pos", "token"), "ts"
    )


def occurrences(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``token`` occurrence and drop the line text."""
    return lines.withColumn("token", F.explode(tokens(F.col("line")))).drop("line")


def find_hot_tokens(lines: DataFrame) -> HotKeys:
    """Find the tokens with too many occurrences for one task. Only the sampled lines are tokenized."""
    return HotKeys.in_sample(
        occurrences(sample_for_hot_keys(lines.select("line"))), ["token"]
    )


def token_totals(lines: DataFrame) -> DataFrame:
    """Return each token's occurrence count, line count, and first and last seen timestamps.

    Each line emits both its distinct tokens and all its tokens, which makes both counts plain sums and
    avoids shuffling a row per token and line.
    """
    all_tokens = tokens(F.col("line"))
    token_lists = lines.select(
        "ts",
        F.posexplode(F.array(F.array_distinct(all_tokens), all_tokens)).alias(
            "list_no", "listed"
        ),
    )
    return (
        token_lists.select("ts", "list_no", F.explode("listed").alias("token"))
        .groupBy("token")
        .agg(
            F.count_if(F.col("list_no") == 1).alias("cnt"),
            F.count_if(F.col("list_no") == 0).alias("line_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def with_pane(lines: DataFrame, window: SlidingWindow) -> DataFrame:
    """Add ``first_tick`` and ``last_tick``, the range of ticks whose windows contain ``ts``."""
    return lines.withColumns(
        {
            "first_tick": window.first_tick(F.col("ts")),
            "last_tick": window.last_tick(F.col("ts")),
        }
    )


def windows_per_pane(window: SlidingWindow) -> Column:
    """Return the number of windows containing a pane, which each occurrence adds to the final running count."""
    return window.slides_between(F.col("first_tick"), F.col("last_tick")) + 1


def pane_counts(
    lines: DataFrame, window: SlidingWindow, weight_col: str | None = None
) -> DataFrame:
    """Return a ``PANE_COUNT_SCHEMA`` row per token and pane.

    ``weight_col`` names a column of per-line weights; a weight of -1 retracts a line.
    """
    count = F.sum(weight_col) if weight_col else F.count("*")
    return (
        occurrences(with_pane(lines, window)).groupBy(*PANE_KEY).agg(count.alias("cnt"))
    )


def panes_over_threshold(
    lines: DataFrame, window: SlidingWindow, threshold: int
) -> DataFrame:
    """Return pane counts only for the tokens whose running count ever exceeds ``threshold``.

    Nearly all tokens contain a key or a timestamp and occur once, so this filters out most rows early.
    """
    final_count = F.sum(F.col("cnt") * windows_per_pane(window)).over(
        Window.partitionBy("token")
    )
    panes = pane_counts(lines, window).withColumn("final_count", final_count)
    return panes.filter(F.col("final_count") > threshold).drop("final_count")


def explode_panes_by_tick(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each pane into one row per ``tick`` whose window contains it, partitioned by token for later steps."""
    ticks = window.ticks_between(F.col("first_tick"), F.col("last_tick"))
    return panes.repartition("token").withColumn("tick", F.explode(ticks))


def window_counts(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return ``(token, tick, cnt)`` for every token and every tick whose window contains it."""
    return (
        explode_panes_by_tick(panes, window)
        .groupBy("token", "tick")
        .agg(F.sum("cnt").alias("cnt"))
    )


def running_counts(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return the window counts with ``running_count``, their cumulative sum per token.

    Whole windows are summed, so an occurrence is counted once for each window that contains it: twice when
    the window is two slides wide.
    """
    return window_counts(panes, window).withColumn(
        "running_count", F.sum("cnt").over(token_window_spec())
    )


def compute_count_updates(
    stored_panes: DataFrame,
    new_panes: DataFrame,
    totals: DataFrame,
    window: SlidingWindow,
) -> DataFrame:
    """Return the ``RUNNING_COUNT_SCHEMA`` rows inserted or updated by adding ``new_panes`` to ``stored_panes``.

    ``totals`` has ``(token, total)``, the sum of all window counts after the update, for the tokens of
    interest. Running counts are computed backwards from that total, so ``stored_panes`` only needs to go back
    to the earliest changed tick. A window emptied by the update is returned with ``cnt`` 0.
    """
    tick_desc_spec = Window.partitionBy("token").orderBy(F.desc("tick"))
    later_ticks = tick_desc_spec.rowsBetween(Window.unboundedPreceding, -1)
    all_ticks = tick_desc_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    update_cols = {
        "running_count": F.col("total")
        - F.coalesce(F.sum("cnt").over(later_ticks), F.lit(0)),
        "changed_since": F.min("changed_tick").over(all_ticks),
    }
    panes = new_panes.withColumn("changed_tick", F.col("first_tick")).unionByName(
        stored_panes, allowMissingColumns=True
    )
    return (
        explode_panes_by_tick(panes.join(totals, "token"), window)
        .groupBy("token", "total", "tick")
        .agg(F.sum("cnt").alias("cnt"), F.min("changed_tick").alias("changed_tick"))
        .withColumns(update_cols)
        .filter(F.col("tick") >= F.col("changed_since"))
        .select("token", "tick", "cnt", "running_count")
    )


def final_tick(lines: DataFrame, window: SlidingWindow) -> Column:
    """Return the last tick whose window contains any line, as a scalar subquery."""
    return lines.agg(window.last_tick(F.max("ts"))).scalar()


def valid_through_tick(window: SlidingWindow, end_tick: Column) -> Column:
    """Return the last tick before the token's next row, or ``end_tick`` if there is none."""
    return F.coalesce(
        add_millis(F.lead("tick").over(token_window_spec()), -window.slide_ms), end_tick
    )


def forward_fill_idle_ticks(
    counts: DataFrame, window: SlidingWindow, end_tick: Column
) -> DataFrame:
    """Forward-fill each ``(token, tick, running_count)`` over the idle ticks that follow, up to ``end_tick``.

    Long gaps are exploded in chunks to bound the array size per row. The input is small but the output is
    large, so the chunks are repartitioned to a fixed partition count to keep Spark from coalescing them.
    """
    chunk_start = F.col("chunk")
    fill_end = F.col("until")
    chunk_starts = window.ticks_between(
        F.col("tick"), fill_end, stride=_TICKS_PER_CHUNK
    )
    chunk_end = F.least(
        fill_end, add_millis(chunk_start, (_TICKS_PER_CHUNK - 1) * window.slide_ms)
    )
    return (
        counts.withColumn("until", valid_through_tick(window, end_tick))
        .withColumn("chunk", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(counts.sparkSession), "token", "chunk")
        .select(
            "token",
            F.explode(window.ticks_between(chunk_start, chunk_end)).alias("tick"),
            "running_count",
        )
    )
