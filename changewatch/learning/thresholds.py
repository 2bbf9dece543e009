"""Learn a window count threshold for each frequent token from its history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch.functions.ticks import WATCH_WINDOW, SlidingWindow, at, epoch_ms
from changewatch.operators import alerts, counting
from changewatch.operators.alerts import THRESHOLD
from changewatch.sources.commits import SnapshotTable, UpsertTable
from changewatch.sources.folders import resolve_target_folder
from changewatch.sources.inputs import read_table
from changewatch.sources.outputs import overwrite_table
from changewatch.streaming.counts import STATE_STORE_SUM_PARAMETERS, WindowCounts
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.state import INITIAL_COMMIT, MicroBatch

_THRESHOLD_SCHEMA = "token STRING, train_count BIGINT, threshold DOUBLE"
_DEFAULT_TRAIN_CUTOFF = datetime(2025, 2, 4, tzinfo=UTC)
_MIN_OCCURRENCES = 20
_TICKS_PER_FALSE_ALARM = 50


def learn_thresholds(
    lines: DataFrame, window: SlidingWindow, cutoff_ms: int
) -> DataFrame:
    """Return ``(token, train_count, threshold)`` learned from the lines before ``cutoff_ms``.

    The threshold is the token's 98th percentile window count, including empty windows, so a rare historical
    burst does not suppress future alerts. One Poisson standard deviation is added to allow for noise, and the
    fixed ``THRESHOLD`` is the lower bound.
    """
    history = lines.filter(F.col("ts") < at(cutoff_ms))
    last_tick = at(window.closed_tick_ms(cutoff_ms))
    num_ticks = history.agg(
        window.slides_between(window.first_tick(F.min("ts")), last_tick) + 1
    ).scalar()
    # Each pane has exactly one first tick, so summing only at that tick avoids double counting.
    first_tick_count = F.when(F.col("tick") == F.col("first_tick"), F.col("cnt"))
    closed_window_count = F.when(F.col("tick") <= last_tick, F.col("cnt"))
    count_rank = (
        F.row_number().over(Window.partitionBy("token").orderBy(F.desc("cnt"))) - 1
    )
    percentile_count = F.coalesce(
        F.max(F.when(F.col("is_usual"), F.col("cnt"))), F.lit(0)
    )
    return (
        counting.explode_panes_by_tick(
            counting.panes_over_threshold(history, window, _MIN_OCCURRENCES - 1), window
        )
        .groupBy("token", "tick")
        .agg(
            F.sum(closed_window_count).alias("cnt"),
            F.sum(first_tick_count).alias("occurrences"),
        )
        .withColumn(
            "is_usual", count_rank >= F.floor(num_ticks / _TICKS_PER_FALSE_ALARM)
        )
        .groupBy("token")
        .agg(
            F.sum("occurrences").alias("train_count"),
            F.greatest(
                percentile_count + F.sqrt(percentile_count), F.lit(float(THRESHOLD))
            ).alias("threshold"),
        )
        .filter(F.col("train_count") >= _MIN_OCCURRENCES)
    )


def _counts_after(lines: DataFrame, window: SlidingWindow, cutoff_ms: int) -> DataFrame:
    """Return window counts for ticks after ``cutoff_ms``. The earliest windows include lines before the cutoff."""
    recent_lines = lines.filter(F.col("ts") >= at(cutoff_ms - window.window_ms))
    return counting.window_counts(
        counting.pane_counts(recent_lines, window), window
    ).filter(F.col("tick") > at(cutoff_ms))


def count_alerts(
    lines: DataFrame, thresholds: DataFrame, window: SlidingWindow, cutoff_ms: int
) -> DataFrame:
    """Add ``alert_ticks`` to ``thresholds``: the number of ticks after ``cutoff_ms`` above the token's threshold."""
    candidates = _counts_after(lines, window, cutoff_ms).filter(
        F.col("cnt") > THRESHOLD
    )
    return (
        thresholds.join(candidates, "token", "left")
        .groupBy(thresholds.columns)
        .agg(F.count_if(F.col("cnt") > F.col("threshold")).alias("alert_ticks"))
    )


def learned_token_thresholds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    train_until: datetime = _DEFAULT_TRAIN_CUTOFF,
    window: SlidingWindow = WATCH_WINDOW,
) -> DataFrame:
    """Learn a window count threshold for each frequent token from history and apply it to later traffic.

    Writes ``thresholds``, which ``stream_learned_anomalies`` can load.
    """
    lines = read_table(spark, source, "feed_lines")
    cutoff_ms = epoch_ms(train_until)
    thresholds = overwrite_table(
        learn_thresholds(lines, window, cutoff_ms),
        resolve_target_folder(spark, target),
        "thresholds",
    )
    return count_alerts(lines, thresholds, window, cutoff_ms)


def stream_learned_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    saved_thresholds: str | None = None,
    train_until: datetime = _DEFAULT_TRAIN_CUTOFF,
    window: SlidingWindow = WATCH_WINDOW,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream the feed and upsert window counts that exceed their token's learned threshold into ``alerts``.

    Thresholds are set once, on the first run: loaded from the ``saved_thresholds`` path if given, otherwise
    learned from the lines before ``train_until``. Only later ticks are monitored. Tokens too rare or too new
    to have a learned threshold fall back to the fixed ``THRESHOLD``.
    """
    cutoff_ms = epoch_ms(train_until)
    key = ["tick", "token"]
    job = StreamJob(
        spark,
        source,
        target,
        pace,
        window=window,
        train_until_ms=cutoff_ms,
        **STATE_STORE_SUM_PARAMETERS,
    )
    thresholds = SnapshotTable(job.path("thresholds"), _THRESHOLD_SCHEMA)
    counts = WindowCounts(job)
    table = UpsertTable(
        job.path("alerts"),
        f"{counting.WINDOW_COUNT_SCHEMA}, threshold DOUBLE, message STRING",
        key,
    )

    def update_counts(batch: MicroBatch) -> None:
        counts.add(_counts_after(batch.rows, window, cutoff_ms), batch.commit)

    def upsert_alerts(batch: MicroBatch) -> None:
        candidates = batch.rows.filter(F.col("cnt") > THRESHOLD)
        with_thresholds = candidates.join(
            batch.stored(thresholds), "token", "left"
        ).fillna(THRESHOLD, ["threshold"])
        table.upsert(
            alerts.with_message(
                with_thresholds.filter(F.col("cnt") > F.col("threshold"))
            ),
            batch.commit,
        )

    if thresholds.next_commit(spark) == INITIAL_COMMIT:
        if saved_thresholds:
            initial_thresholds = spark.read.schema(_THRESHOLD_SCHEMA).parquet(
                saved_thresholds
            )
        else:
            initial_thresholds = learn_thresholds(
                read_table(spark, source, "feed_lines"), window, cutoff_ms
            )
        thresholds.write(initial_thresholds, INITIAL_COMMIT)
    job.run_chain(
        job.to_batches(job.stream("feed_lines"), update_counts),
        counts.summing(upsert_alerts),
    )
    return table.read(spark)
