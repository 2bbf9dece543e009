"""Streaming token counts: windowed by arrival time or event time, or approximated in a fixed-size sketch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changewatch.functions.ticks import WATCH_WINDOW, SlidingWindow, add_millis
from changewatch.operators import counting, lateness, paging, sketches
from changewatch.sources.commits import AppendTable, SnapshotTable, UpsertTable
from changewatch.sources.inputs import SCHEMAS
from changewatch.streaming.revisit import (
    InputFileTracker,
    TimeRanges,
    apply_count_deltas,
)
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.state import MicroBatch

# Passed as a job parameter so that a target without sums in the state store is rejected, not resumed from zero counts.
STATE_STORE_SUM_PARAMETERS = {"sums": "state store"}


def _get_count_table(job: StreamJob) -> UpsertTable:
    return UpsertTable(
        job.path("window_counts"), counting.WINDOW_COUNT_SCHEMA, ["tick", "token"]
    )


class WindowCounts:
    """Queues window count deltas with ``add`` and sums them in a separate query, using Spark's state store.

    Lateness is unbounded, so the state store retains a sum for every tick and token. ``table`` holds the results.
    """

    def __init__(self, job: StreamJob):
        self._job = job
        self._changes = AppendTable(
            job.path("queues/counts"), counting.WINDOW_COUNT_SCHEMA
        )
        self.table = _get_count_table(job)

    def add(self, deltas_df: DataFrame, commit_id: int) -> None:
        """Append ``(token, tick, cnt)`` deltas to the queue. A negative ``cnt`` retracts occurrences."""
        self._changes.append(deltas_df, commit_id)

    def summing(
        self, on_batch: Callable[[MicroBatch], None] | None = None
    ) -> DataStreamWriter:
        """Return the query that upserts changed sums, deletes those that reach 0, and then calls ``on_batch``."""

        def upsert_batch(batch: MicroBatch) -> None:
            self.table.upsert(batch.rows, batch.commit, delete_where=F.col("cnt") == 0)
            if on_batch:
                on_batch(batch)

        sums_df = (
            self._changes.stream(self._job.spark)
            .groupBy("tick", "token")
            .agg(F.sum("cnt").alias("cnt"))
        )
        return self._job.to_batches(sums_df, upsert_batch, "sums", stateful=True)


def stream_window_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``window_counts``: each token's count in every sliding window, including open windows."""
    job = StreamJob(
        spark, source, target, pace, window=window, **STATE_STORE_SUM_PARAMETERS
    )
    counts = WindowCounts(job)

    def process_batch(batch: MicroBatch) -> None:
        counts.add(
            counting.window_counts(counting.pane_counts(batch.rows, window), window),
            batch.commit,
        )

    job.run_chain(
        job.to_batches(job.stream("feed_lines"), process_batch), counts.summing()
    )
    return counts.table.read(spark)


def stream_event_time_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    interval_ms: int = paging.BATCH_INTERVAL_MS,
    lateness_ms: int = 30_000,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``window_counts`` by event time, quarantining late and undated lines in ``set_aside_lines``.

    Lines are bucketed by arrival time into intervals of ``interval_ms``. A line is late if it was sent more than
    ``lateness_ms`` before a line in an earlier interval. This is independent of micro-batch boundaries, so reruns
    classify lines identically. A line that reaches storage late can advance the cutoff of intervals already counted;
    any lines that become late as a result are reread from the input and retracted from the counts. ``cutoffs``
    stores the cutoff of every interval.
    """
    job = StreamJob(
        spark,
        source,
        target,
        pace,
        window=window,
        interval_ms=interval_ms,
        lateness_ms=lateness_ms,
    )
    count_table = _get_count_table(job)
    quarantine_table = AppendTable(
        job.path("set_aside_lines"),
        f"batch_end TIMESTAMP, {SCHEMAS['feed_lines']}, reason STRING",
    )
    cutoff_table = UpsertTable(
        job.path("cutoffs"), "batch_end TIMESTAMP, cutoff TIMESTAMP", ["batch_end"]
    )
    file_tracker = InputFileTracker(job, "feed_lines")
    is_rejected = F.col("reason").isNotNull()

    def read_newly_late_lines(
        batch: MicroBatch, old_cutoffs_df: DataFrame
    ) -> DataFrame:
        advanced_cutoffs_df = batch.cache(
            batch.written(cutoff_table).join(
                old_cutoffs_df.toDF("batch_end", "old_cutoff"), "batch_end"
            )
        )
        time_ranges = TimeRanges.covering(
            advanced_cutoffs_df,
            add_millis(F.col("batch_end"), -interval_ms),
            "batch_end",
        )
        candidates_df = paging.with_batch_end(
            file_tracker.before(batch).filter(time_ranges.hold("ts")), interval_ms
        )
        return batch.cache(
            lateness.find_newly_late_lines(candidates_df, advanced_cutoffs_df)
        )

    def process_batch(batch: MicroBatch) -> None:
        file_tracker.note(batch.rows, batch.commit)
        lines_df = paging.with_batch_end(batch.rows.drop("file"), interval_ms)
        old_cutoffs_df = batch.cache(
            lateness.get_affected_cutoffs(batch.stored(cutoff_table), lines_df)
        )
        new_cutoffs_df = batch.cache(
            lateness.advance_cutoffs(old_cutoffs_df, lines_df, interval_ms, lateness_ms)
        )
        cutoff_table.replace(old_cutoffs_df, new_cutoffs_df, batch.commit)

        classified_df = lateness.with_rejection_reason(lines_df, new_cutoffs_df)
        newly_late_df = read_newly_late_lines(batch, old_cutoffs_df)
        quarantine_table.append(
            classified_df.filter(is_rejected).unionByName(newly_late_df), batch.commit
        )
        changes_df = classified_df.filter(~is_rejected).unionByName(newly_late_df)
        weighted_df = changes_df.withColumns(
            {"ts": F.col("sent_at"), "weight": F.when(is_rejected, -1).otherwise(1)}
        )
        apply_count_deltas(
            batch,
            count_table,
            counting.window_counts(
                counting.pane_counts(weighted_df, window, "weight"), window
            ),
        )

    job.process(file_tracker.stream(), process_batch)
    return count_table.read(spark)


def stream_heavy_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    one_in: int = 1000,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track heavy hitters, the tokens with a relative frequency above ``1 / one_in``, in fixed-size state.

    Every heavy hitter is reported, and no token below half that threshold is. ``summary`` holds at most
    ``4 * one_in`` counters, so a frequency is underestimated by at most a quarter of the threshold.
    """
    job = StreamJob(spark, source, target, pace, one_in=one_in)
    sketch_table = SnapshotTable(job.path("summary"), sketches.FREQUENT_TOKENS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        sketch_table.write(
            sketches.update_frequent_tokens(
                batch.stored(sketch_table), batch.rows, 4 * one_in
            ),
            batch.commit,
        )

    job.process(job.stream("feed_lines"), process_batch)
    return sketches.get_frequent_tokens(sketch_table.read(spark), 2 * one_in)
