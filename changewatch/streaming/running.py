"""Running token counts over a stream of lines that stay exact when lines arrive late or are retracted.

One query writes each micro-batch's token counts per pane. A second sums them into one total per token in Spark's state
store. Running counts are derived backwards from that total, so a batch reads panes only as far back as its own oldest
line, and only the few tokens whose total has exceeded the threshold need to be sorted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changewatch.functions.ticks import SlidingWindow, at
from changewatch.functions.tokens import tokens
from changewatch.operators import counting
from changewatch.sources.commits import BATCH, AppendTable, SnapshotTable, UpsertTable
from changewatch.streaming.runner import StreamJob
from changewatch.streaming.state import MicroBatch


@dataclass(frozen=True)
class ClosedTicks:
    """The ticks closed by a micro-batch, from ``after_ms`` (exclusive) to ``through_ms`` (inclusive).

    ``counts`` holds the running counts at those ticks, plus corrections to earlier ticks, for tokens that have ever
    exceeded the threshold. ``reopened`` is true if later ticks had been closed by a line that has now been retracted.
    """

    counts: DataFrame
    after_ms: int
    through_ms: int
    reopened: bool


class RunningCounts:
    """Ingests lines through ``add`` and maintains their running counts in a separate query.

    Windows that end at or before ``report_after_ms`` are never reported, so only their sums are kept.
    """

    def __init__(
        self,
        job: StreamJob,
        window: SlidingWindow,
        threshold: int,
        report_after_ms: int | None = None,
    ):
        self._job = job
        self._window = window
        self._threshold = threshold
        self._report_after_ms = report_after_ms
        self._panes = AppendTable(job.path("pane_counts"), counting.PANE_COUNT_SCHEMA)
        self._counts = UpsertTable(
            job.path("running_counts"), counting.RUNNING_COUNT_SCHEMA, ["tick", "token"]
        )
        self._clock = SnapshotTable(job.path("state/clock"), "closed_ms BIGINT")

    def add(self, lines: DataFrame, commit: int) -> None:
        """Append per-pane token counts for ``(ts, line)`` rows. An optional ``weight`` of -1 retracts a line.

        The null token counts the lines themselves, since a line without tokens still advances event time.
        """
        token_col = F.explode(
            F.concat(tokens(F.col("line")), F.array(F.lit(None).cast("string")))
        )
        occurrences = counting.with_pane(lines, self._window).withColumn(
            "token", token_col
        )
        if "weight" not in lines.columns:
            occurrences = occurrences.withColumn("weight", F.lit(1))
        if self._report_after_ms is not None:
            occurrences = self._in_one_pane_through(
                occurrences, self._window.closed_tick_ms(self._report_after_ms)
            )
        panes = occurrences.groupBy(*counting.PANE_KEY).agg(
            F.sum("weight").alias("cnt")
        )
        self._panes.append(
            panes.filter((F.col("cnt") != 0) | F.col("token").isNull()), commit
        )

    def on_revision(
        self, callback: Callable[[MicroBatch, DataFrame], None]
    ) -> DataStreamWriter:
        """Return the query that passes each batch's new or changed running counts to ``callback``."""
        return self._follow(lambda batch, updates, *_: callback(batch, updates))

    def on_closing(
        self, callback: Callable[[MicroBatch, ClosedTicks], None]
    ) -> DataStreamWriter:
        """Return the query that calls ``callback`` after each batch. A tick closes once event time reaches it."""

        def close_ticks(
            batch: MicroBatch, updates: DataFrame, panes: DataFrame, earliest_ms: int
        ) -> None:
            self._counts.upsert(updates, batch.commit)
            clock = batch.stored(self._clock).first()
            prev_closed_ms = (
                clock.closed_ms if clock else earliest_ms - self._window.slide_ms
            )
            through_ms = self._closed_tick_ms(
                panes.filter(
                    F.col("first_tick") >= at(max(prev_closed_ms, earliest_ms))
                )
            )
            if through_ms is None:
                through_ms = self._closed_tick_ms(panes)
            self._clock.write(
                batch.spark.range(1, numPartitions=1).select(
                    F.lit(through_ms).alias("closed_ms")
                ),
                batch.commit,
            )

            tick = F.col("tick")
            after_ms = min(prev_closed_ms, through_ms)
            corrected = batch.written(self._counts).filter(tick <= at(after_ms))
            newly_closed = batch.updated(self._counts).filter(
                (tick > at(after_ms)) & (tick <= at(through_ms))
            )
            callback(
                batch,
                ClosedTicks(
                    corrected.union(newly_closed),
                    after_ms,
                    through_ms,
                    through_ms < prev_closed_ms,
                ),
            )

        return self._follow(close_ticks)

    def _follow(
        self, callback: Callable[[MicroBatch, DataFrame, DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return the query that passes updated counts, all panes so far and the earliest changed tick to ``callback``."""

        def update_counts(batch: MicroBatch) -> None:
            bounds = batch.rows.agg(
                F.min(BATCH), F.max(BATCH), F.unix_millis(F.min("first_tick"))
            )
            first_commit, last_commit, earliest_ms = bounds.first()
            if first_commit is not None:
                totals = batch.rows.filter(F.col("token").isNotNull()).select(
                    "token", "total"
                )
                stored_panes = self._panes.read(batch.spark, before=first_commit)
                new_panes = self._panes.written_since(
                    batch.spark, first_commit, before=last_commit + 1
                )
                recent_panes = stored_panes.filter(
                    F.col("last_tick") >= at(earliest_ms)
                )
                updates = counting.compute_count_updates(
                    recent_panes, new_panes, totals, self._window
                )
                callback(batch, updates, stored_panes.union(new_panes), earliest_ms)

        panes = self._panes.stream(self._job.spark)
        delta = F.col("cnt") * counting.windows_per_pane(self._window)
        totals = (
            panes.filter(F.col("token").isNotNull())
            .groupBy("token")
            .agg(
                F.sum(delta).alias("total"),
                F.sum(F.greatest(delta, F.lit(0))).alias("ever_gained"),
            )
            .filter(F.col("ever_gained") > self._threshold)
        )
        # Include the few line-count rows to identify the commits and ticks that the changed totals came from.
        commit_ticks = panes.filter(F.col("token").isNull()).select(BATCH, "first_tick")
        return self._job.to_batches(
            totals.unionByName(commit_ticks, allowMissingColumns=True),
            update_counts,
            "totals",
            stateful=True,
        )

    def _closed_tick_ms(self, panes: DataFrame) -> int | None:
        """Return the last tick at or before the latest line counted in ``panes``."""
        lines = (
            panes.filter(F.col("token").isNull())
            .groupBy("first_tick")
            .agg(F.sum("cnt").alias("cnt"))
        )
        return (
            lines.filter(F.col("cnt") > 0)
            .agg(F.unix_millis(F.max("first_tick")) - self._window.slide_ms)
            .first()[0]
        )

    def _in_one_pane_through(self, occurrences: DataFrame, tick_ms: int) -> DataFrame:
        """Collapse occurrences whose windows all end by ``tick_ms`` into one pane at that tick, preserving total weight."""
        has_ended = F.col("last_tick") <= at(tick_ms)
        replacements = {
            "first_tick": at(tick_ms),
            "last_tick": at(tick_ms),
            "weight": F.col("weight") * counting.windows_per_pane(self._window),
        }
        return occurrences.withColumns(
            {
                name: F.when(has_ended, value).otherwise(F.col(name))
                for name, value in replacements.items()
            }
        )
