"""Streaming tail jobs that print and persist the first ten feed lines of every batch interval."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.ticks import epoch_ms, add_millis
from changewatch.operators import paging
from changewatch.operators.skew import skew_join
from changewatch.sources.commits import AppendTable, UpsertTable
from changewatch.sources.console import ROWS_PER_TICK, print_page
from changewatch.streaming.receiver import FirstLineFramer
from changewatch.streaming.revisit import TimeRanges
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.sink import MessageLog
from changewatch.streaming.state import MicroBatch

PAGE_KEY = ["batch_end", "place"]


def update_pages(
    job: StreamJob,
    batch: MicroBatch,
    page_table: UpsertTable,
    lines: DataFrame,
    order_by: Sequence[str],
) -> None:
    """Merge ``lines`` into the page of each interval, ranked by ``order_by``, and print the lines newly on a page."""
    lines = paging.with_batch_end(lines, job.pace.batch_interval_ms)
    old_pages = batch.stored(page_table)
    if page_table.commits(batch.spark, before=batch.commit):
        old_pages = batch.cache(
            _filter_pages_by_interval(
                old_pages, batch.cache(lines.select("batch_end").distinct())
            )
        )
    # A full page plus any new line exceeds the page size again, so ``has_more`` can be recomputed without extra state.
    pages = paging.get_first_page(
        lines.unionByName(old_pages, allowMissingColumns=True), "batch_end", order_by
    )
    page_table.replace(old_pages, pages, batch.commit)
    new_lines = batch.written(page_table).join(old_pages, "line_id", "left_anti")
    job.print_pages(new_lines, "batch_end", F.col("line"), F.col("has_more"))


def _filter_pages_by_interval(pages: DataFrame, intervals: DataFrame) -> DataFrame:
    candidate_pages = pages.filter(
        TimeRanges.covering(intervals, "batch_end").hold("batch_end")
    )
    return candidate_pages.join(intervals, "batch_end", "left_semi")


def tail_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER
) -> DataFrame:
    """Append the feed unchanged to ``lines`` and print up to ten lines of each micro-batch.

    This is the cheapest liveness check for the feed, as it needs no sort or shuffle.
    """
    job = StreamJob(spark, source, target, pace)
    table = AppendTable(job.path("lines"), "line_id BIGINT, ts TIMESTAMP, line STRING")

    def process_batch(batch: MicroBatch) -> None:
        table.append(batch.rows, batch.commit)
        if not pace.silent:
            texts = [
                row.line
                for row in batch.written(table).select("line").take(ROWS_PER_TICK + 1)
            ]
            print_page(
                epoch_ms(datetime.now(UTC)),
                texts[:ROWS_PER_TICK],
                has_more=len(texts) > ROWS_PER_TICK,
            )

    job.process(job.stream("feed_lines"), process_batch)
    return table.read(spark)


def stream_tail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER
) -> DataFrame:
    """Print the first ten lines of every batch interval and store them in ``shown_lines``.

    Lines are assigned to intervals by event time (``ts``). A late-arriving line is printed only if it ranks
    within its interval's page. The stored pages are the job's only state.
    """
    job = StreamJob(
        spark, source, target, pace, batch_interval_ms=pace.batch_interval_ms
    )
    schema = (
        "batch_end TIMESTAMP, place INT, line_id BIGINT, line STRING, has_more BOOLEAN"
    )
    page_table = UpsertTable(job.path("shown_lines"), schema, PAGE_KEY)
    job.process(
        job.stream("feed_lines"),
        lambda batch: update_pages(job, batch, page_table, batch.rows, ["line_id"]),
    )
    return page_table.read(spark)


def stream_feed_tail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER
) -> DataFrame:
    """Stream the pipeline end to end: render calls, receive one line per connection, and print ten per interval.

    Writes ``messages``, ``rejected_calls``, ``lines`` and ``shown_lines``. A late call can move its line to
    another interval, so the pages of both the old and the new interval are rebuilt.
    """
    job = StreamJob(
        spark, source, target, pace, batch_interval_ms=pace.batch_interval_ms
    )
    message_log = MessageLog(job)
    framer = FirstLineFramer(job, "change_events")
    schema = "batch_end TIMESTAMP, place INT, conn_id BIGINT, line STRING, batch_lines BIGINT"
    page_table = UpsertTable(job.path("shown_lines"), schema, PAGE_KEY)
    interval_ms = pace.batch_interval_ms

    def rebuild_pages(batch: MicroBatch, changes: DataFrame) -> None:
        intervals = batch.cache(
            paging.with_batch_end(changes, interval_ms).select("batch_end").distinct()
        )
        time_ranges = TimeRanges.covering(
            intervals, add_millis(F.col("batch_end"), -interval_ms), "batch_end"
        )
        candidate_lines = paging.with_batch_end(
            batch.updated(framer.lines).filter(time_ranges.hold("ts")), interval_ms
        )
        pages = paging.build_connection_pages(
            skew_join(candidate_lines, intervals, ["batch_end"], "left_semi")
        )
        old_pages = batch.cache(
            _filter_pages_by_interval(batch.stored(page_table), intervals)
        )
        page_table.replace(old_pages, pages, batch.commit)
        new_lines = batch.written(page_table).join(
            old_pages, ["batch_end", "conn_id", "line"], "left_anti"
        )
        job.print_pages(
            new_lines, "batch_end", F.col("line"), F.col("batch_lines") > ROWS_PER_TICK
        )

    job.run_chain(message_log.sending_to(framer.add), framer.on_change(rebuild_pages))
    return page_table.read(spark)
