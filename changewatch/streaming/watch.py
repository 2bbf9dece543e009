"""Streaming threshold alerts on token counts. Every job writes its result to the ``alerts`` table."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changewatch.functions.ticks import (
    MINUTE_MS,
    WATCH_WINDOW,
    SlidingWindow,
    at,
    epoch_ms,
)
from changewatch.operators import alerts, counting, paging, runs
from changewatch.operators.alerts import THRESHOLD
from changewatch.sources.commits import SnapshotTable, UpsertTable
from changewatch.sources.folders import materialize
from changewatch.streaming.receiver import AllLinesFramer, FirstLineFramer
from changewatch.streaming.revisit import InputFileTracker
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.running import ClosedTicks, RunningCounts
from changewatch.streaming.sink import MessageLog
from changewatch.streaming.state import INITIAL_COMMIT, MicroBatch


def _get_alert_table(job: StreamJob) -> UpsertTable:
    schema = "token STRING, tick TIMESTAMP, running_count BIGINT, message STRING"
    return UpsertTable(job.path("alerts"), schema, ["tick", "token"])


def _build_feed_count_query(
    job: StreamJob, counts: RunningCounts, wall_clock: bool
) -> DataStreamWriter:
    lines = job.stream("feed_lines").select("ts", "line")
    if wall_clock:
        # Heartbeat rows have a null line, so they advance event time without adding tokens.
        heartbeat = (
            job.spark.readStream.format("rate")
            .load()
            .select(F.col("timestamp").alias("ts"))
        )
        lines = lines.unionByName(heartbeat, allowMissingColumns=True)
    return job.to_batches(lines, lambda batch: counts.add(batch.rows, batch.commit))


def _report_every_tick(
    job: StreamJob,
    table: UpsertTable,
    window: SlidingWindow,
    threshold: int,
    batch: MicroBatch,
    closed: ClosedTicks,
) -> None:
    """Upsert alerts for newly closed ticks, including idle ones, correct earlier alerts, and print the new ones."""
    tick = F.col("tick")
    is_alert = F.col("running_count") > threshold
    active_counts = closed.counts.drop("cnt")
    next_tick = at(closed.after_ms + window.slide_ms)
    # Carry forward the alerts of the last closed tick, unless the token has an updated count by the next tick.
    carried_alerts = (
        batch.stored(table)
        .filter((tick == at(closed.after_ms)) & (next_tick <= at(closed.through_ms)))
        .join(active_counts.filter(tick <= next_tick), "token", "left_anti")
        .select("token", next_tick.alias("tick"), "running_count")
    )
    changes = counting.forward_fill_idle_ticks(
        active_counts.union(carried_alerts), window, at(closed.through_ms)
    )
    changes = changes.filter(is_alert | (tick < next_tick))
    if closed.reopened:
        changes = changes.union(
            batch.stored(table).filter(tick > at(closed.through_ms)).drop("message")
        )
    table.upsert(
        alerts.with_message(changes),
        batch.commit,
        delete_where=~is_alert | (tick > at(closed.through_ms)),
    )

    pages = paging.get_first_page(
        batch.written(table).filter(tick >= next_tick),
        "tick",
        [F.desc("running_count"), "token"],
    )
    job.print_pages(
        pages,
        "tick",
        F.format_string("%s (%d)", "message", "running_count"),
        F.col("has_more"),
    )


def stream_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    wall_clock: bool = False,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Report, at every closed tick, each token whose running count exceeds the threshold.

    Counts never expire, so a token that was reported once is reported at every later tick. The top ten alerts
    are printed as each tick closes. A late-arriving line corrects the stored alerts from its event time onward.

    A tick closes when a later line arrives. With ``wall_clock`` it also closes on processing time, so that a burst just
    before an outage is still reported. This option is intended for live feeds with current timestamps.
    """
    job = StreamJob(
        spark,
        source,
        target,
        pace,
        window=window,
        threshold=threshold,
        wall_clock=wall_clock,
    )
    table = _get_alert_table(job)
    counts = RunningCounts(job, window, threshold)
    report_alerts = partial(_report_every_tick, job, table, window, threshold)
    job.run_chain(
        _build_feed_count_query(job, counts, wall_clock),
        counts.on_closing(report_alerts),
    )
    return table.read(spark)


def stream_first_crossing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    wall_clock: bool = False,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Alert once per token, at the closed tick where its running count first exceeds the threshold.

    Alerts are keyed by token, so a late line or a restart can update an alert but never duplicate it.
    See ``stream_anomalies`` for ``wall_clock``.
    """
    job = StreamJob(
        spark,
        source,
        target,
        pace,
        window=window,
        threshold=threshold,
        wall_clock=wall_clock,
    )
    schema = "token STRING, first_tick TIMESTAMP, running_count BIGINT, message STRING"
    table = UpsertTable(job.path("alerts"), schema, ["token"])

    def upsert_alerts(batch: MicroBatch, closed: ClosedTicks) -> None:
        above_threshold = closed.counts.filter(F.col("running_count") > threshold)
        table.upsert(
            alerts.with_message(alerts.first_crossings(above_threshold, threshold)),
            batch.commit,
        )

    counts = RunningCounts(job, window, threshold)
    job.run_chain(
        _build_feed_count_query(job, counts, wall_clock),
        counts.on_closing(upsert_alerts),
    )
    return table.read(spark)


def backfill_then_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutover: datetime = datetime(2025, 2, 4, tzinfo=UTC),
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Backfill counts from historical data before streaming, so a new deployment does not start from zero.

    Lines before ``cutover`` that exist at first startup are counted once, in batch, and their saved totals seed the
    stream. The stream counts all remaining lines, so late-arriving history is not lost. A token is reported at the
    closed ticks after the cutover whose window contains it.
    """
    cutover_ms = epoch_ms(cutover)
    job = StreamJob(
        spark,
        source,
        target,
        pace,
        window=window,
        threshold=threshold,
        cutover_ms=cutover_ms,
    )
    table = UpsertTable(
        job.path("alerts"),
        "token STRING, tick TIMESTAMP, running_count BIGINT",
        ["tick", "token"],
    )
    file_tracker = InputFileTracker(job, "feed_lines")
    counts = RunningCounts(job, window, threshold, cutover_ms)
    is_before_cutover = F.col("ts") < at(cutover_ms)

    def count_remaining_lines(batch: MicroBatch) -> None:
        backfilled_files = batch.stored(file_tracker.files).toDF("covered_file")
        is_backfilled = is_before_cutover & (F.col("file") == F.col("covered_file"))
        counts.add(
            batch.rows.join(backfilled_files, is_backfilled, "left_anti"), batch.commit
        )

    def upsert_alerts(batch: MicroBatch, closed: ClosedTicks) -> None:
        is_alert = (F.col("tick") > at(cutover_ms)) & (
            F.col("running_count") > threshold
        )
        table.upsert(closed.counts.filter(is_alert), batch.commit)

    file_tracker.note(
        file_tracker.present(spark).filter(is_before_cutover), INITIAL_COMMIT
    )
    counts.add(file_tracker.noted(spark).filter(is_before_cutover), INITIAL_COMMIT)
    job.run_chain(
        job.to_batches(
            file_tracker.stream().select("ts", "line", "file"), count_remaining_lines
        ),
        counts.on_closing(upsert_alerts),
    )
    return table.read(spark)


def stream_wire_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Run the consumer from raw socket text to alerts, reading every line of each connection.

    A partial line is counted as is and retracted when more of it arrives, so counts can decrease
    and alerts can be retracted. A token is reported at the ticks whose window contains it.
    """
    job = StreamJob(spark, source, target, pace, window=window, threshold=threshold)
    table = _get_alert_table(job)
    counts = RunningCounts(job, window, threshold)

    def upsert_alerts(batch: MicroBatch, revised_counts: DataFrame) -> None:
        is_alert = (F.col("cnt") > 0) & (F.col("running_count") > threshold)
        table.upsert(
            alerts.with_message(revised_counts), batch.commit, delete_where=~is_alert
        )

    receiver_queries = AllLinesFramer(job).on_change(
        lambda batch, changes: counts.add(changes, batch.commit)
    )
    job.run_chain(*receiver_queries, counts.on_revision(upsert_alerts))
    return table.read(spark)


def stream_feed_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream the pipeline end to end: render calls, receive one line per connection, and alert on those lines.

    The alerts match ``feed_anomalies`` at the closed ticks and are printed as in ``stream_anomalies``. A late
    call can change a connection's line, so alerts can be retracted. Also writes ``messages``, ``rejected_calls`` and
    ``lines``.
    """
    job = StreamJob(spark, source, target, pace, window=window, threshold=threshold)
    table = _get_alert_table(job)
    framer = FirstLineFramer(job, "change_events")
    counts = RunningCounts(job, window, threshold)
    job.run_chain(
        MessageLog(job).sending_to(framer.add),
        framer.on_change(lambda batch, changes: counts.add(changes, batch.commit)),
        counts.on_closing(partial(_report_every_tick, job, table, window, threshold)),
    )
    return table.read(spark)


def stream_expiring_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    quiet_ms: int = MINUTE_MS,
    usual_lateness_ms: int = 3 * MINUTE_MS,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Alert on counts that expire after ``quiet_ms`` of inactivity, so state stays small and tokens can alert again.

    The ``open_runs`` state retains only runs that a line up to ``usual_lateness_ms`` late could still update; the rest
    are evicted. Lines that arrive even later are not dropped: their tokens are recounted from the input.
    """
    settings = {
        "window": window,
        "threshold": threshold,
        "quiet_ms": quiet_ms,
        "usual_lateness_ms": usual_lateness_ms,
    }
    job = StreamJob(spark, source, target, pace, **settings)
    schema = "token STRING, run_start TIMESTAMP, run_end TIMESTAMP, alert_tick TIMESTAMP, total_count BIGINT"
    table = UpsertTable(job.path("alerts"), schema, ["run_start", "token"])
    open_runs = SnapshotTable(job.path("state/open_runs"), runs.RUN_SEGMENT_SCHEMA)
    file_tracker = InputFileTracker(job, "feed_lines")
    tick, run_end = F.col("tick"), F.col("run_end")

    def compute_window_counts(lines: DataFrame) -> DataFrame:
        return counting.window_counts(counting.pane_counts(lines, window), window)

    def get_eviction_cutoff_ms(segments: DataFrame) -> int | None:
        return segments.agg(
            F.unix_millis(F.max(run_end))
            - usual_lateness_ms
            - window.window_ms
            - quiet_ms
        ).first()[0]

    def recompute_evicted_runs(
        batch: MicroBatch, state: DataFrame, counts: DataFrame
    ) -> DataFrame:
        """Recompute the evicted runs that ``counts`` could update. A count in a retained run affects only that run."""
        if (cutoff_ms := get_eviction_cutoff_ms(state)) is None:
            return state
        run_starts = (
            state.groupBy("token")
            .agg(F.min("run_start"))
            .toDF("held_token", "held_start")
        )
        is_in_retained_run = (F.col("token") == F.col("held_token")) & (
            tick >= F.col("held_start")
        )
        late_counts = batch.cache(
            counts.filter(tick < at(cutoff_ms + quiet_ms)).join(
                run_starts, is_in_retained_run, "left_anti"
            )
        )
        (min_run_end_ms,) = late_counts.agg(
            F.unix_millis(F.min(tick)) - quiet_ms
        ).first()
        if min_run_end_ms is None:
            return state.limit(0)

        # Bound the rescan: an alert records the start of its run, and a run without an alert has at most
        # ``threshold`` ticks, each within ``quiet_ms`` of the previous one.
        alerted_runs = (
            batch.stored(table)
            .filter(run_end >= at(min_run_end_ms))
            .join(late_counts, "token", "left_semi")
        )
        min_run_start_ms = F.least(
            F.unix_millis(F.min("run_start")),
            F.lit(min_run_end_ms - max(threshold, 0) * quiet_ms),
        )
        lines = file_tracker.before(batch).filter(
            F.col("ts")
            >= at(alerted_runs.agg(min_run_start_ms).first()[0] - window.window_ms)
        )
        recomputed_runs = runs.merge_runs(
            state.limit(0),
            compute_window_counts(lines).join(late_counts, "token", "left_semi"),
            quiet_ms,
            threshold,
        )
        return materialize(
            recomputed_runs.filter(
                (run_end >= at(min_run_end_ms)) & (run_end < at(cutoff_ms))
            ),
            "released-runs",
        )

    def process_batch(batch: MicroBatch) -> None:
        file_tracker.note(batch.rows, batch.commit)
        state = batch.stored(open_runs)
        counts = batch.cache(compute_window_counts(batch.rows))
        old_runs = state.unionByName(recompute_evicted_runs(batch, state, counts))
        new_runs = materialize(
            runs.merge_runs(old_runs, counts, quiet_ms, threshold), "runs"
        )
        open_runs.write(
            new_runs.filter(run_end >= at(get_eviction_cutoff_ms(new_runs) or 0)),
            batch.commit,
        )
        table.replace(
            runs.get_run_alerts(old_runs), runs.get_run_alerts(new_runs), batch.commit
        )

    job.process(file_tracker.stream().select("ts", "line", "file"), process_batch)
    return table.read(spark)
