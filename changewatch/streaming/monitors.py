"""Streaming health monitors for the feed: hot rows and inactive gateways."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.ticks import WATCH_WINDOW, SlidingWindow, add_millis
from changewatch.operators import load, runs
from changewatch.operators.alerts import THRESHOLD
from changewatch.operators.skew import skew_join
from changewatch.sources.commits import SnapshotTable, UpsertTable
from changewatch.sources.inputs import read_table
from changewatch.streaming.revisit import TimeRanges
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.state import MicroBatch


def stream_hot_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``hot_rows``: the row keys with more than ``threshold`` mutations in a window.

    The job is stateless. Each batch recomputes only the affected windows of its row keys from the input. A duplicate
    falls into the same windows as the original, so it is deduplicated however late it arrives.
    """
    job = StreamJob(spark, source, target, pace, window=window, threshold=threshold)
    key_cols = ["tick", "row_key"]
    hot_rows_table = UpsertTable(
        job.path("hot_rows"),
        "row_key STRING, tick TIMESTAMP, mutations BIGINT, deletes BIGINT, conn_count BIGINT",
        key_cols,
    )

    def process_batch(batch: MicroBatch) -> None:
        affected_keys_df = batch.cache(
            load.explode_by_tick(batch.rows, window).select(key_cols).distinct()
        )
        time_ranges = TimeRanges.covering(
            affected_keys_df, add_millis(F.col("tick"), -window.window_ms), "tick"
        )
        candidates_df = load.mutations(
            read_table(batch.spark, source, "change_events").filter(
                time_ranges.hold("ts")
            )
        )
        mutations_df = skew_join(
            load.explode_by_tick(candidates_df, window),
            affected_keys_df,
            key_cols,
            "left_semi",
        )
        hot_rows_table.upsert(
            load.hot_rows(mutations_df.distinct(), threshold), batch.commit
        )

    job.process(
        load.mutations(job.stream("change_events")).select("row_key", "ts"),
        process_batch,
    )
    return hot_rows_table.read(spark)


def stream_gateway_silences(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    silence_ms: int = 30_000,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``silences``: the periods in which a gateway sent nothing for longer than ``silence_ms``.

    The sink suppresses its own errors, so inactivity is the only sign of failure. Lines from other gateways advance
    the clock: an ongoing gap is reported, with a null ``resumed_at``, as soon as it exceeds the threshold. The state
    is one row per continuous span of gateway activity.
    """
    job = StreamJob(spark, source, target, pace, silence_ms=silence_ms)
    schema = "gateway_id BIGINT, last_seen TIMESTAMP, resumed_at TIMESTAMP, site STRING"
    silence_table = SnapshotTable(job.path("silences"), schema)
    activity_table = SnapshotTable(
        job.path("state/activity"),
        "gateway_id BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP",
    )

    def process_batch(batch: MicroBatch) -> None:
        activity_table.write(
            runs.merge_activity_spans(
                batch.stored(activity_table), batch.rows, silence_ms
            ),
            batch.commit,
        )
        gateways_df = read_table(batch.spark, source, "gateways")
        silence_table.write(
            runs.silences(batch.updated(activity_table), gateways_df, silence_ms),
            batch.commit,
        )

    job.process(job.stream("feed_lines").select("gateway_id", "ts"), process_batch)
    return silence_table.read(spark)
