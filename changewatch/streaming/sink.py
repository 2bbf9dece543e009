"""Streaming sink jobs that deduplicate calls, render them and deliver them to log and wire targets."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changewatch.functions import parsing
from changewatch.functions.calls import rejection_reason
from changewatch.operators import encoding, framing
from changewatch.operators.skew import join_settings
from changewatch.sources.commits import AppendTable, TextLog
from changewatch.sources.folders import Folder
from changewatch.sources.inputs import SCHEMAS, read_table
from changewatch.sources.outputs import LIVE_LOGS, format_live_log, read_live_log
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.state import MicroBatch

logger = logging.getLogger(__name__)

_REJECTED_CALL_SCHEMA = f"{SCHEMAS['change_events']}, reason STRING"
_BANNER_BUCKETS = 1021


def read_deduplicated_changes(job: StreamJob) -> DataFrame:
    """Read ``change_events`` as a deduplicated stream. Spark's state store retains the IDs indefinitely."""
    return encoding.deduplicate_changes(job.stream("change_events"))


class MessageLog:
    """Logs each call in the feed once: to ``messages`` if it can be rendered, otherwise to ``rejected_calls``."""

    def __init__(self, job: StreamJob):
        self.messages = AppendTable(job.path("messages"), encoding.RENDERED_CALL_SCHEMA)
        self.rejected = AppendTable(job.path("rejected_calls"), _REJECTED_CALL_SCHEMA)
        self._job = job

    def on_batch(self, callback: Callable[[MicroBatch], None]) -> DataStreamWriter:
        """Return the query that logs each micro-batch's calls and then passes the batch to ``callback``."""

        def log_batch(batch: MicroBatch) -> None:
            self.rejected.append(encoding.rejected_calls(batch.rows), batch.commit)
            self.messages.append(encoding.render_calls(batch.rows), batch.commit)
            callback(batch)

        return self._job.to_batches(
            read_deduplicated_changes(self._job), log_batch, stateful=True
        )

    def sending_to(
        self, callback: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return the query that logs each micro-batch and passes its wire messages and commit number to ``callback``."""
        return self.on_batch(
            lambda batch: callback(
                encoding.to_wire_messages(batch.written(self.messages)), batch.commit
            )
        )


class FanOutWriter:
    """Copies an outbox table to multiple targets independently.

    Each target's last commit tracks its progress. A failing target is logged and skipped, and catches up
    on the next successful delivery.
    """

    def __init__(self, outbox: AppendTable, schema: str, paths: Mapping[str, str]):
        self._outbox = outbox
        self._targets = {
            name: AppendTable(path, schema) for name, path in paths.items()
        }

    def relay(self, job: StreamJob, outbox_writer: DataStreamWriter) -> DataFrame:
        """Deliver pending rows, run the query that fills the outbox, and return the contents of all targets."""
        self.deliver(job.spark)
        job.run(outbox_writer)
        dfs = (
            table.read(job.spark).select(F.lit(name).alias("target"), "*")
            for name, table in self._targets.items()
        )
        return reduce(DataFrame.union, dfs)

    def deliver(self, spark: SparkSession) -> None:
        next_outbox_commit = self._outbox.next_commit(spark)
        for name, target in self._targets.items():
            try:
                next_target_commit = target.next_commit(spark)
                if next_target_commit < next_outbox_commit:
                    target.append(
                        self._outbox.written_since(spark, next_target_commit),
                        next_outbox_commit - 1,
                    )
            except (PySparkException, Py4JJavaError, OSError):
                logger.exception(
                    "target %r at %s failed; its rows wait in %s",
                    name,
                    target.path,
                    self._outbox.path,
                )


def stream_change_sink(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log_target: str | None = None,
    wire_target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Render each call and deliver the same message to a log target and a wire target.

    The targets default to ``log`` and ``wire`` under ``target``. A failing target is logged, does not block
    the other and catches up later. Calls that cannot be rendered go to ``rejected_calls``.
    """
    job = StreamJob(spark, source, target, pace)
    log = MessageLog(job)
    paths = {
        "log": log_target or job.path("log"),
        "wire": wire_target or job.path("wire"),
    }
    fan_out = FanOutWriter(
        log.messages, "change_id BIGINT, conn_id BIGINT, msg STRING", paths
    )
    return fan_out.relay(job, log.on_batch(lambda batch: fan_out.deliver(batch.spark)))


def fanout_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    log_target: str | None = None,
    wire_target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Relay received lines to a log target and a wire target, with the guarantees of ``stream_change_sink``."""
    job = StreamJob(spark, source, target, pace)
    schema = "line_id BIGINT, line STRING"
    outbox = AppendTable(job.path("outbox"), schema)
    fan_out = FanOutWriter(
        outbox,
        schema,
        {"log": log_target or job.path("log"), "wire": wire_target or job.path("wire")},
    )

    def send_batch(batch: MicroBatch) -> None:
        outbox.append(batch.rows, batch.commit)
        fan_out.deliver(batch.spark)

    return fan_out.relay(job, job.to_batches(job.stream("feed_lines"), send_batch))


def stream_dedup_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate the change feed into the ``calls`` table, which holds each call exactly once."""
    job = StreamJob(spark, source, target, pace)
    calls = job.land(read_deduplicated_changes(job), "calls")
    cell_count = F.array_size("cells").alias("cell_count")
    return calls.select(
        "change_id", "conn_id", "call_no", "ts", "op", "row_key", cell_count
    )


def stream_sink_logs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream each connection's text log to ``live_logs``, starting with its banner, then read back the lines.

    The files are append-only. Each line holds one message fragment with its connection and position, so late calls are
    ordered correctly without rewriting files. ``replay_sink_logs`` accepts ``target`` or that folder as its source;
    ``replayed_cells`` is the number of cells it recovers from a line. Rejected calls go to ``rejected_calls``.
    """
    job = StreamJob(spark, source, target, pace)
    log = TextLog(job.path(LIVE_LOGS))
    rejected = AppendTable(job.path("rejected_calls"), _REJECTED_CALL_SCHEMA)

    def write_batch(batch: MicroBatch) -> None:
        calls = batch.rows.filter(F.col("change_id").isNotNull())
        new_conn_ids = batch.rows.filter(F.col("change_id").isNull()).select("conn_id")
        id_range = new_conn_ids.agg(F.min("conn_id"), F.max("conn_id")).first()
        connections = read_table(batch.spark, source, "sink_connections").filter(
            F.col("conn_id").between(*id_range)
        )
        gateways = read_table(batch.spark, source, "gateways")
        banners = encoding.build_banners(
            join_settings(
                new_conn_ids.join(connections, "conn_id"),
                gateways,
                ["gateway_id"],
                "inner",
            )
        )
        messages = (
            encoding.to_wire_messages(encoding.render_calls(calls))
            .drop("ts")
            .unionByName(banners)
        )
        log.append(format_live_log(framing.split_messages(messages)), batch.commit)
        rejected.append(encoding.rejected_calls(calls), batch.commit)

    changes = job.stream("change_events")
    # Deduplicate on a salted key first so that a hot connection's calls are not all shuffled to one task.
    salt = F.pmod("change_id", _BANNER_BUCKETS).alias("lane")
    salted_conn_ids = changes.filter(rejection_reason().isNull()).select(
        "conn_id", salt
    )
    new_connections = (
        salted_conn_ids.distinct().dropDuplicates(["conn_id"]).drop("lane")
    )
    Folder(spark, log.path).create()
    combined = encoding.deduplicate_changes(changes).unionByName(
        new_connections, allowMissingColumns=True
    )
    job.run(job.to_batches(combined, write_batch, stateful=True))

    update = parsing.extract_update(F.col("line"))
    cell_count = F.when(
        parsing.is_sound(update), F.size(parsing.split_cells(update))
    ).otherwise(0)
    lines = framing.join_pieces(read_live_log(spark, log.path))
    return lines.withColumn("replayed_cells", cell_count.cast("bigint"))
