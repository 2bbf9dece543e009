"""Streaming receiver jobs: reassemble lines from out-of-order messages, and archive lines.

The first query reduces each micro-batch to a few rows per connection and queues them. The second maintains
per-connection state in Spark's state store and emits line changes: ``(ts, line, weight)``, where a weight of -1
retracts the previous version of a line and 1 adds the current version.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changewatch.functions import wire
from changewatch.functions.ticks import utc_day, utc_hour
from changewatch.operators import framing
from changewatch.operators.skew import skew_join
from changewatch.sources.commits import BATCH, AppendTable, UpsertTable
from changewatch.sources.folders import materialize
from changewatch.sources.inputs import SCHEMAS, read_table
from changewatch.streaming.revisit import InputFileTracker, TimeRanges
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.state import MicroBatch, Record, fold_by_key

LineBatchHandler = Callable[[MicroBatch, DataFrame], None]

_FIRST_LINE_SCHEMA = "conn_id BIGINT, ts TIMESTAMP, line STRING, terminated BOOLEAN"
# A segment summarizes one connection's messages in one micro-batch. ``break_seq`` identifies its last message with a
# line break, and ``tail_ts`` is the earliest timestamp from that message onward.
_SEGMENT_SCHEMA = (
    "conn_id BIGINT, first_seq BIGINT, last_seq BIGINT, break_seq BIGINT, "
    "first_ts TIMESTAMP, tail_ts TIMESTAMP, last_ts TIMESTAMP"
)
_REREAD_SCHEMA = "conn_id BIGINT, start_seq BIGINT, first_batch BIGINT, last_batch BIGINT, from_ts TIMESTAMP, to_ts TIMESTAMP"
_STRETCHES_HELD = 64


class FirstLineFramer:
    """Maintains the ``lines`` table, which holds the first line of each connection.

    The state stores the messages that make up that line, so a late message can still be inserted in sequence. State
    buckets are sized for the connections in the input table ``table_name``.
    """

    def __init__(self, job: StreamJob, table_name: str = "wire_messages"):
        self.lines = UpsertTable(
            job.path("lines"), _FIRST_LINE_SCHEMA, ["ts", "conn_id"]
        )
        self._job, self._table = job, table_name
        self._parts = AppendTable(
            job.path("queues/line_parts"), SCHEMAS["wire_messages"]
        )

    def add(self, messages_df: DataFrame, commit_id: int) -> None:
        """Queue the messages that may belong to a connection's first line."""
        self._parts.append(framing.get_first_line_messages(messages_df), commit_id)

    def on_change(self, on_batch: LineBatchHandler | None = None) -> DataStreamWriter:
        """Return the query that upserts into ``lines`` and passes each batch's line changes to ``on_batch``."""

        def upsert_batch(batch: MicroBatch) -> None:
            self.lines.upsert(
                batch.rows.filter(~F.col("is_overwritten")),
                batch.commit,
                delete_where=F.col("weight") < 0,
            )
            if on_batch:
                on_batch(batch, batch.rows.select("ts", "line", "weight"))

        schema = f"{_FIRST_LINE_SCHEMA}, weight INT, is_overwritten BOOLEAN"
        num_buckets = _get_state_bucket_count(self._job, "first_lines", self._table)
        changes_df = fold_by_key(
            self._parts.stream(self._job.spark),
            ["conn_id"],
            _update_first_line,
            schema,
            num_buckets,
        )
        return self._job.to_batches(
            changes_df, upsert_batch, "first_lines", stateful=True
        )


def _get_state_bucket_count(job: StreamJob, name: str, table_name: str) -> int:
    return job.shared_entries(
        name, lambda: read_table(job.spark, job.source, table_name).select("conn_id")
    )


def _update_first_line(
    held: list[Record], arrived: list[Record]
) -> tuple[list[Record], list[Record]]:
    messages = []
    for _, message in sorted(
        {message["seq"]: message for message in arrived + held}.items()
    ):
        messages.append(message)
        if message["msg"].endswith(("\r", "\n")):
            break
    if messages == held:
        return held, []
    changes = [_assemble_line(messages) | {"weight": 1, "is_overwritten": False}]
    if held:
        previous_line = _assemble_line(held)
        changes.append(
            previous_line
            | {"weight": -1, "is_overwritten": previous_line["ts"] == changes[0]["ts"]}
        )
    return messages, changes


def _assemble_line(messages: list[Record]) -> Record:
    text = "".join(message["msg"] for message in messages)
    line = text.rstrip("\r\n")
    return {
        "conn_id": messages[0]["conn_id"],
        "ts": max(message["ts"] for message in messages),
        "line": line,
        "terminated": line != text,
    }


class AllLinesFramer:
    """Frames every line of each connection in ``wire_messages`` and emits line changes.

    A message can complete a partial line or, if it arrives late, modify an earlier one. The state tracks the sequence
    numbers and timestamps of a connection's recent line breaks. Messages are reread from the input and reframed only
    from the last tracked break before the new messages, which usually covers just the partial line.
    """

    def __init__(self, job: StreamJob):
        self._job = job
        self._input = InputFileTracker(job, "wire_messages")
        self._stretches = AppendTable(job.path("queues/stretches"), _SEGMENT_SCHEMA)

    def on_change(self, on_batch: LineBatchHandler) -> list[DataStreamWriter]:
        """Return the two queries that consume the input and pass each batch's line changes to ``on_batch``."""
        num_buckets = _get_state_bucket_count(self._job, "line_breaks", "wire_messages")
        reread_ranges_df = fold_by_key(
            self._stretches.stream(self._job.spark),
            ["conn_id"],
            _plan_reread,
            _REREAD_SCHEMA,
            num_buckets,
        )
        return [
            self._job.to_batches(self._input.stream(), self._note_stretches),
            self._job.to_batches(
                reread_ranges_df,
                lambda batch: on_batch(batch, self._reframe(batch)),
                "line_breaks",
                stateful=True,
            ),
        ]

    def _note_stretches(self, batch: MicroBatch) -> None:
        seq, ts = F.col("seq"), F.col("ts")
        messages_df = batch.cache(
            batch.rows.withColumn("has_break", wire.has_line_break(F.col("msg"))).drop(
                "msg"
            )
        )
        self._input.note(messages_df, batch.commit)
        last_breaks_df = (
            messages_df.filter("has_break")
            .groupBy("conn_id")
            .agg(F.max(seq).alias("break_seq"))
        )
        segment_groups = skew_join(
            messages_df.drop("file"), last_breaks_df, ["conn_id"]
        ).groupBy("conn_id", "break_seq")
        agg_exprs = {
            "first_seq": F.min(seq),
            "last_seq": F.max(seq),
            "first_ts": F.min(ts),
            "tail_ts": F.min(F.when(seq >= F.col("break_seq"), ts)),
            "last_ts": F.max(ts),
        }
        self._stretches.append(
            segment_groups.agg(*(expr.alias(name) for name, expr in agg_exprs.items())),
            batch.commit,
        )

    def _reframe(self, batch: MicroBatch) -> DataFrame:
        candidates_df = self._input.noted(batch.spark).filter(
            TimeRanges.covering(batch.rows, "from_ts", "to_ts").hold("ts")
        )
        bounds_df = batch.rows.drop("from_ts", "to_ts").distinct()
        is_affected = (F.col("seq") >= F.col("start_seq")) & (
            F.col(BATCH) <= F.col("last_batch")
        )
        affected_df = skew_join(candidates_df, bounds_df, ["conn_id"], "inner").filter(
            is_affected
        )
        is_old = (F.col(BATCH) < F.col("first_batch")).alias("is_old")
        messages_df = materialize(
            affected_df.select("conn_id", "seq", "ts", "msg", is_old),
            "reframed-messages",
        )

        def to_line_changes(df: DataFrame, weight: int) -> DataFrame:
            return framing.frame_lines(df.drop("is_old")).select(
                "ts", "line", F.lit(weight).alias("weight")
            )

        return to_line_changes(messages_df, 1).union(
            to_line_changes(messages_df.filter("is_old"), -1)
        )


def _plan_reread(
    held: list[Record], arrived: list[Record]
) -> tuple[list[Record], list[Record]]:
    """Return the segments to keep in state and the time range to reread for each segment that needs reframing."""
    first_new_seq = min(segment["first_seq"] for segment in arrived)
    break_seqs = [
        segment["break_seq"] for segment in held if segment["break_seq"] is not None
    ]
    segments = held + sorted(arrived, key=lambda segment: segment[BATCH])
    start_seq = max(
        (seq for seq in break_seqs if seq < first_new_seq),
        default=min(segment["first_seq"] for segment in segments),
    )
    bounds = {
        "start_seq": start_seq,
        "first_batch": segments[len(held)][BATCH],
        "last_batch": segments[-1][BATCH],
    }

    def get_reread_range(segment: Record) -> Record:
        needs_only_tail = (
            segment["break_seq"] is not None and segment["break_seq"] <= start_seq
        )
        from_ts = segment["tail_ts" if needs_only_tail else "first_ts"]
        return bounds | {
            "conn_id": segment["conn_id"],
            "from_ts": from_ts,
            "to_ts": segment["last_ts"],
        }

    return _merge_oldest_segments(segments), [
        get_reread_range(segment)
        for segment in segments
        if segment["last_seq"] >= start_seq
    ]


def _merge_oldest_segments(segments: list[Record]) -> list[Record]:
    """Bound a connection's state size. A message preceding all retained line breaks forces a full reframe."""
    if len(segments) <= _STRETCHES_HELD:
        return segments
    oldest = segments[: -_STRETCHES_HELD + 1]
    recent = segments[-_STRETCHES_HELD + 1 :]
    agg_funcs = {"first_seq": min, "last_seq": max, "first_ts": min, "last_ts": max}
    merged = {
        name: agg_func(segment[name] for segment in oldest)
        for name, agg_func in agg_funcs.items()
    }
    return [oldest[0] | merged | {"break_seq": None}, *recent]


def stream_receive_first_line(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Run the receiver, maintaining the first line of each connection in the ``lines`` table."""
    job = StreamJob(spark, source, target, pace)
    framer = FirstLineFramer(job)
    ingest_writer = job.to_batches(
        job.stream("wire_messages"), lambda batch: framer.add(batch.rows, batch.commit)
    )
    job.run_chain(ingest_writer, framer.on_change())
    return framer.lines.read(spark)


def stream_archive_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Write the raw line stream to ``archive``, partitioned by UTC day and hour, for later reprocessing."""
    job = StreamJob(spark, source, target, pace)
    partition_cols = {
        "arrival_day": utc_day(F.col("ts")),
        "arrival_hour": utc_hour(F.col("ts")),
    }
    return job.land(
        job.stream("feed_lines").withColumns(partition_cols),
        "archive",
        partition_by=list(partition_cols),
    )
