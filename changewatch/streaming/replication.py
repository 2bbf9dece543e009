"""Streaming jobs that maintain a table replica and its summaries from change events or raw text lines."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changewatch.functions.calls import COLUMN_KEY, UPDATE
from changewatch.operators import decoding, replica, summaries
from changewatch.sources.commits import AppendTable, UpsertTable, read_output
from changewatch.sources.inputs import STORED_CELL_SCHEMA, read_table
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.state import INITIAL_COMMIT, MicroBatch, Record, fold_by_key

# A column's current cell and its previous value. ``ts_ms`` is null if the cell was deleted.
_CELL_CHANGE_SCHEMA = f"{replica.REPLICA_CELL_SCHEMA}, old_value STRING"


def _build_cell_change_queries(
    job: StreamJob,
    on_changes: Callable[[MicroBatch], None],
    lanes_per_row: int = 1,
    only: Sequence[tuple[str, str]] = (),
) -> list[DataStreamWriter]:
    """Build two queries that pass ``_CELL_CHANGE_SCHEMA`` rows from the source snapshot and feed to ``on_changes``.

    The first drops superseded events from each micro-batch, splitting hot rows, and appends the rest to a queue. The
    second keeps per-row state in Spark's state store: the current cells, the latest tombstone for each target (so a
    late write cannot undo a delete), and the stale writes that a late delete would make current. A row's columns are
    hashed across ``lanes_per_row`` state entries, each of which must fit in a task. Narrow rows share entries.

    If ``only`` is set, just those (family, qualifier) pairs are tracked, and an affected row emits all of them.
    """
    queue = AppendTable(job.path("queues/events"), replica.EVENT_SCHEMA)

    def filter_tracked_columns(events: DataFrame) -> DataFrame:
        # A null family or qualifier on a delete acts as a wildcard.
        conditions = [
            F.coalesce(
                (F.col("family") == family) & (F.col("qualifier") == name), F.lit(True)
            )
            for family, name in only
        ]
        return events.filter(reduce(or_, conditions)) if only else events

    def enqueue_events(batch: MicroBatch) -> None:
        events = batch.cache(filter_tracked_columns(replica.feed_events(batch.rows)))
        queue.append(replica.drop_superseded_events(events, events), batch.commit)

    def get_column_keys() -> DataFrame:
        event_keys = replica.get_event_keys(
            read_table(job.spark, job.source, "change_events"), snapshot
        )
        return filter_tracked_columns(event_keys).select(*COLUMN_KEY)

    snapshot = replica.to_replica_cells(
        read_table(job.spark, job.source, "source_cells")
    )
    queue.append(
        filter_tracked_columns(
            replica.to_write_events(replica.get_current_cells(snapshot))
        ),
        INITIAL_COMMIT,
    )

    column_lane = F.array(F.pmod(F.hash("family", "qualifier"), lanes_per_row))
    lanes = F.when(
        F.col("qualifier").isNull(), F.lit(list(range(lanes_per_row)))
    ).otherwise(column_lane)
    salted_events = queue.stream(job.spark).select(
        *queue.columns, F.explode(lanes).alias("lane")
    )
    update_fn = partial(_apply_events, with_unchanged=bool(only))
    changes = fold_by_key(
        salted_events,
        ["row_key", "lane"],
        update_fn,
        _CELL_CHANGE_SCHEMA,
        job.shared_entries("cells", get_column_keys),
    )
    return [
        job.to_batches(job.stream("change_events"), enqueue_events),
        job.to_batches(changes, on_changes, "cells", stateful=True),
    ]


def _apply_events(
    held: list[Record], arrived: list[Record], with_unchanged: bool
) -> tuple[list[Record], list[Record]]:
    (_, before), (retained, after) = _resolve_row(held), _resolve_row(held + arrived)
    tombstone = {"value": None, "ts_ms": None, "change_id": None}
    return retained, [
        (after.get(column) or before[column] | tombstone)
        | {"old_value": before.get(column, tombstone)["value"]}
        for column in before | after
        if with_unchanged or before.get(column) != after.get(column)
    ]


def _resolve_row(events: list[Record]) -> tuple[list[Record], dict[tuple, Record]]:
    """Return one row's retained events and current cell per column, mirroring ``replica.drop_superseded_events``."""

    def sort_key(event: Record) -> tuple:
        change_id = event["change_id"]
        ts_ms = event["ts_ms"]
        value = event["value"]
        return (
            change_id is not None,
            change_id,
            ts_ms is not None,
            ts_ms,
            value is not None,
            value,
        )

    retained, deleted, current = [], set(), {}
    for event in sorted(events, key=sort_key, reverse=True):
        column = (event["family"], event["qualifier"])
        if not deleted.isdisjoint([(None, None), (event["family"], None), column]):
            continue
        if event["op"] != UPDATE:
            deleted.add(column)
        elif column not in current or event["ts_ms"] > current[column]["ts_ms"]:
            current[column] = event
        else:
            continue
        retained.append(event)
    return retained, current


def stream_apply_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    lanes_per_row: int = 1,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Load the source snapshot once, then keep ``replica`` up to date, handling duplicate and late events.

    A batch touches only the state entries of the rows it affects. Increase ``lanes_per_row`` if a single row can have
    more columns than fit in a task.
    """
    job = StreamJob(spark, source, target, pace, lanes_per_row=lanes_per_row)
    table = UpsertTable(job.path("replica"), replica.REPLICA_CELL_SCHEMA, COLUMN_KEY)

    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, batch.commit, delete_where=F.col("ts_ms").isNull())

    job.run_chain(*_build_cell_change_queries(job, upsert_batch, lanes_per_row))
    return table.read(spark)


def stream_table_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    family: str = "trade",
    group_qualifier: str = "stage",
    amount_qualifier: str = "total",
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``totals``, the row count and amount sum for each current value of a grouping column.

    A row is counted if it has a current cell in either column; rows without a grouping value fall in the null group.
    Updates and deletes retract the previous values, and empty groups are removed. Amounts that are not numbers with at
    most two decimal places are counted as ``bad_amounts``.
    """
    job = StreamJob(
        spark,
        source,
        target,
        pace,
        family=family,
        group=group_qualifier,
        amount=amount_qualifier,
    )
    table = UpsertTable(
        job.path("totals"), summaries.GROUP_TOTAL_SCHEMA, ["group_value"]
    )
    deltas = AppendTable(job.path("queues/differences"), summaries.GROUP_TOTAL_SCHEMA)

    def append_deltas(batch: MicroBatch) -> None:
        deltas.append(
            summaries.compute_total_deltas(
                batch.rows, group_qualifier, amount_qualifier
            ),
            batch.commit,
        )

    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, batch.commit, delete_where=F.col("row_count") == 0)

    job.run_chain(
        *_build_cell_change_queries(
            job,
            append_deltas,
            only=[(family, group_qualifier), (family, amount_qualifier)],
        ),
        job.to_batches(
            summaries.sum_group_totals(deltas.stream(spark)),
            upsert_batch,
            "totals",
            stateful=True,
        ),
    )
    return table.read(spark)


def stream_value_index(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    lanes_per_row: int = 1,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``value_index``, an inverted index from each token to the columns whose current value contains it.

    Overwritten, stale and deleted values leave no entries. Use ``search_value_index`` to look up a token.
    """
    job = StreamJob(spark, source, target, pace, lanes_per_row=lanes_per_row)
    table = UpsertTable(
        job.path("value_index"), summaries.INDEX_ENTRY_SCHEMA, ["token", *COLUMN_KEY]
    )

    def upsert_batch(batch: MicroBatch) -> None:
        # Files cover key ranges, so a lookup skips nearly all of them and a frequent token spans many files.
        entries = summaries.compute_index_changes(batch.rows).sortWithinPartitions(
            *table.key
        )
        table.upsert(entries, batch.commit, delete_where=F.col("occurrences") == 0)

    job.run_chain(*_build_cell_change_queries(job, upsert_batch, lanes_per_row))
    return table.read(spark)


def search_value_index(spark: SparkSession, source: str, *, token: str) -> DataFrame:
    """Return the columns whose current value contains ``token``. ``source`` is the target of ``stream_value_index``."""
    return read_output(spark, f"{source}/value_index").filter(F.col("token") == token)


def stream_lines_to_cells(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the latest value of each column in ``cells``, using only the text lines.

    Markers, including deletes, are ignored. Spark's state store holds one version per column, and only the
    columns that a batch writes are upserted. Lines with a malformed update go to ``unsound_lines``.
    """
    job = StreamJob(spark, source, target, pace)
    table = UpsertTable(
        job.path("cells"),
        f"{STORED_CELL_SCHEMA}, line_id BIGINT, writes BIGINT",
        COLUMN_KEY,
    )
    lines = job.stream("feed_lines")
    latest_cells = (
        decoding.explode_cells(lines)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max(F.struct("ts_ms", "line_id", "cell_no", "value")).alias("newest"),
            F.count("*").alias("writes"),
        )
        .select(*COLUMN_KEY, "newest.*", "writes")
    )
    job.run(
        job.to_batches(
            latest_cells,
            lambda batch: table.upsert(batch.rows, batch.commit),
            stateful=True,
        ),
        job.to_files(decoding.unsound_lines(lines), "unsound_lines"),
    )
    return table.read(spark)
