"""Jobs that apply the change feed to a table or use it to query the table's history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changewatch.functions.calls import COLUMN_KEY
from changewatch.functions.ticks import epoch_ms
from changewatch.operators import encoding, history, replica
from changewatch.sources.commits import UpsertTable
from changewatch.sources.folders import materialize, resolve_target_folder
from changewatch.sources.inputs import read_table
from changewatch.sources.outputs import overwrite_table, quarantine_rows


def apply_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored ``replica`` table and return its current cells.

    The first run bootstraps from the replica's export. Later runs process only the row keys present in their feed
    and write only the differences. Alongside the current cells, the table retains hidden rows: the latest tombstone
    for each delete target, and stale writes that a late-arriving delete would make current. This makes merges
    idempotent and independent of batch order. Calls that are fully or partly ignored go to ``ignored_changes``.
    """
    target = resolve_target_folder(spark, target)
    changes = read_table(spark, source, "change_events")
    ignored = encoding.deduplicate_changes(replica.ignored_changes(changes))
    quarantine_rows(
        ignored, target, "ignored_changes", "call(s) cannot be applied in full"
    )

    schema = f"{replica.EVENT_SCHEMA}, is_current BOOLEAN"
    hidden = ["op", "is_current"]
    table = UpsertTable(
        f"{target}/replica",
        schema,
        [*COLUMN_KEY, "change_id"],
        shown_if="is_current",
        hidden=hidden,
    )
    if commit := table.next_commit(spark):
        incoming_events = materialize(replica.feed_events(changes), "feed-events")
        affected_keys = materialize(
            incoming_events.select("row_key").distinct(), "named-rows"
        )
        existing_events = materialize(
            table.read(spark).join(affected_keys, "row_key", "left_semi"),
            "named-events",
        )
        events = incoming_events.unionByName(existing_events.drop("is_current"))
        table.replace(existing_events, replica.merge_events(events, events), commit)
    else:
        export = replica.to_replica_cells(read_table(spark, source, "replica_cells"))
        events = replica.to_write_events(export).unionByName(
            replica.feed_events(changes)
        )
        table.upsert(
            replica.merge_events(events, replica.get_event_keys(changes, export)),
            commit,
        )
    return table.read(spark).filter("is_current").drop(*hidden)


def compact_change_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact the feed by dropping superseded writes and deletes, so a lagging replica catches up quickly.

    Writes ``compacted_feed``.
    """
    compacted = replica.compact_feed(read_table(spark, source, "change_events"))
    return overwrite_table(
        compacted, resolve_target_folder(spark, target), "compacted_feed"
    )


def cells_changed_between(
    spark: SparkSession,
    source: str,
    *,
    old: datetime = datetime(2025, 2, 3, 23, 55, tzinfo=UTC),
    new: datetime = datetime(2025, 2, 4, 0, 5, tzinfo=UTC),
) -> DataFrame:
    """Diff two point-in-time snapshots of the source table, returning changed cells with their old and new values."""
    export = read_table(spark, source, "source_cells")
    changes = read_table(spark, source, "change_events")
    return replica.diff_snapshots(export, changes, epoch_ms(old), epoch_ms(new))


def cell_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build an audit history of column versions, each with the range of change IDs over which it was current.

    Writes ``cell_history``.
    """
    versions = history.cell_history(read_table(spark, source, "change_events"))
    return overwrite_table(
        versions, resolve_target_folder(spark, target), "cell_history"
    )


def answer_compares(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each compare call against the replica's state as of that call's position in the feed."""
    export = read_table(spark, source, "replica_cells")
    changes = read_table(spark, source, "change_events")
    return history.evaluate_compares(export, changes)


def stale_writes(spark: SparkSession, source: str) -> DataFrame:
    """Find writes that arrive out of version order, are replayed, or conflict with a write of the same version."""
    return history.find_stale_writes(read_table(spark, source, "change_events"))
