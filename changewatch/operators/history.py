"""Reconstruct each column's version history from the feed, with the same semantics as ``replica``.

Instead of replaying the feed row by row, every event is labelled with the next delete that covers its
column. Events with the same label have no delete between them, and among those the current version is a
running maximum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls
from changewatch.functions.calls import COLUMN_KEY
from changewatch.operators import replica
from changewatch.operators.ordered import (
    OrderedScan,
    running_max,
    apply_ordered_by_key,
    least,
)

_CELL_LIFETIME_KEYS = ["family", "qualifier", "erased_at"]


def cell_history(changes: DataFrame) -> DataFrame:
    """Return each version that became current, with the change IDs that bound its validity interval."""
    events = replica.feed_events(changes)
    return apply_ordered_by_key(
        events,
        ["row_key"],
        "change_id",
        _compute_version_intervals,
        replica.get_event_keys(changes),
    )


def _compute_version_intervals(events: DataFrame, scan: OrderedScan) -> DataFrame:
    writes = _with_next_delete(events, scan)
    writes = scan.running(
        writes,
        {"held": running_max(replica.version_sort_key(), _CELL_LIFETIME_KEYS)},
        exclusive=True,
    )
    prior_version = F.col("held")
    ts_ms = F.col("ts_ms")
    is_overwrite = (ts_ms == prior_version["ts_ms"]) & (
        F.col("value") != prior_version["value"]
    )
    new_versions = writes.filter(
        prior_version.isNull() | (ts_ms > prior_version["ts_ms"]) | is_overwrite
    )

    next_version_start = {"replaced_at": least("change_id", _CELL_LIFETIME_KEYS)}
    return scan.running(
        new_versions, next_version_start, exclusive=True, backwards=True
    ).select(
        *COLUMN_KEY,
        F.col("change_id").alias("from_change_id"),
        "value",
        "ts_ms",
        F.coalesce("replaced_at", "erased_at").alias("to_change_id"),
        F.when(F.col("replaced_at").isNotNull(), calls.UPDATE)
        .otherwise(F.col("erased_by"))
        .alias("ended_by"),
    )


def evaluate_compares(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Check the cells of each compare call against the table state at that point in the feed."""
    is_compare = calls.op_in(calls.COMPARE)
    # Each cell of a compare call is evaluated separately, so compare events keep their cell_no.
    feed_events = replica.feed_events(
        changes, ["cell_no"], [calls.UPDATE, calls.COMPARE]
    )
    feed_events = feed_events.withColumn(
        "cell_no", F.when(is_compare, F.col("cell_no"))
    )
    export_cells = replica.to_replica_cells(export)
    events = feed_events.unionByName(
        replica.to_write_events(export_cells), allowMissingColumns=True
    )
    matches = apply_ordered_by_key(
        events,
        ["row_key"],
        "change_id",
        _find_matching_cells,
        replica.get_event_keys(changes, export_cells),
    )

    checked_count = F.array_size(F.filter("cells", calls.is_complete)).cast("bigint")
    return (
        changes.filter(is_compare)
        .select("change_id", "row_key", checked_count.alias("checked"))
        .distinct()
        .join(
            matches.groupBy("change_id").agg(F.count("*").alias("matching")),
            "change_id",
            "left",
        )
        .fillna(0, ["checked", "matching"])
        .withColumn("in_sync", F.col("checked") == F.col("matching"))
    )


def _find_matching_cells(events: DataFrame, scan: OrderedScan) -> DataFrame:
    """Return the ``change_id`` of each compared cell that matches its column's current version."""
    current_version = running_max(
        F.when(replica.is_write(), replica.version_sort_key()), _CELL_LIFETIME_KEYS
    )
    with_current_version = scan.running(
        _with_next_delete(events, scan), {"held": current_version}
    )
    is_match = (F.col("held.ts_ms") == F.col("ts_ms")) & (
        F.col("held.value") == F.col("value")
    )
    return with_current_version.filter(calls.op_in(calls.COMPARE) & is_match).select(
        "change_id"
    )


def _with_next_delete(events: DataFrame, scan: OrderedScan) -> DataFrame:
    """Deduplicate events, add ``erased_at`` and ``erased_by`` from the next covering delete, and drop the deletes."""
    next_deletes = {
        op: least(
            F.when(calls.op_in(op), F.col("change_id")),
            within=calls.FIELDS_BY_OP[op][1:],
        )
        for op in calls.DELETE_OPS
    }
    events = scan.running(
        replica.deduplicate_per_change(events), next_deletes, backwards=True
    )
    delete_change_id = F.least(*calls.DELETE_OPS)
    delete_op = F.coalesce(
        *(F.when(F.col(op) == delete_change_id, op) for op in calls.DELETE_OPS)
    )
    labelled_events = events.withColumns(
        {"erased_at": delete_change_id, "erased_by": delete_op}
    )
    return labelled_events.filter(~calls.op_in(*calls.DELETE_OPS)).drop(
        *calls.DELETE_OPS
    )


def find_stale_writes(changes: DataFrame) -> DataFrame:
    """Return the writes that are no newer than the highest version previously written to the same column."""
    updates = changes.filter(replica.is_write())
    writes = replica.feed_events(updates, ["cell_no"]).drop("op")
    return apply_ordered_by_key(
        writes,
        COLUMN_KEY,
        "change_id",
        _filter_stale_writes,
        replica.get_event_keys(updates),
    )


def _filter_stale_writes(writes: DataFrame, scan: OrderedScan) -> DataFrame:
    with_prior_version = scan.running(
        writes.distinct(),
        {"rival": running_max(replica.version_sort_key())},
        exclusive=True,
    )
    prior_version = F.col("rival")
    kind = (
        F.when(F.col("ts_ms") < prior_version["ts_ms"], "stale")
        .when(F.col("value") == prior_version["value"], "replay")
        .otherwise("conflict")
    )
    return with_prior_version.filter(F.col("ts_ms") <= prior_version["ts_ms"]).select(
        "change_id",
        "cell_no",
        *COLUMN_KEY,
        prior_version["change_id"].alias("rival_change_id"),
        prior_version["ts_ms"].alias("rival_ts_ms"),
        kind.alias("kind"),
    )
