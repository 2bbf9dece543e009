"""Apply the change feed to a table.

Changes are applied in ``change_id`` order. A delete removes all earlier writes to its row, family or column,
regardless of version. The current version is the remaining one with the greatest ``ts_ms``, with ties broken
by latest change, then greatest value. Stored cells without a ``change_id`` precede every change.

These rules are all max aggregations, so out-of-order and duplicate deliveries do not affect the result. The operators
work on events: one row per written cell, with op ``update``, and one per delete, with unused key fields set to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import calls
from changewatch.functions.calls import CELL_FIELDS, COLUMN_KEY
from changewatch.functions.ticks import at
from changewatch.operators.skew import HotKeys, kept_sample
from changewatch.sources.inputs import STORED_CELL_SCHEMA

REPLICA_CELL_SCHEMA = f"{STORED_CELL_SCHEMA}, change_id BIGINT"
EVENT_SCHEMA = f"op STRING, {REPLICA_CELL_SCHEMA}"


def version_sort_key() -> Column:
    """Return a struct sort key whose maximum identifies a column's current version."""
    return F.struct("ts_ms", "change_id", "value")


def is_write() -> Column:
    return calls.op_in(calls.UPDATE)


def feed_events(
    changes: DataFrame,
    extra_cols: Sequence[str] = (),
    cell_ops: Sequence[str] = (calls.UPDATE,),
) -> DataFrame:
    """Return one event per delete with all required key fields and one per complete cell of the ops in ``cell_ops``.

    ``extra_cols`` can include other columns of the call and ``cell_no``, the cell's index in ``cells``.
    """
    is_delete = calls.op_in(*calls.DELETE_OPS)
    is_cell_op = calls.op_in(*cell_ops)
    cell = F.col("cell")
    key_cols = [
        F.coalesce(cell[name], calls.op_field(name)).alias(name) for name in COLUMN_KEY
    ]
    return (
        changes.filter(is_cell_op | (is_delete & calls.has_required_fields()))
        .select(
            "*",
            F.posexplode_outer(F.when(is_cell_op, F.col("cells"))).alias(
                "cell_no", "cell"
            ),
        )
        .filter(is_delete | calls.is_complete(cell))
        .select("op", *key_cols, "cell.value", "cell.ts_ms", "change_id", *extra_cols)
    )


def get_event_keys(
    changes: DataFrame, stored_cells: DataFrame | None = None
) -> DataFrame:
    """Approximate the key columns and ``change_id`` of ``feed_events`` and of any ``stored_cells``.

    This is enough for hot key detection and avoids reading the values, which account for most of the bytes.
    """
    cell_keys = F.arrays_zip(*(F.col("cells")[name].alias(name) for name in COLUMN_KEY))
    exploded = changes.select(
        "change_id", *COLUMN_KEY, F.explode_outer(cell_keys).alias("cell")
    )
    event_keys = exploded.select(
        *(F.coalesce(F.col("cell")[name], name).alias(name) for name in COLUMN_KEY),
        "change_id",
    )
    event_keys = event_keys.filter(F.col("row_key").isNotNull())
    return (
        event_keys
        if stored_cells is None
        else event_keys.union(stored_cells.select(event_keys.columns))
    )


def to_replica_cells(export: DataFrame) -> DataFrame:
    """Convert a table export to ``REPLICA_CELL_SCHEMA`` rows that precede every change."""
    return export.select(*CELL_FIELDS, F.lit(None).cast("bigint").alias("change_id"))


def to_write_events(cells: DataFrame) -> DataFrame:
    """Convert ``REPLICA_CELL_SCHEMA`` rows to write events."""
    return cells.select(F.lit(calls.UPDATE).alias("op"), "*")


def ignored_changes(changes: DataFrame) -> DataFrame:
    """Return the calls that are fully or partially ignored. Updates include only their skipped cells."""
    reason = F.coalesce(
        calls.rejection_reason(),
        F.when(
            calls.op_in(*calls.DELETE_OPS) & ~calls.has_required_fields(),
            "incomplete_delete",
        ),
    )
    skipped_cells = F.filter("cells", lambda cell: ~calls.is_complete(cell))
    return (
        changes.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .withColumn(
            "cells", F.when(is_write(), skipped_cells).otherwise(F.col("cells"))
        )
    )


def deduplicate_per_change(events: DataFrame) -> DataFrame:
    """Keep the latest version per change and column, which also drops duplicate deliveries."""
    group_cols = [name for name in events.columns if name not in ("value", "ts_ms")]
    latest = events.groupBy(*group_cols).agg(
        F.max(F.struct("ts_ms", "value")).alias("best")
    )
    return latest.select(*group_cols, "best.*").select(events.columns)


def _deduplicate_keep_latest(events: DataFrame) -> DataFrame:
    """Deduplicate events that differ only in ``change_id``, keeping the latest, which supersedes the rest."""
    return events.groupBy(events.drop("change_id").columns).agg(
        F.max("change_id").alias("change_id")
    )


def get_current_cells(versions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the current version of each column."""
    current = versions.groupBy(*COLUMN_KEY, *group_cols).agg(
        F.max(version_sort_key()).alias("current")
    )
    return current.select(
        *group_cols, *COLUMN_KEY, "current.value", "current.ts_ms", "current.change_id"
    )


def drop_superseded_events(
    events: DataFrame, sample_source: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop events that can no longer affect the result, regardless of which calls arrive later.

    An event is superseded by a later delete that covers it. A write is also superseded by a later write with an
    equal or greater ``ts_ms``, since deleting the later one deletes both. Each column retains its current version
    and any subsequent stale writes, usually none. Hot rows are pruned per salt bucket (``lane``), so they can retain
    a few extra events and duplicates. ``sample_source`` is sampled to detect hot rows. ``group_cols`` identifies
    independent copies of the table.

    This takes a single shuffle and sort. Each event sorts after any event that supersedes it, and no preceding
    event has a greater family and qualifier. A preceding precedence key that is greater than or equal to the
    event's own must therefore refer to the same target.
    """
    salted_events, partition_cols = _salt_hot_keys(events, sample_source)
    preceding_events = (
        Window.partitionBy(*partition_cols, *group_cols)
        .orderBy(
            "family", "qualifier", F.desc("change_id"), F.desc("ts_ms"), F.desc("value")
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    precedence_keys = {
        op: F.struct(*calls.FIELDS_BY_OP[op][1:], "change_id")
        for op in calls.DELETE_OPS
    }
    precedence_keys[calls.UPDATE] = F.when(
        is_write(), F.struct("family", "qualifier", "ts_ms")
    )
    superseded_checks = [
        F.max(F.when(calls.op_in(op), key)).over(preceding_events) >= key
        for op, key in precedence_keys.items()
    ]
    flagged = salted_events.repartition(*partition_cols).withColumn(
        "is_overruled", F.greatest(F.lit(False), *superseded_checks)
    )
    return flagged.filter(~F.col("is_overruled")).select(events.columns)


def _salt_hot_keys(
    events: DataFrame, sample_source: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Salt any hot keys, and return the events and the partition columns that co-locate related events.

    Hot rows are salted by column, and hot columns by version. Deletes are replicated to every salt bucket
    (``lane``) they affect. Events that span buckets are first deduplicated with a map-side combine.
    """
    with kept_sample(sample_source.select(*COLUMN_KEY)) as sample:
        hot_rows = HotKeys.in_sample(sample, ["row_key"])
        if not hot_rows:
            return events, ["row_key"]
        hot_columns = HotKeys.in_sample(sample, COLUMN_KEY)
    spans_buckets = hot_rows.holds_row() & (
        hot_columns.holds_row() | calls.op_in(calls.DELETE_ROW, calls.DELETE_FAMILY)
    )
    salts = F.when(is_write(), F.array(hot_rows.lane_by(version_sort_key()))).otherwise(
        hot_rows.all_lanes()
    )
    single_bucket_events = events.filter(~spans_buckets).withColumn(
        "lane", hot_rows.lane_by("family", "qualifier")
    )
    multi_bucket_events = _deduplicate_keep_latest(
        events.filter(spans_buckets)
    ).withColumn("lane", F.explode(salts))
    return single_bucket_events.unionByName(multi_bucket_events), ["row_key", "lane"]


def merge_events(events: DataFrame, sample_source: DataFrame) -> DataFrame:
    """Deduplicate the output of ``drop_superseded_events`` and flag each column's current cell with ``is_current``."""
    retained = deduplicate_per_change(drop_superseded_events(events, sample_source))
    latest_version = F.max(F.when(is_write(), version_sort_key())).over(
        Window.partitionBy(*COLUMN_KEY)
    )
    return retained.withColumn(
        "is_current", is_write() & (version_sort_key() == latest_version)
    )


def compact_feed(changes: DataFrame) -> DataFrame:
    """Compact the feed into writes and deletes that have the same effect on any table as the full feed."""
    return get_current_cells(
        drop_superseded_events(feed_events(changes), get_event_keys(changes)), ["op"]
    )


def diff_snapshots(
    export: DataFrame, changes: DataFrame, old_ms: int, new_ms: int
) -> DataFrame:
    """Return the columns whose value differs between the snapshots as of ``old_ms`` and ``new_ms`` (both exclusive)."""
    ts = F.col("ts")
    is_new = F.col("is_new")
    old = F.col("old")
    new = F.col("new")
    stored_cells = to_replica_cells(export)
    changes = changes.filter(ts < at(max(old_ms, new_ms)))
    events = (
        to_write_events(stored_cells)
        .unionByName(feed_events(changes, ["ts"]), allowMissingColumns=True)
        .withColumn("is_new", F.explode(F.lit([False, True])))
        .filter(ts.isNull() | (ts < F.when(is_new, at(new_ms)).otherwise(at(old_ms))))
        .drop("ts")
    )
    return (
        drop_superseded_events(
            events, get_event_keys(changes, stored_cells), ["is_new"]
        )
        .filter(is_write())
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max(F.when(~is_new, version_sort_key())).alias("old"),
            F.max(F.when(is_new, version_sort_key())).alias("new"),
        )
        .filter((old.isNull() != new.isNull()) | ~old["value"].eqNullSafe(new["value"]))
        .select(
            *COLUMN_KEY,
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .otherwise("updated")
            .alias("kind"),
            old["value"].alias("old_value"),
            old["ts_ms"].alias("old_ts_ms"),
            new["value"].alias("new_value"),
            new["ts_ms"].alias("new_ts_ms"),
        )
    )
