"""Jobs on a replica's export: validating it against its source, repairing, pruning and publishing it."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changewatch.functions.ticks import epoch_ms
from changewatch.operators import drift, replica, upkeep
from changewatch.operators.upkeep import TypedColumn
from changewatch.sources.folders import resolve_target_folder
from changewatch.sources.inputs import read_table
from changewatch.sources.outputs import overwrite_table, quarantine_rows

ANALYST_COLUMNS = (
    TypedColumn("meter", "temp", "decimal(18,2)"),
    TypedColumn("trade", "total", "decimal(18,2)"),
    TypedColumn("tally", "logins", "bigint"),
    TypedColumn("status", "mode", "string"),
    TypedColumn("log", "msg", "string"),
)


def _read_exports(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "source_cells"), read_table(
        spark, source, "replica_cells"
    )


def replica_compare(spark: SparkSession, source: str) -> DataFrame:
    """Compare a replica with its source, column by column, and classify every difference."""
    return drift.find_differences(*_read_exports(spark, source))


def replica_repair_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate the wire messages that resync a drifted replica with its source.

    Writes ``repair_messages``.
    """
    messages = drift.repair_messages(*_read_exports(spark, source))
    return overwrite_table(
        messages, resolve_target_folder(spark, target), "repair_messages"
    )


def range_checksums(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    prefix_length: int = 6,
) -> DataFrame:
    """Checksum source and replica by key range, so two sites can find drifted ranges without transferring cells.

    Writes ``source_digests`` and ``replica_digests``, each computed independently, and compares them.
    """
    target = resolve_target_folder(spark, target)
    source_export, replica_export = _read_exports(spark, source)
    return drift.compare_digests(
        overwrite_table(
            drift.compute_range_digests(source_export, prefix_length),
            target,
            "source_digests",
        ),
        overwrite_table(
            drift.compute_range_digests(replica_export, prefix_length),
            target,
            "replica_digests",
        ),
    )


def retain_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime = datetime(2025, 2, 3, 23, 50, tzinfo=UTC),
) -> DataFrame:
    """Prune a replica's old versions by each family's version limit and TTL, since expiry emits no deletes.

    Writes ``retained_cells``. Families without settings are logged and written to ``unmanaged_families``.
    """
    target = resolve_target_folder(spark, target)
    cells = read_table(spark, source, "replica_cells")
    families = read_table(spark, source, "column_families")
    unconfigured_families = upkeep.find_unconfigured_families(cells, families)
    quarantine_rows(
        unconfigured_families,
        target,
        "unmanaged_families",
        "of the families have no retention settings",
    )
    return overwrite_table(
        upkeep.apply_retention(cells, families, epoch_ms(now)), target, "retained_cells"
    )


def cells_to_typed_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    columns: Sequence[TypedColumn] = ANALYST_COLUMNS,
) -> DataFrame:
    """Pivot a replica's text cells into a table with one typed row per key, for analysts.

    Writes ``typed_rows``. Values that are invalid for their type are quarantined in ``misfit_values``.
    """
    target = resolve_target_folder(spark, target)
    cells = replica.get_current_cells(
        replica.to_replica_cells(read_table(spark, source, "replica_cells"))
    )
    quarantine_rows(
        upkeep.find_invalid_cells(cells, columns),
        target,
        "misfit_values",
        "value(s) do not fit their type",
    )
    return overwrite_table(upkeep.typed_rows(cells, columns), target, "typed_rows")
