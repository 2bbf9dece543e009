"""Detect drift between source and replica exports, and generate the messages that repair it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls, wire
from changewatch.functions.calls import CELL_FIELDS, COLUMN_KEY
from changewatch.operators import replica
from changewatch.operators.ordered import OrderedScan, apply_ordered_by_key, total
from changewatch.operators.skew import HotKeys, with_group_totals
from changewatch.sources.folders import materialize

_DIGEST_WORDS = 4
_HEX_DIGITS_PER_WORD = 15


def _join_current_cells(source: DataFrame, replica_export: DataFrame) -> DataFrame:
    """Return each column's current ``source`` and ``replica`` cell, with null for a missing side."""
    cell = F.struct("ts_ms", "value")
    all_cells = source.select(*COLUMN_KEY, cell.alias("source")).unionByName(
        replica_export.select(*COLUMN_KEY, cell.alias("replica")),
        allowMissingColumns=True,
    )
    return all_cells.groupBy(*COLUMN_KEY).agg(
        F.max("source").alias("source"), F.max("replica").alias("replica")
    )


def _cells_differ() -> Column:
    return ~F.col("source").eqNullSafe(F.col("replica"))


def find_differences(source: DataFrame, replica_export: DataFrame) -> DataFrame:
    """Return the columns whose current cells differ, classified as missing, extra, stale, ahead or different."""
    status = (
        F.when(F.col("replica").isNull(), "missing")
        .when(F.col("source").isNull(), "extra")
        .when(F.col("replica.ts_ms") < F.col("source.ts_ms"), "stale")
        .when(F.col("replica.ts_ms") > F.col("source.ts_ms"), "ahead")
        .otherwise("different")
    )
    cell_cols = [
        F.col(side)[field].alias(f"{side}_{field}")
        for side in ("source", "replica")
        for field in ("value", "ts_ms")
    ]
    return (
        _join_current_cells(source, replica_export)
        .filter(_cells_differ())
        .select(*COLUMN_KEY, status.alias("status"), *cell_cols)
    )


def repair_messages(source: DataFrame, replica_export: DataFrame) -> DataFrame:
    """Return ``(row_key, step, msg)`` for each drifted row: deletes, broadest scope first, then one update.

    A differing column is deleted before it is written; otherwise a replica that is ahead would keep its version.
    """
    columns = materialize(
        _join_current_cells(source, replica_export).select(
            *COLUMN_KEY,
            F.col("source").isNotNull().alias("in_source"),
            (_cells_differ() & F.col("replica").isNotNull()).alias("to_erase"),
            F.when(_cells_differ(), F.col("source")).alias("to_write"),
        ),
        "compared-columns",
    )
    updates = (
        columns.filter(F.col("to_write").isNotNull())
        .select(*COLUMN_KEY, "to_write.*")
        .groupBy("row_key")
        .agg(
            F.lit(calls.UPDATE).alias("op"),
            wire.aggregate_update_message().alias("msg"),
        )
    )
    deletes = _consolidate_deletes(columns).withColumn("msg", wire.marker_message())
    op_order = F.array_position(
        F.lit([*calls.DELETE_OPS, calls.UPDATE]), F.col("op")
    ).alias("kind")
    messages = deletes.unionByName(updates, allowMissingColumns=True).select(
        "row_key", F.struct(op_order, "family", "qualifier").alias("position"), "msg"
    )
    return apply_ordered_by_key(
        materialize(messages, "repair-messages"),
        ["row_key"],
        "position",
        _number_repair_steps,
    )


def _number_repair_steps(messages: DataFrame, scan: OrderedScan) -> DataFrame:
    numbered = scan.running(messages, {"sent": total(F.lit(1))})
    return numbered.select(
        "row_key", (F.col("sent") - 1).cast("int").alias("step"), "msg"
    )


def _consolidate_deletes(columns: DataFrame) -> DataFrame:
    """Emit a row or family delete if the source lacks that row or family, and column deletes otherwise."""
    hot_row_keys = HotKeys.find(columns, ["row_key"])
    in_source = F.bool_or("in_source")
    columns = with_group_totals(
        columns.drop("to_write"),
        ["row_key"],
        {"row_in_source": in_source},
        hot_row_keys,
    )
    columns = with_group_totals(
        columns, ["row_key", "family"], {"family_in_source": in_source}, hot_row_keys
    )
    op = (
        F.when(~F.col("row_in_source"), calls.DELETE_ROW)
        .when(~F.col("family_in_source"), calls.DELETE_FAMILY)
        .otherwise(calls.DELETE_COLUMN)
    )
    key_cols = [calls.op_field(name).alias(name) for name in COLUMN_KEY]
    return (
        columns.filter("to_erase")
        .withColumn("op", op)
        .select("op", *key_cols)
        .distinct()
    )


def compute_range_digests(export: DataFrame, prefix_length: int) -> DataFrame:
    """Return ``(key_range, cell_count, digest)`` over the current cells of each row key prefix.

    The digest hashes the word-wise sums of the cells' SHA-256 hashes. Sums are order-independent, so a range
    of any size can be aggregated in parallel. Cells are hashed as JSON to preserve field boundaries and nulls.
    """
    cell_hashes = replica.get_current_cells(replica.to_replica_cells(export)).select(
        F.substring("row_key", 1, prefix_length).alias("key_range"),
        F.sha2(
            F.to_json(F.struct(*CELL_FIELDS), {"ignoreNullFields": "false"}), 256
        ).alias("cell_hash"),
    )
    hash_words = [
        F.conv(
            F.substring(
                "cell_hash", 1 + i * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD
            ),
            16,
            10,
        )
        for i in range(_DIGEST_WORDS)
    ]
    word_sums = [F.sum(word.cast("decimal(38, 0)")) for word in hash_words]
    return cell_hashes.groupBy("key_range").agg(
        F.count("*").alias("cell_count"),
        F.sha2(F.concat_ws(" ", *word_sums), 256).alias("digest"),
    )


def compare_digests(source_digests: DataFrame, replica_digests: DataFrame) -> DataFrame:
    """Full outer join two ``compute_range_digests`` results on ``key_range`` and flag the ranges in sync."""
    source_side = source_digests.toDF("key_range", "source_count", "source_digest")
    replica_side = replica_digests.toDF("key_range", "replica_count", "replica_digest")
    in_sync = (
        F.col("source_digest").eqNullSafe(F.col("replica_digest")).alias("in_sync")
    )
    return (
        source_side.join(replica_side, "key_range", "full")
        .fillna(0)
        .select(
            "key_range",
            "source_count",
            "replica_count",
            "source_digest",
            "replica_digest",
            in_sync,
        )
    )
