"""Data quality: profile the feed's lines and cells, and find fields that the wire format cannot encode safely."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls, parsing, wire
from changewatch.functions.ticks import MINUTE_MS, period_start
from changewatch.operators.encoding import deduplicate_changes

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def summarize_line_quality(lines: DataFrame) -> DataFrame:
    """Count the lines and bytes of each kind per gateway and minute."""
    return lines.groupBy(
        "gateway_id",
        period_start(F.col("ts"), MINUTE_MS).alias("minute_start"),
        parsing.line_kind(F.col("line")).alias("kind"),
    ).agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).alias("total_bytes"),
    )


def find_unsafe_fields(changes: DataFrame) -> DataFrame:
    """Return one row per call, serialized field and hazard, with the number of affected cells.

    Only flagged rows are shuffled. Counting distinct cells handles duplicate deliveries.
    """
    checks = {
        (name, hazard): condition
        for name in calls.TEXT_FIELDS
        for hazard, condition in _build_hazard_checks(name).items()
    }
    labels = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("field_name"), F.lit(hazard).alias("hazard")),
        )
        for (name, hazard), condition in checks.items()
    ]
    update_cells = F.when(calls.op_in(calls.UPDATE), F.col("cells"))
    return (
        changes.select("*", F.posexplode_outer(update_cells).alias("cell_no", "cell"))
        .filter(reduce(or_, checks.values()))
        .select(
            "change_id", "op", "cell_no", F.inline(F.array_compact(F.array(*labels)))
        )
        .groupBy("change_id", "field_name", "hazard", "op")
        .agg(F.count_distinct(F.coalesce("cell_no", F.lit(0))).alias("hits"))
    )


def _build_hazard_checks(field_name: str) -> dict[str, Column]:
    """Return a predicate per hazard, true when a cell or marker serializes ``field_name`` with that hazard."""
    is_cell = F.col("cell_no").isNotNull()
    text = F.col("cell")[field_name]
    is_serialized = is_cell
    if field_name in calls.COLUMN_KEY:
        text = F.when(is_cell, text).otherwise(F.col(field_name))
        is_serialized = is_cell | calls.op_has_field(field_name)
    return {
        "line_break": is_serialized & wire.has_line_break(text),
        "pipe": is_cell & text.contains("|"),
        "space": is_serialized
        & calls.op_in(calls.DELETE_FAMILY, calls.DELETE_COLUMN)
        & text.contains(" "),
        "missing": is_serialized & text.isNull(),
    }


def profile_columns(changes: DataFrame, export: DataFrame) -> DataFrame:
    """Profile the values written to each family and qualifier. ``is_new`` flags pairs missing from ``export``."""
    key_cols = ["family", "qualifier"]
    value = F.col("value")
    cells = deduplicate_changes(changes.filter(calls.op_in(calls.UPDATE))).select(
        "ts", F.inline("cells")
    )
    profile = (
        cells.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("row_key").alias("row_count"),
            F.count_if(value.isNull()).alias("null_values"),
            F.count_if(value == "").alias("empty_values"),
            F.count_if(value.rlike(_NUMBER_PATTERN)).alias("numeric_values"),
            F.max(F.octet_length(value)).cast("bigint").alias("max_bytes"),
            F.min("ts").alias("first_seen"),
        )
    )
    existing_keys = (
        export.select(*key_cols).distinct().withColumn("is_new", F.lit(False))
    )
    return profile.join(existing_keys, key_cols, "left").fillna(True, ["is_new"])
