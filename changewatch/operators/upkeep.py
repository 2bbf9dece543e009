"""Maintenance of a replica's stored cells: pruning old versions and applying a schema to rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions.calls import COLUMN_KEY
from changewatch.operators.ordered import OrderedScan, apply_ordered_by_key, total
from changewatch.operators.skew import join_settings

# The pattern that an entire value must satisfy to be cast to each type.
_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,15}\z",
    "decimal(18,2)": r"\A-?[0-9]{1,15}(\.[0-9]{1,2})?\z",
    "string": r"\A",
}


def apply_retention(cells: DataFrame, families: DataFrame, now_ms: int) -> DataFrame:
    """Return the versions within their family's version limit and TTL, numbered newest first.

    A family without settings retains everything. Expired versions are the oldest in their column, so
    filtering them out first does not change the remaining version numbers.
    """
    cutoff_ms = F.try_subtract(
        F.lit(now_ms), F.try_multiply("ttl_seconds", F.lit(1000))
    )
    is_within_ttl = cutoff_ms.isNull() | (F.col("ts_ms") >= cutoff_ms)
    unexpired_cells = join_settings(cells, families, ["family"]).filter(is_within_ttl)
    return apply_ordered_by_key(
        unexpired_cells, COLUMN_KEY, "ts_ms", _keep_latest_versions
    )


def _keep_latest_versions(cells: DataFrame, scan: OrderedScan) -> DataFrame:
    versions = cells.groupBy(*COLUMN_KEY, "ts_ms", "max_versions").agg(
        F.max("value").alias("value")
    )
    return (
        scan.running(versions, {"version_no": total(F.lit(1))}, backwards=True)
        .filter(
            F.col("max_versions").isNull()
            | (F.col("version_no") <= F.col("max_versions"))
        )
        .select(*COLUMN_KEY, "ts_ms", "value", "version_no")
    )


def find_unconfigured_families(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Return ``(family, stored_rows)`` for families in use that have no settings and so are never pruned."""
    return (
        cells.groupBy("family")
        .agg(F.count("*").alias("stored_rows"))
        .join(families, "family", "left_anti")
    )


@dataclass(frozen=True)
class TypedColumn:
    """A column of the wide table to cast to ``data_type`` and alias as ``<family>_<qualifier>``."""

    family: str
    qualifier: str
    data_type: str

    def __post_init__(self) -> None:
        if self.data_type not in _TYPE_PATTERNS:
            raise ValueError(
                f"data_type must be one of {list(_TYPE_PATTERNS)}, got {self.data_type!r}"
            )

    @classmethod
    def parse(cls, spec: str) -> "TypedColumn":
        """Parse ``family:qualifier:type``; the qualifier may itself contain colons."""
        family, _, rest = spec.partition(":")
        qualifier, _, data_type = rest.rpartition(":")
        return cls(family, qualifier, data_type)

    def holds_cell(self) -> Column:
        return (F.col("family") == self.family) & (F.col("qualifier") == self.qualifier)

    def fits_value(self) -> Column:
        return F.col("value").rlike(_TYPE_PATTERNS[self.data_type])


def _has_invalid_value(columns: Sequence[TypedColumn]) -> Column:
    return reduce(
        or_, (column.holds_cell() & ~column.fits_value() for column in columns)
    )


def typed_rows(current_cells: DataFrame, columns: Sequence[TypedColumn]) -> DataFrame:
    """Pivot cells to one typed row per key; invalid values become null and are counted in ``bad_values``."""
    typed_exprs = [
        F.max(F.when(column.holds_cell() & column.fits_value(), F.col("value")))
        .cast(column.data_type)
        .alias(f"{column.family}_{column.qualifier}")
        for column in columns
    ]
    return current_cells.groupBy("row_key").agg(
        *typed_exprs,
        F.count_if(_has_invalid_value(columns)).cast("int").alias("bad_values"),
        F.count("*").alias("column_count"),
        F.max("ts_ms").alias("updated_ms"),
    )


def find_invalid_cells(
    current_cells: DataFrame, columns: Sequence[TypedColumn]
) -> DataFrame:
    """Return the cells that ``typed_rows`` counts as bad values, each with its ``reason``."""
    reason = F.coalesce(
        *(
            F.when(column.holds_cell(), f"not a {column.data_type}")
            for column in columns
        )
    )
    is_typed = reduce(or_, (column.holds_cell() for column in columns))
    return current_cells.filter(is_typed & _has_invalid_value(columns)).select(
        *COLUMN_KEY, "value", "ts_ms", reason.alias("reason")
    )
