"""Incremental updates to table summaries from cell changes, given as ``old_value`` and ``value`` (null if absent)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions.calls import COLUMN_KEY
from changewatch.functions.tokens import SEPARATORS

GROUP_TOTAL_SCHEMA = "group_value STRING, row_count BIGINT, amount_sum DECIMAL(38, 2), bad_amounts BIGINT"
INDEX_ENTRY_SCHEMA = (
    "token STRING, row_key STRING, family STRING, qualifier STRING, occurrences BIGINT"
)

_AMOUNT_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,2})?\z"


def compute_total_deltas(
    changes: DataFrame, group_qualifier: str, amount_qualifier: str
) -> DataFrame:
    """Return per-group deltas as ``GROUP_TOTAL_SCHEMA`` rows.

    ``changes`` must include both the group and amount columns for every row key it contains.
    """

    def get_qualifier_value(qualifier: str) -> Column:
        return F.max(F.when(F.col("qualifier") == qualifier, F.col("text")))

    sign = F.col("sign")
    is_valid = F.col("amount").rlike(_AMOUNT_PATTERN)
    pivoted_df = (
        _to_signed_values(changes)
        .groupBy("row_key", "sign")
        .agg(
            get_qualifier_value(group_qualifier).alias("group_value"),
            get_qualifier_value(amount_qualifier).alias("amount"),
        )
    )
    return sum_group_totals(
        pivoted_df.select(
            "group_value",
            sign.alias("row_count"),
            F.when(is_valid, sign * F.col("amount").cast("decimal(17, 2)"))
            .otherwise(0)
            .alias("amount_sum"),
            F.when(~is_valid, sign).otherwise(0).alias("bad_amounts"),
        )
    )


def sum_group_totals(totals: DataFrame) -> DataFrame:
    """Sum ``GROUP_TOTAL_SCHEMA`` rows by group."""
    sums = (
        F.sum(name).alias(name) for name in ("row_count", "amount_sum", "bad_amounts")
    )
    return totals.groupBy("group_value").agg(*sums)


def compute_index_changes(changes: DataFrame) -> DataFrame:
    """Return new or changed ``INDEX_ENTRY_SCHEMA`` rows; a deleted entry has zero occurrences.

    The result is range-partitioned by token and column key. The aggregation reuses that shuffle.
    """
    sign = F.col("sign")
    return (
        _to_signed_values(changes)
        .select(
            *COLUMN_KEY,
            "sign",
            F.explode(F.split("text", f"[{SEPARATORS}]")).alias("token"),
        )
        .filter(F.col("token") != "")
        .repartitionByRange("token", *COLUMN_KEY)
        .groupBy("token", *COLUMN_KEY)
        .agg(F.count_if(sign > 0).alias("occurrences"), F.sum(sign).alias("difference"))
        .filter(F.col("difference") != 0)
        .drop("difference")
    )


def _to_signed_values(changes: DataFrame) -> DataFrame:
    """Unpivot non-null old and new values into ``text``, with ``sign`` -1 for old and 1 for new."""
    signed_values = (
        F.struct(F.lit(sign).alias("sign"), F.col(name).alias("text"))
        for sign, name in ((-1, "old_value"), (1, "value"))
    )
    return changes.select(*COLUMN_KEY, F.inline(F.array(*signed_values))).filter(
        F.col("text").isNotNull()
    )
