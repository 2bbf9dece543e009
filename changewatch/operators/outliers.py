"""Z-score outlier detection for the numeric values written to each family and qualifier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions import calls
from changewatch.functions.ticks import MINUTE_MS, period_start
from changewatch.operators import replica
from changewatch.operators.skew import skew_join
from changewatch.sources.folders import materialize

_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,15})?\z"
_FIELD_KEYS = ["family", "qualifier"]


def value_outliers(
    changes: DataFrame, min_baseline_count: int, max_z_score: float
) -> DataFrame:
    """Return the readings more than ``max_z_score`` standard deviations from their baseline mean.

    A reading is a complete update cell with a plain decimal value. Its baseline is all readings of its family and
    qualifier in earlier minutes. Scoring requires at least ``min_baseline_count`` of them, with nonzero variance.
    """
    numeric_value = F.col("value").cast("decimal(30, 15)")
    cells = replica.feed_events(
        changes.filter(calls.op_in(calls.UPDATE)), ["cell_no", "ts"]
    ).drop("op", "ts_ms")
    readings = cells.filter(F.col("value").rlike(_NUMBER_PATTERN)).distinct()
    readings = materialize(
        readings.withColumn("minute", period_start(F.col("ts"), MINUTE_MS)), "readings"
    )

    # Doubles lose small differences between large values, so first subtract an early reading using exact decimals.
    reference_values = readings.groupBy(*_FIELD_KEYS).agg(
        F.min(F.struct("minute", numeric_value.alias("number")))["number"].alias(
            "origin"
        )
    )
    offsets = skew_join(
        readings, materialize(reference_values, "origins"), _FIELD_KEYS, "inner"
    )
    offsets = offsets.withColumn(
        "offset", (numeric_value - F.col("origin")).cast("double")
    )

    baselines = _compute_baselines(offsets).filter(
        (F.col("baseline_count") >= min_baseline_count) & (F.col("deviation") > 0)
    )
    z_score = (F.col("offset") - F.col("baseline_mean")) / F.col("deviation")
    return (
        skew_join(
            offsets,
            materialize(baselines, "baselines"),
            [*_FIELD_KEYS, "minute"],
            "inner",
        )
        .select(
            "change_id",
            "cell_no",
            "ts",
            *calls.TEXT_FIELDS,
            "baseline_count",
            z_score.alias("score")
        )
        .filter(F.abs("score") > max_z_score)
    )


def _compute_baselines(readings: DataFrame) -> DataFrame:
    """Return the count, mean and sample standard deviation of the offsets in earlier minutes, per field and minute.

    Per-minute aggregates are merged with the parallel variance algorithm of Chan et al. (1979), which only adds squares
    and so avoids catastrophic cancellation. After pre-aggregation, even a hot field has just one row per minute.
    """
    count = F.col("count")
    mean = F.col("mean")
    baseline_count = F.col("baseline_count")
    preceding_minutes = (
        Window.partitionBy(*_FIELD_KEYS)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    between_group_term = (
        F.pow(mean - F.col("baseline_mean"), 2)
        * count
        * baseline_count
        / (count + baseline_count)
    )
    sum_of_squares = count * F.col("variance") + F.coalesce(
        between_group_term, F.lit(0.0)
    )
    return (
        readings.groupBy(*_FIELD_KEYS, "minute")
        .agg(
            F.count("*").alias("count"),
            F.avg("offset").alias("mean"),
            F.var_pop("offset").alias("variance"),
        )
        .withColumn("baseline_count", F.sum(count).over(preceding_minutes))
        .withColumn(
            "baseline_mean",
            F.sum(count * mean).over(preceding_minutes) / baseline_count,
        )
        .withColumn(
            "deviation",
            F.sqrt(
                F.try_divide(
                    F.sum(sum_of_squares).over(preceding_minutes), baseline_count - 1
                )
            ),
        )
        .select(*_FIELD_KEYS, "minute", "baseline_count", "baseline_mean", "deviation")
    )
