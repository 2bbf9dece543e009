"""Forecast each gateway's line count per batch interval from its mean level and intra-minute seasonality."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.ticks import MINUTE_MS, at, epoch_ms, add_millis
from changewatch.operators.paging import BATCH_INTERVAL_MS
from changewatch.sources.inputs import read_table

_BATCHES_PER_MINUTE = MINUTE_MS // BATCH_INTERVAL_MS
_HARMONICS = 2


def _harmonic_weight(lag: int) -> float:
    """Return the weight of a batch's count in the forecast for the phase of the minute ``lag`` batches away.

    The harmonics are orthogonal over whole minutes, so their least-squares fit is a weighted mean of the
    counts with these weights. Empty batches contribute nothing and need no rows.
    """
    angle = 2 * math.pi * lag / _BATCHES_PER_MINUTE
    return 1 + 2 * sum(
        math.cos(harmonic * angle) for harmonic in range(1, _HARMONICS + 1)
    )


def forecast_load(
    lines: DataFrame,
    cutoff_ms: int,
    horizon_minutes: int,
    half_life_minutes: int | None,
) -> DataFrame:
    """Return ``(gateway_id, batch_end, predicted, actual)`` for the batches after ``cutoff_ms``.

    Fits a harmonic regression per gateway on every minute from its first line to the cutoff. Minutes are weighted
    equally, or with exponential decay if ``half_life_minutes`` is set. Sums use exact decimal arithmetic, so the
    forecast does not depend on how the rows are partitioned.
    """
    horizon_batches = horizon_minutes * _BATCHES_PER_MINUTE
    batch_no = F.col("batch_no")
    counts = (
        lines.filter(
            F.col("gateway_id").isNotNull()
            & (F.col("ts") < at(cutoff_ms + horizon_minutes * MINUTE_MS))
        )
        .groupBy(
            "gateway_id",
            F.floor((F.unix_millis("ts") - cutoff_ms) / BATCH_INTERVAL_MS).alias(
                "batch_no"
            ),
        )
        .agg(F.count("*").alias("actual"))
    )
    phase = F.pmod(batch_no, F.lit(_BATCHES_PER_MINUTE)).cast("int")
    phases = range(_BATCHES_PER_MINUTE)
    decay = 0.5 ** (1 / half_life_minutes) if half_life_minutes else 1.0
    age_minutes = F.ceil(-batch_no / _BATCHES_PER_MINUTE)
    weighted_count = (F.col("actual") * F.pow(decay, age_minutes - 1)).cast(
        "decimal(28, 15)"
    )
    weight_sum = (
        (1 - F.pow(decay, F.max(age_minutes))) / (1 - decay)
        if half_life_minutes
        else F.max(age_minutes)
    )
    by_phase = F.array(
        *(
            F.sum(F.when(phase == i, weighted_count).otherwise(0)).cast("double")
            for i in phases
        )
    )
    models = (
        counts.filter(batch_no < 0)
        .groupBy("gateway_id")
        .agg(weight_sum.alias("minutes"), by_phase.alias("by_phase"))
    )
    harmonic_weights = F.lit([_harmonic_weight(lag) for lag in phases])
    fitted = sum(
        F.col("by_phase")[i] * harmonic_weights[F.abs(phase - i)] for i in phases
    )
    return (
        models.withColumn(
            "batch_no", F.explode(F.sequence(F.lit(0), F.lit(horizon_batches - 1)))
        )
        .join(counts, ["gateway_id", "batch_no"], "left")
        .select(
            "gateway_id",
            add_millis(
                at(cutoff_ms), (batch_no.cast("bigint") + 1) * BATCH_INTERVAL_MS
            ).alias("batch_end"),
            F.greatest(
                fitted / (F.col("minutes") * _BATCHES_PER_MINUTE), F.lit(0.0)
            ).alias("predicted"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
        )
    )


def gateway_load_forecast(
    spark: SparkSession,
    source: str,
    *,
    cutoff: datetime = datetime(2025, 2, 4, 0, 5, tzinfo=UTC),
    horizon_minutes: int = 5,
    half_life_minutes: int | None = None,
) -> DataFrame:
    """Forecast each gateway's line count per batch after ``cutoff``, to size receivers and detect unusual load.

    Trains on all lines before the cutoff. Set ``half_life_minutes`` to give recent lines more weight.
    """
    return forecast_load(
        read_table(spark, source, "feed_lines"),
        epoch_ms(cutoff),
        horizon_minutes,
        half_life_minutes,
    )
