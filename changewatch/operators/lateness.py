"""An event-time watermark on ``sent_at`` that depends only on the data, not on how it was batched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.ticks import add_millis
from changewatch.operators.ordered import OrderedScan, running_max
from changewatch.operators.skew import skew_join


def get_affected_cutoffs(cutoffs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the cutoffs that ``lines`` can advance, plus the preceding cutoff, which subsumes all earlier ones."""
    earlier_cutoffs = cutoffs.filter(
        F.col("batch_end") <= lines.agg(F.min("batch_end")).scalar()
    )
    (start_us,) = earlier_cutoffs.agg(F.unix_micros(F.max("batch_end"))).first()
    return (
        cutoffs
        if start_us is None
        else cutoffs.filter(F.col("batch_end") >= F.timestamp_micros(F.lit(start_us)))
    )


def advance_cutoffs(
    cutoffs: DataFrame, lines: DataFrame, interval_ms: int, allowed_lateness_ms: int
) -> DataFrame:
    """Return ``(batch_end, cutoff)`` after incrementally updating ``cutoffs`` with the new ``lines``.

    An arrival interval's cutoff is the maximum ``sent_at`` of all earlier intervals minus the allowed
    lateness, or null if there is none. Cutoffs never decrease, so previously processed lines need not be reread.
    """
    current_bound = F.struct(
        "batch_end", F.lit(None).cast("timestamp").alias("at_least")
    )
    next_bound = F.struct(
        add_millis(F.col("batch_end"), interval_ms).alias("batch_end"),
        add_millis(F.col("sent_at"), -allowed_lateness_ms).alias("at_least"),
    )
    lower_bounds = lines.select(F.inline(F.array(current_bound, next_bound))).union(
        cutoffs.select("batch_end", "cutoff")
    )
    interval_bounds = lower_bounds.groupBy("batch_end").agg(
        F.max("at_least").alias("at_least")
    )
    updated_cutoffs = OrderedScan.hourly("batch_end").running(
        interval_bounds, {"cutoff": running_max("at_least")}
    )
    return updated_cutoffs.select("batch_end", "cutoff")


def with_rejection_reason(lines: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each line: ``undated``, ``late``, or null if the line is accepted."""
    reason = F.when(F.col("sent_at").isNull(), "undated").when(
        F.col("sent_at") < F.col("cutoff"), "late"
    )
    return (
        skew_join(lines, cutoffs, ["batch_end"])
        .withColumn("reason", reason)
        .drop("cutoff")
    )


def find_newly_late_lines(lines: DataFrame, updated_cutoffs: DataFrame) -> DataFrame:
    """Return the lines on time under their interval's ``old_cutoff`` but late under its ``cutoff``, with a ``reason``."""
    sent_at = F.col("sent_at")
    is_newly_late = (sent_at < F.col("cutoff")) & (
        F.col("old_cutoff").isNull() | (sent_at >= F.col("old_cutoff"))
    )
    late_lines = skew_join(lines, updated_cutoffs, ["batch_end"], "inner").filter(
        is_newly_late
    )
    return late_lines.drop("cutoff", "old_cutoff").withColumn("reason", F.lit("late"))
