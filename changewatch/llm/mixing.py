"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Each document gets a sampling rate: its expected number of copies. Among all capped rates that meet each source's
target word count, those closest to 1 in relative entropy have the form ``min(cap, exp(tilt * size))``, with one
tilt per source. The tilts minimise the convex dual of that problem and are found by Newton's method. The rates are
then rounded to integer copy counts in a way that preserves the targets.

Sources may be arbitrarily skewed, and there may be any number of them. Document text is never shuffled, unless
there are too many sources to broadcast the plan.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.llm.corpus import materialize_narrow, hash_to_uniform, split_words
from changewatch.operators.ordered import OrderedScan, apply_ordered_by_key, total
from changewatch.operators.skew import join_settings
from changewatch.sources.folders import materialize

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
# Large enough to push the rate of a one-word document to the cap, or to zero when negated.
_MAX_TILT = 1000.0
# Bit widths of the progressively finer priority bands; the first covers the full range.
_BAND_BITS = (48, 40, 32, 0)
_BANDS_PER_SOURCE = 2 ** (_BAND_BITS[0] - _BAND_BITS[1])


def rotating_weights(pattern: Sequence[float]) -> Column:
    """Return weights that repeat ``pattern`` over the sources in code point order, with the null source last."""
    return F.lit([float(weight) for weight in pattern])[
        F.col("source_rank") % len(pattern)
    ]


def with_copy_counts(
    docs: DataFrame, weight: Column, total_share: float, max_copies: int
) -> DataFrame:
    """Add or replace ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` (0 to ``max_copies``).

    ``size`` is the word count of ``text``. A budget of ``total_share`` times the total word count is allocated to
    sources by ``weight``, an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code
    point order, nulls last). Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed. A source's sampled word count differs from its target by at most half of one document.

    A null source forms its own group, and a null weight is 0. A document with null text or no words is kept once.
    The result is deterministic and depends only on ids, sources and sizes; the text is used when the id is null.
    Duplicate rows get the same copy count, and so are rounded as one document.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError(
            "max_copies must be at least 1, and total_share must not be negative"
        )
    sized_docs = docs.select(
        F.struct(
            docs.drop("size", "source_size", "target", "rate", "copies")["*"]
        ).alias("row"),
        # Wrap the source in a struct to get a null-safe join key.
        F.struct("source").alias("key"),
        F.size(split_words("text")).cast("bigint").alias("size"),
        hash_to_uniform(
            "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit("mix")
        ).alias("draw"),
    )
    sizes = materialize(sized_docs.drop("row"), "document-sizes")
    histogram = sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    histogram = materialize_narrow(histogram, "size-histogram", sizes.count())
    sources = _compute_source_weights(histogram, weight)
    source_count = sources.count()
    tilts = _solve_tilts(
        histogram, _targets(sources, total_share, max_copies), max_copies, source_count
    )
    cutoffs = _find_priority_cutoffs(sizes, histogram, tilts, max_copies, source_count)
    plan = materialize_narrow(
        tilts.join(cutoffs, "key", "left"), "mix-plan", source_count * _BANDS_PER_SOURCE
    )

    rate = _sampling_rate(max_copies)
    should_round_up = F.coalesce(_pareto_priority(rate) < F.col("cutoff"), F.lit(False))
    copies = F.floor(rate).cast("int") + should_round_up.cast("int")
    joined = join_settings(sized_docs, plan, ["key"])
    return joined.select(
        "row.*",
        "size",
        "source_size",
        "target",
        rate.alias("rate"),
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weight: Column, total_share: float, max_copies: int
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its copy count from ``with_copy_counts``."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    with_counts = with_copy_counts(packed, weight, total_share, max_copies)
    return with_counts.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _compute_source_weights(histogram: DataFrame, weight: Column) -> DataFrame:
    """Return ``(key, source_size, weight)``. Large source sets are ranked in blocks to avoid a single-task sort."""

    def add_running_count(sources: DataFrame, scan: OrderedScan) -> DataFrame:
        return scan.running(sources, {"sources_so_far": total(F.lit(1))})

    nulls_last = F.struct(F.col("source").isNull().alias("is_null"), "source")
    sources = (
        histogram.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .select("*", "key.source")
    )
    sources = sources.withColumns({"corpus": F.lit("all"), "position": nulls_last})
    ranked = apply_ordered_by_key(sources, ["corpus"], "position", add_running_count)
    ranked = ranked.withColumn("source_rank", F.col("sources_so_far") - 1)
    weighted = ranked.select(
        "key",
        "source_size",
        F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight"),
    )
    return materialize_narrow(weighted, "sources", histogram.count())


def _targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Return ``(key, source_size, target)``, allocating the word budget by water-filling.

    ``level`` is the number of words per unit of weight. Each iteration caps the saturated sources and redistributes
    the remaining words among the others, which can only raise ``level``, until no more sources reach their cap.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining_words = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "key", "source_size", F.least(cap, weight * level).alias("target")
            )
        level = next_level


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, source_count: int
) -> DataFrame:
    """Add to ``targets`` the ``tilt`` at which each source's sampling rates meet its target.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal, so each Newton step
    is one aggregation over the histogram of words per source and size. A step that would leave the bracketing
    interval ``[low, high]`` falls back to bisection.
    """
    ratio = F.try_divide("target", "source_size")
    is_interior = (ratio > 0) & (ratio < max_copies)
    boundary_tilt = F.when(ratio >= max_copies, _MAX_TILT).otherwise(-_MAX_TILT)
    bounds = {
        "low": F.least(F.ln(ratio), F.lit(0.0)),
        "high": F.lit(math.log(max_copies)),
    }
    state = targets.withColumns(
        {"tilt": F.when(is_interior, 0.0).otherwise(boundary_tilt), **bounds}
    )

    rate = _sampling_rate(max_copies)
    tilt, low, high, gradient = map(F.col, ("tilt", "low", "high", "gradient"))
    derivatives = [
        (F.sum(F.col("words") * rate) - F.col("target")).alias("gradient"),
        F.sum(F.when(rate < max_copies, F.col("words") * rate * F.col("size"))).alias(
            "hessian"
        ),
    ]
    newton_step = tilt - F.try_divide(gradient, "hessian")
    safe_step = F.when(newton_step.between(low, high), newton_step).otherwise(
        (low + high) / 2
    )
    new_bounds = {
        "low": F.when(gradient < 0, tilt).otherwise(low),
        "high": F.when(gradient > 0, tilt).otherwise(high),
    }
    has_converged = F.abs(gradient) <= _TOLERANCE * F.col("target")
    for _ in range(_MAX_NEWTON_STEPS):
        evaluated = (
            histogram.join(state, "key")
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(*derivatives)
        )
        # Round to single precision to drop the low-order bits, which depend on summation order.
        next_tilt = F.when(has_converged, tilt).otherwise(
            safe_step.cast("float").cast("double")
        )
        state = evaluated.withColumns(
            {"is_solved": has_converged, "tilt": next_tilt, **new_bounds}
        )
        state = materialize_narrow(state, "tilts", source_count)
        if state.filter(~F.col("is_solved")).isEmpty():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _pareto_priority(rate: Column) -> Column:
    """Return a document's integer priority for rounding up (lowest first), or null if its rate is an integer.

    Follows Rosén's Pareto sampling: the priority falls in the lower half of the range with probability equal to
    the fractional part of the rate.
    """
    fraction = rate - F.floor(rate)
    draw = F.col("draw")
    priority = draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))
    return F.when(fraction > 0, F.floor(priority * (2 ** _BAND_BITS[0] - 1)))


def _find_priority_cutoffs(
    sizes: DataFrame,
    histogram: DataFrame,
    tilts: DataFrame,
    max_copies: int,
    source_count: int,
) -> DataFrame:
    """Return ``(key, cutoff)``: rounding up documents below this priority brings a source closest to its target.

    Word counts are aggregated by priority band, and only the band in which the target is reached is subdivided.
    Even for a very large source, only a few aggregates and one document in 65,536 are ever sorted.
    """
    rate = _sampling_rate(max_copies)
    deficit = F.col("lacking")
    words = F.col("words")
    priorities = join_settings(sizes, tilts, ["key"]).select(
        "key", "size", _pareto_priority(rate).alias("priority")
    )
    initial_deficit = F.col("target") - F.sum(F.floor(rate) * words)
    cutoff_bands = (
        histogram.join(tilts, "key")
        .groupBy("key", "target")
        .agg(initial_deficit.alias("lacking"))
    )
    cutoff_bands = cutoff_bands.withColumn("band", F.lit(0))
    preceding_words = (
        F.sum(words).over(Window.partitionBy("key").orderBy("band")) - words
    )
    for coarse_band, fine_band in pairwise(
        F.shiftright("priority", bits).alias("band") for bits in _BAND_BITS
    ):
        cutoff_bands = materialize_narrow(
            cutoff_bands, "bands", source_count * _BANDS_PER_SOURCE
        )
        candidates = join_settings(
            priorities.select("*", coarse_band), cutoff_bands, ["key", "band"], "inner"
        )
        bands = candidates.groupBy("key", "lacking", fine_band).agg(
            F.sum("size").alias("words")
        )
        bands = bands.withColumn("lacking", deficit - preceding_words)
        last_band = F.max(F.struct("band", "lacking", "words"))
        cutoff_bands = (
            bands.filter(deficit >= 0)
            .groupBy("key")
            .agg(last_band.alias("last"))
            .select("key", "last.*")
        )
    return cutoff_bands.select(
        "key", (F.col("band") + (2 * deficit >= words).cast("int")).alias("cutoff")
    )
