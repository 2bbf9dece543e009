"""Skew-tolerant running aggregates that never process an entire hot key in a single task.

``sum(...).over(partitionBy(key).orderBy(position))`` sorts each key in a single task. ``apply_ordered_by_key``
uses that plain window for non-skewed keys. It splits hot keys into blocks of consecutive positions,
evaluates the window within each block, and merges in the prefix aggregate of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from changewatch.functions.ticks import HOUR_MS
from changewatch.operators.skew import SAMPLE_SEED, HotKeys, kept_sample
from changewatch.session import get_shuffle_partitions
from changewatch.sources.folders import materialize

_BLOCK = "_block"
_SAMPLES_PER_BLOCK = 100


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged. ``merge`` must accept null on either side.

    ``within`` lists additional grouping columns; each subgroup of a key is aggregated separately.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    within: Sequence[str] = ()


def total(value: Column | str, within: Sequence[str] = ()) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right), within
    )


def running_max(value: Column | str, within: Sequence[str] = ()) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest, within)


def least(value: Column | str, within: Sequence[str] = ()) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least, within)


@dataclass(frozen=True)
class OrderedScan:
    """A prefix scan over the rows of each key, ordered by ``position``.

    ``block`` assigns each row a block ID and must be non-decreasing in ``position``. If None, keys are not split.
    """

    keys: Sequence[str]
    position: str
    block: Column | None = None

    @classmethod
    def hourly(cls, time_column: str) -> "OrderedScan":
        """Create a scan with hourly blocks for a time series that has one row per tick."""
        return cls(
            [], time_column, F.floor(F.unix_millis(time_column) / HOUR_MS).cast("int")
        )

    def running(
        self,
        df: DataFrame,
        aggs: Mapping[str, MergeableAggregate],
        *,
        exclusive: bool = False,
        backwards: bool = False,
    ) -> DataFrame:
        """Add a column per entry in ``aggs``, aggregating the key's rows up to the current row's position.

        ``exclusive`` excludes rows at the current position and requires an integer position column.
        ``backwards`` scans in descending order.
        """
        direction = F.desc if backwards else F.asc
        frame = Window.orderBy(direction(self.position)).rangeBetween(
            Window.unboundedPreceding, -1 if exclusive else Window.currentRow
        )

        def build_running_agg(agg: MergeableAggregate, *partition_cols: str) -> Column:
            return agg.aggregate(agg.value).over(
                frame.partitionBy(*partition_cols, *self.keys, *agg.within)
            )

        if self.block is None:
            return df.withColumns(
                {name: build_running_agg(agg) for name, agg in aggs.items()}
            )

        # Computing the block prefixes rereads the input, so the first call materializes it. Chained calls
        # receive input that already has the block column and is partitioned by it.
        blocked_df = df
        if _BLOCK not in df.columns:
            df = materialize(df.withColumn(_BLOCK, self.block), "blocks")
            blocked_df = df.repartitionById(
                get_shuffle_partitions(df.sparkSession), _BLOCK
            )
        for within, group_aggs in groupby(
            aggs.items(), key=lambda item: item[1].within
        ):
            group_cols = [*self.keys, *within]
            join_condition = [
                F.col(name).eqNullSafe(F.col(_carry_column_name(name)))
                for name in [*group_cols, _BLOCK]
            ]
            prefixes = _compute_block_prefixes(
                df, group_cols, dict(group_aggs), direction(_BLOCK)
            )
            blocked_df = blocked_df.join(prefixes, join_condition, "left").drop(
                *map(_carry_column_name, [*group_cols, _BLOCK])
            )
        merged = {
            name: agg.merge(
                F.col(_carry_column_name(name)), build_running_agg(agg, _BLOCK)
            )
            for name, agg in aggs.items()
        }
        return blocked_df.withColumns(merged).drop(*map(_carry_column_name, aggs))


def apply_ordered_by_key(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    transform: Callable[[DataFrame, OrderedScan], DataFrame],
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key independently, to all keys of ``df``.

    Non-skewed keys are repartitioned before ``transform``, so all of its per-key grouping and sorting
    share one shuffle. Hot keys are processed separately, so only they incur the overhead of splitting.
    ``sample_source`` is a cheaper DataFrame to sample instead, with a similar distribution of keys and positions.
    """
    with kept_sample((sample_source or df).select(*keys, position)) as sample:
        hot_keys = HotKeys.in_sample(sample, keys)
        block = (
            _assign_balanced_blocks(sample, hot_keys, position) if hot_keys else None
        )
    if not hot_keys:
        return transform(df.repartition(*keys), OrderedScan(keys, position))
    # Use a fixed partition count, as the blocks do, so that neither side of the union leaves cores idle.
    non_hot_df = df.filter(~hot_keys.holds_row()).repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    )
    hot_result = transform(
        df.filter(hot_keys.holds_row()), OrderedScan(keys, position, block)
    )
    return transform(non_hot_df, OrderedScan(keys, position)).unionByName(
        hot_result.drop(_BLOCK)
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _compute_block_prefixes(
    blocked_df: DataFrame,
    group_cols: list[str],
    aggs: Mapping[str, MergeableAggregate],
    order_by: Column,
) -> DataFrame:
    """Return each block's aggregates over the preceding blocks of its group, omitting empty or all-null prefixes."""
    block_window = Window.partitionBy(*group_cols).orderBy(order_by)
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = {
        name: agg.aggregate(name).over(preceding_blocks) for name, agg in aggs.items()
    }
    prefixes = (
        blocked_df.groupBy(*group_cols, _BLOCK)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .withColumns(
            {**prefix_aggs, "is_first": F.row_number().over(block_window) == 1}
        )
        .filter(~F.col("is_first"))
        .drop("is_first")
        .dropna("all", subset=list(aggs))
    )
    return materialize(
        prefixes.toDF(*map(_carry_column_name, prefixes.columns)), "carried-over"
    )


def _assign_balanced_blocks(
    sample: DataFrame, hot_keys: HotKeys, position: str
) -> Column:
    """Return a block ID expression that splits the hot keys' rows evenly into one block per shuffle partition."""
    num_blocks = get_shuffle_partitions(sample.sparkSession)
    hot_sample = sample.filter(hot_keys.holds_row()).sample(
        min(1.0, _SAMPLES_PER_BLOCK * num_blocks / hot_keys.sampled_rows), SAMPLE_SEED
    )
    sorted_positions = hot_sample.agg(
        F.sort_array(F.collect_list(position)).alias("ranked")
    )
    stride = F.ceil(F.size("ranked") / num_blocks)
    # Round-trip through JSON so that boundaries of any data type fit in a single literal.
    (boundaries_json,) = sorted_positions.select(
        F.to_json(F.filter("ranked", lambda _, rank: rank % stride == 0))
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sample.schema[position].dataType)
    )

    def binary_search(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, index + step) <= F.col(position), index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(num_blocks.bit_length()))]),
        F.lit(0),
        binary_search,
    )
