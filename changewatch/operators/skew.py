"""Skew-aware joins and group aggregates, for when one key accounts for a large share of the rows.

A summary row, a connection that never closes or a very common token can each make up a third of a table.
``HotKeys`` detects such keys in a small sample and assigns each a number of salt buckets based on its frequency.
``skew_join`` salts a hot key's rows and replicates only that key's lookup rows across its buckets. Sampling
affects partitioning only, never the result.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch.session import get_shuffle_partitions

# A key is hot if its row count exceeds this setting. If unset, a key is hot if it has enough rows to be
# worth salting, and those rows would fill two shuffle partitions or make up a fifth of the input.
HOT_KEY_ROWS_SETTING = "spark.changewatch.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 25_000
_HOT_KEY_PARTITION_FACTOR = 2
_HOT_KEY_FRACTION = 0.2

SAMPLE_SEED = 17
_SAMPLES_PER_HOT_KEY = 64
_SALTS_PER_PARTITION = 4
_MAX_BROADCAST_ROWS = 10_000


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    """Sample just enough of ``rows`` to detect the smallest hot key, by default one row in 400."""
    return rows.sample(_get_sample_rate(rows.sparkSession), SAMPLE_SEED)


@contextmanager
def kept_sample(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a ``sample_for_hot_keys`` sample within the block, so multiple queries scan ``rows`` only once."""
    sample_df = sample_for_hot_keys(rows).persist()
    try:
        yield sample_df
    finally:
        sample_df.unpersist()


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many rows for one task; falsy if there are none.

    ``lanes_of_hash`` maps each hot key's hash to its number of salt buckets (lanes). ``sampled_rows`` is the
    number of sampled rows that have a hot key.
    """

    keys: Sequence[str]
    lanes_of_hash: Mapping[int, int] = field(default_factory=dict)
    sampled_rows: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling the key columns of ``rows``, unless a known ``row_count`` rules them out."""
        if row_count is not None and row_count <= _get_hot_key_threshold(
            rows.sparkSession
        ):
            return cls(keys)
        return cls.in_sample(sample_for_hot_keys(rows.select(*keys)), keys)

    @classmethod
    def in_sample(cls, sample_df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in the output of ``sample_for_hot_keys``, or in a DataFrame derived from it.

        Only hot keys are collected to the driver, at most four per shuffle partition. Any further key has less
        than a quarter of an average partition's rows, so it needs no salting.
        """
        spark = sample_df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        key_counts = sample_df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
            F.count("*").alias("drawn")
        )
        threshold = F.lit(_get_hot_key_threshold(spark) * _get_sample_rate(spark))
        if spark.conf.get(HOT_KEY_ROWS_SETTING, None) is None:
            sample_size = key_counts.agg(F.sum("drawn")).scalar()
            threshold = F.greatest(
                threshold,
                sample_size
                * min(_HOT_KEY_PARTITION_FACTOR / num_partitions, _HOT_KEY_FRACTION),
            )
        key_weights = key_counts.withColumn("weight", F.col("drawn") / threshold)
        max_salts = _SALTS_PER_PARTITION * num_partitions
        hot_keys = (
            key_weights.filter(F.col("weight") > 1)
            .orderBy(F.desc("weight"))
            .take(max_salts)
        )

        def get_salt_count(weight: float) -> int:
            return min(
                max_salts,
                _HOT_KEY_PARTITION_FACTOR
                * _SALTS_PER_PARTITION
                * 2 ** math.ceil(math.log2(weight)),
            )

        return cls(
            keys,
            {key.key_hash: get_salt_count(key.weight) for key in hot_keys},
            sum(key.drawn for key in hot_keys),
        )

    def __bool__(self) -> bool:
        return bool(self.lanes_of_hash)

    def holds_row(self) -> Column:
        """Return whether the row's key is hot."""
        return (
            F.xxhash64(*self.keys).isin(*self.lanes_of_hash) if self else F.lit(False)
        )

    def lane_by(self, *columns: Column | str) -> Column:
        """Return a salt for the row's key, the same for rows with equal values in ``columns``."""
        return F.when(
            self.holds_row(), F.pmod(F.xxhash64(*columns), self._lanes()).cast("int")
        ).otherwise(0)

    def any_lane(self, rows: DataFrame) -> Column:
        """Return a salt that is stable across task retries, using the partition ID to spread duplicate rows."""
        hashable_columns = (
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        return self.lane_by(*hashable_columns, F.spark_partition_id())

    def all_lanes(self) -> Column:
        """Return all salt values for the row's key as an array; a non-hot key has only salt 0."""
        return F.sequence(F.lit(0), self._lanes() - 1)

    def _lanes(self) -> Column:
        """Return the key's salt count. Counts grow in powers of two, so only a few set lookups are needed."""
        salt_count_expr = F.lit(1)
        for salt_count in set(self.lanes_of_hash.values()):
            hashes = [
                key_hash
                for key_hash, count in self.lanes_of_hash.items()
                if count == salt_count
            ]
            salt_count_expr = F.when(
                F.xxhash64(*self.keys).isin(hashes), salt_count
            ).otherwise(salt_count_expr)
        return salt_count_expr


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``keys``, with ``lookup_df``, which has few rows per key.

    ``how`` is one of inner, left, left_semi and left_anti. Hot keys are salted; pass ``hot`` if they are known
    or can be found more cheaply than by computing ``rows``.
    """
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, list(keys), how)
    salted_df = rows.withColumn("_lane", hot.any_lane(rows))
    replicated_lookup_df = lookup_df.withColumn("_lane", F.explode(hot.all_lanes()))
    return salted_df.join(replicated_lookup_df, [*keys, "_lane"], how).drop("_lane")


def join_settings(
    rows: DataFrame, settings: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow, manually maintained table: broadcast it if it has few rows, otherwise use ``skew_join``."""
    if len(settings.select().take(_MAX_BROADCAST_ROWS + 1)) <= _MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(settings), list(keys), how)
    return skew_join(rows, settings, keys, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column], hot: HotKeys
) -> DataFrame:
    """Add per-group aggregates to each row, grouping by ``keys``, which must not be null.

    A window function needs only one shuffle but processes each group in a single task, so with ``hot`` keys
    the groups are aggregated and joined back instead.
    """
    if not hot:
        return rows.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in agg_exprs.items()
            }
        )
    group_totals = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return skew_join(rows, group_totals, keys, "inner", hot)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def _get_sample_rate(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / _get_hot_key_threshold(spark))
