"""Helpers for reprocessing the time ranges affected by late data.

Lateness is unbounded, so any state kept to handle late rows could never be evicted. Because the input is durable,
jobs keep no such state and instead re-read the affected time ranges from the input.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.sources.commits import BATCH, AppendTable, UpsertTable
from changewatch.sources.inputs import read_table
from changewatch.streaming.runner import StreamJob
from changewatch.streaming.state import MicroBatch


@dataclass(frozen=True)
class TimeRanges:
    """A small set of inclusive epoch-microsecond ranges for predicate pushdown. Falsy when empty."""

    ranges: list[tuple[int, int]]

    @classmethod
    def covering(
        cls, df: DataFrame, start: Column | str, end: Column | str | None = None
    ) -> "TimeRanges":
        """Return at most 65 ranges covering every row's ``start``, or its interval from ``start`` through ``end``.

        Most timestamps cluster near the latest, with a few much older outliers, so ranges double in width with age.
        """
        micros = df.select(
            F.unix_micros(start).alias("start"),
            F.unix_micros(start if end is None else end).alias("end"),
        )
        bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
        per_second = micros.groupBy(F.floor(F.col("start") / 1_000_000)).agg(*bounds)
        bucketed = per_second.withColumn(
            "octave",
            F.floor(F.log2(per_second.agg(F.max("start")).scalar() - F.col("start"))),
        )
        return cls(
            [
                (row.start, row.end)
                for row in bucketed.groupBy("octave").agg(*bounds).collect()
            ]
        )

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def hold(self, time_column: str) -> Column:
        bounds = (
            [F.timestamp_micros(F.lit(bound)) for bound in time_range]
            for time_range in self.ranges
        )
        return reduce(
            or_, (F.col(time_column).between(*pair) for pair in bounds), F.lit(False)
        )


class InputFileTracker:
    """Tracks which micro-batch processed each file of an input table."""

    def __init__(self, job: StreamJob, table: str):
        self._job, self._table = job, table
        self.files = AppendTable(job.path("state/files"), "file STRING")

    def stream(self) -> DataFrame:
        """Read the table as a stream, adding each row's source ``file``."""
        return _with_file_path(self._job.stream(self._table))

    def present(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents, adding each row's source ``file``."""
        return _with_file_path(read_table(spark, self._job.source, self._table))

    def note(self, df: DataFrame, commit: int) -> None:
        self.files.append(df.select("file").distinct(), commit)

    def noted(self, spark: SparkSession) -> DataFrame:
        """Return the rows of all tracked files, with the ``batch`` that processed each."""
        return (
            self.present(spark)
            .join(self.files.with_batches(spark), "file")
            .drop("file")
        )

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the rows processed by earlier micro-batches."""
        return self.noted(batch.spark).filter(F.col(BATCH) < batch.commit).drop(BATCH)


def apply_count_deltas(
    batch: MicroBatch, table: UpsertTable, changes: DataFrame
) -> None:
    """Add ``changes`` to the ``cnt`` of a result table by ``tick`` and token; rows that reach 0 are deleted."""
    if table.commits(batch.spark, before=batch.commit):
        changes = batch.cache(changes)
        existing = batch.stored(table).filter(
            TimeRanges.covering(changes, "tick").hold("tick")
        )
        combined = changes.unionByName(existing.join(changes, table.key, "left_semi"))
        changes = combined.groupBy(*table.key).agg(F.sum("cnt").alias("cnt"))
    table.upsert(changes, batch.commit, delete_where=F.col("cnt") == 0)


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file", F.col("_metadata.file_path"))
