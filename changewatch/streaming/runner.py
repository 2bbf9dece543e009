"""Trigger configuration and query lifecycle management for streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changewatch.operators.paging import BATCH_INTERVAL_MS
from changewatch.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
    temporary_settings,
)
from changewatch.sources.console import print_pages
from changewatch.sources.folders import Folder, scratch_scope, resolve_target_folder
from changewatch.sources.inputs import create_empty_df, stream_table
from changewatch.streaming.state import MicroBatch

_PARAMETERS_FILE = "parameters.txt"

# Approximate number of table columns or connections per state store entry when a job first starts; 0 disables
# sharing. The minimum entry count leaves room for growth when a job starts with little input.
ITEMS_PER_ENTRY_SETTING = "spark.changewatch.itemsPerStateEntry"
MIN_ENTRIES_SETTING = "spark.changewatch.minStateEntries"
_ITEMS_PER_ENTRY = 128
_MIN_ENTRIES = 16_384

# Defaults that the session config can override. RocksDB keeps state off-heap; tracking its row count would cost a
# read per write. Parquet's default timestamp encoding has no statistics, so time filters could not skip files.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job.

    By default the job processes the available files and returns. With ``follow`` it keeps running and polls
    for new files every ``batch_interval_ms``. A micro-batch reads up to ``max_files_per_batch`` files if set,
    otherwise about ``max_bytes_per_batch``. ``silent`` suppresses console output, which is useful for large backlogs.
    """

    batch_interval_ms: int = BATCH_INTERVAL_MS
    follow: bool = False
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int = 256 * 2**30
    silent: bool = False

    def __post_init__(self) -> None:
        if self.batch_interval_ms <= 0:
            raise ValueError(
                f"batch_interval_ms must be positive, got {self.batch_interval_ms}"
            )

    def source_options(self) -> dict[str, int]:
        if self.max_files_per_batch:
            return {"maxFilesPerTrigger": self.max_files_per_batch}
        return {"maxBytesPerTrigger": self.max_bytes_per_batch}

    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": f"{self.batch_interval_ms} milliseconds"}
            if self.follow
            else {"availableNow": True}
        )


DEFAULT_TRIGGER = Pace()


class StreamJob:
    """A single run of a streaming job, with its source, target and trigger configuration.

    ``parameters`` are the settings that the job's state depends on. Reusing a target with different ones is an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        pace: Pace,
        **parameters: object,
    ):
        self.spark = spark
        self.source = source
        self.target = resolve_target_folder(spark, target)
        self.pace = pace
        self._check_parameters(repr(parameters))

    def _check_parameters(self, parameters: str) -> None:
        """Save the parameters on the first run and check that they match on every restart."""
        folder = Folder(self.spark, self.target)
        saved = folder.holds(_PARAMETERS_FILE) and folder.read_note(_PARAMETERS_FILE)
        if not saved:
            folder.write_note(_PARAMETERS_FILE, parameters)
        elif saved != parameters:
            raise ValueError(
                f"{self.target} was started with {saved}; use a new target for {parameters}"
            )

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def stream(self, table: str) -> DataFrame:
        return stream_table(
            self.spark, self.source, table, **self.pace.source_options()
        )

    def shared_entries(self, name: str, get_items: Callable[[], DataFrame]) -> int:
        """Return the number of shared state entries for ``fold_by_key``, saved when the query ``name`` first starts.

        The number scales with the distinct rows of ``get_items()`` at that time, so entry size is independent of table
        size. An existing checkpoint with no saved number continues to use one entry per key.
        """
        folder = Folder(self.spark, self.target)
        filename = f"{name}_entries.txt"
        if saved := folder.holds(filename) and folder.read_note(filename):
            return int(saved)
        items_per_entry = int(
            self.spark.conf.get(ITEMS_PER_ENTRY_SETTING, str(_ITEMS_PER_ENTRY))
        )
        if not items_per_entry or folder.holds(f"checkpoints/{name}"):
            return 0
        item_count = (
            get_items().agg(F.approx_count_distinct(F.xxhash64("*"))).first()[0]
        )
        num_entries = max(
            item_count // items_per_entry,
            int(self.spark.conf.get(MIN_ENTRIES_SETTING, str(_MIN_ENTRIES))),
        )
        folder.write_note(filename, str(num_entries))
        return num_entries

    def print_pages(
        self, df: DataFrame, tick: str, text: Column, has_more: Column
    ) -> None:
        if not self.pace.silent:
            print_pages(df, tick, text, has_more)

    def to_batches(
        self,
        df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        name: str = "batches",
        stateful: bool = False,
    ) -> DataStreamWriter:
        """Build a writer that calls ``process_batch`` with each micro-batch of new rows or updated aggregates.

        If ``df`` is ``stateful``, its state advances only as the batch is evaluated. The batch is therefore fully
        materialized once, regardless of how much of it ``process_batch`` reads.
        """
        aqe_settings = {
            "spark.sql.adaptive.enabled": self.spark.conf.get(
                "spark.sql.adaptive.enabled"
            )
        }

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, even inside foreachBatch, so restore the setting.
            with temporary_settings(
                batch_df.sparkSession, aqe_settings
            ), scratch_scope(), ExitStack() as cleanup:
                batch = MicroBatch(batch_df, batch_id, cleanup)
                if stateful:
                    batch.cache(batch_df).count()
                process_batch(batch)

        return self._writer(df, name).outputMode("update").foreachBatch(run_batch)

    def to_files(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Build a file sink writer that appends ``df`` exactly once to the Parquet table ``name``."""
        return (
            self._writer(df, name)
            .format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.path(name))
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.queryName(self.path(name)).trigger(
            **self.pace.trigger()
        )
        return writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate; if one fails, stop the others and raise."""
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in _STREAM_SETTINGS.items()
        }
        settings[SHUFFLE_PARTITIONS_SETTING] = str(get_shuffle_partitions(self.spark))
        with ExitStack() as cleanup:
            queries = []
            with temporary_settings(self.spark, settings):
                for writer in writers:
                    queries.append(writer.start())
                    cleanup.callback(queries[-1].stop)
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]

    def run_chain(self, *writers: DataStreamWriter) -> None:
        """Run a chain of queries, each of which reads a table written by the previous one."""
        if self.pace.follow:
            self.run(*writers)
        else:
            for writer in writers:
                self.run(writer)

    def process(
        self, df: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> None:
        """Run ``process_batch`` on every micro-batch of ``df``. Its filters are not pushed down to the scan."""
        self.run(self.to_batches(df, process_batch))

    def land(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        beside: Sequence[DataStreamWriter] = (),
    ) -> DataFrame:
        """Run ``to_files`` concurrently with any queries in ``beside``, then read back the output table."""
        self.run(self.to_files(df, name, partition_by), *beside)
        if not Folder(self.spark, self.path(name)).names():
            return create_empty_df(self.spark, df.schema)
        return self.spark.read.schema(df.schema).parquet(self.path(name))
