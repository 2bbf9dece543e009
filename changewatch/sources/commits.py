"""Result tables with idempotent writes for ``foreachBatch``.

Each micro-batch commits one partition, ``batch=<number>``, by renaming a fully written staging directory. A replayed
batch skips the write if its partition exists. An append-only table is therefore ordinary partitioned Parquet. A mutable
table stores its partitions in a subdirectory, next to a ``view.sql`` that selects the current rows in plain Spark SQL.
Each table supports one writer at a time and, like Spark checkpoints, requires a file system with atomic renames.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewatch.sources.folders import Folder
from changewatch.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS, create_empty_df

BATCH = "batch"
VIEW_FILE = "view.sql"


class CommitTable:
    """Base class for tables stored as numbered commit directories with a common schema."""

    def __init__(self, path: str, schema: str, folder: str, bookkeeping: str = ""):
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._folder = folder
        self._stored_schema = StructType.fromDDL(schema + bookkeeping)
        self._scanned_schema = StructType([*self._stored_schema]).add(BATCH, "long")

    def commits(self, spark: SparkSession, before: int | None = None) -> list[int]:
        """Return the table's commit IDs in ascending order, optionally only those less than ``before``."""
        name_parts = (
            name.partition("=") for name in Folder(spark, self._folder).names()
        )
        commit_ids = sorted(
            int(value) for prefix, _, value in name_parts if prefix == BATCH
        )
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def next_commit(self, spark: SparkSession) -> int:
        """Return the next commit ID, or 0 if the table has no commits."""
        return max(self.commits(spark), default=-1) + 1

    def _commit_folder(self, commit_id: int) -> str:
        return f"{self._folder}/{BATCH}={commit_id}"

    def _scan(self, spark: SparkSession, commit_ids: Sequence[int]) -> DataFrame:
        if not commit_ids:
            return create_empty_df(spark, self._scanned_schema)
        reader = spark.read.schema(self._scanned_schema).option(
            "basePath", self._folder
        )
        return reader.parquet(*map(self._commit_folder, commit_ids))

    def _commit(self, df: DataFrame, commit_id: int) -> bool:
        """Write ``df`` unless the commit already exists; return whether it was written."""
        if Folder(df.sparkSession, self._folder).holds(f"{BATCH}={commit_id}"):
            return False
        staging_path = f"{self._folder}/_staging-{uuid.uuid4().hex}"
        self._write_files(df.to(self._stored_schema), staging_path)
        Folder(df.sparkSession, staging_path).rename(self._commit_folder(commit_id))
        return True

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _publish_view(self, spark: SparkSession, view_sql: str) -> None:
        folder = Folder(spark, self.path)
        if not folder.holds(VIEW_FILE) or folder.read_note(VIEW_FILE) != view_sql:
            folder.write_note(VIEW_FILE, view_sql)

    def _column_list(self, hidden: Sequence[str] = ()) -> str:
        return ", ".join(f"`{name}`" for name in self.columns if name not in hidden)


class AppendTable(CommitTable):
    """An append-only table."""

    def __init__(self, path: str, schema: str):
        super().__init__(path, schema, folder=path)

    def append(self, df: DataFrame, commit_id: int) -> None:
        self._commit(df, commit_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the table's rows, optionally as they were before commit ``before``."""
        return self.written_since(spark, 0, before)

    def written_since(
        self, spark: SparkSession, start_id: int, before: int | None = None
    ) -> DataFrame:
        """Return the rows appended by commit ``start_id`` and later commits."""
        return self._scan(
            spark,
            [
                commit_id
                for commit_id in self.commits(spark, before)
                if commit_id >= start_id
            ],
        ).drop(BATCH)

    def with_batches(self, spark: SparkSession) -> DataFrame:
        """Return the table's rows, including the ``batch`` partition column."""
        return self._scan(spark, self.commits(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream ``with_batches`` to a downstream query. Its micro-batches read whole commits, in order."""
        Folder(spark, self.path).create()
        return (
            spark.readStream.schema(self._scanned_schema)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(self.path)
        )


class TextLog(CommitTable):
    """An append-only log stored as a directory of UTF-8 text files."""

    def __init__(self, path: str):
        super().__init__(path, "value STRING", folder=path)

    def append(self, lines_df: DataFrame, commit_id: int) -> None:
        self._commit(lines_df, commit_id)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.text(folder, lineSep="\n")


class SnapshotTable(CommitTable):
    """A table that stores a full snapshot per commit. Each run retains only the last two snapshots it wrote."""

    def __init__(self, path: str, schema: str):
        super().__init__(path, schema, folder=f"{path}/versions")
        self._own_commits: list[int] = []

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the last one before commit ``before``."""
        return self._scan(spark, self.commits(spark, before)[-1:]).drop(BATCH)

    def write(self, df: DataFrame, commit_id: int) -> None:
        spark = df.sparkSession
        if self._commit(df, commit_id):
            self._own_commits.append(commit_id)
        snapshot_path = Folder(spark, self._commit_folder(commit_id)).full_path()
        self._publish_view(
            spark, f"SELECT {self._column_list()} FROM parquet.`{snapshot_path}`\n"
        )
        if len(self._own_commits) > 2:
            Folder(spark, self._commit_folder(self._own_commits.pop(0))).remove()


class UpsertTable(CommitTable):
    """A merge-on-read table with one row per ``key``, taken from the latest commit that contains the key.

    Its view filters rows by the SQL predicate ``shown_if`` and excludes the ``hidden`` columns.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        key: Sequence[str],
        shown_if: str = "true",
        hidden: Sequence[str] = (),
    ):
        super().__init__(
            path, schema, folder=f"{path}/changes", bookkeeping=", is_deleted BOOLEAN"
        )
        self.key = list(key)
        self._shown_if, self._hidden = shown_if, hidden

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the table's rows, optionally as they were before commit ``before``.

        Spark pushes filters on the key down to the scan, before selecting the latest row per key.
        """
        commit_ids = self.commits(spark, before)
        df = self._scan(spark, commit_ids)
        if len(commit_ids) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(BATCH))
            )
            df = df.withColumn("_age", row_number).filter(F.col("_age") == 1)
        return df.filter(~F.col("is_deleted")).select(self.columns)

    def written_since(
        self, spark: SparkSession, start_id: int, before: int | None = None
    ) -> DataFrame:
        """Return the rows inserted or updated by commit ``start_id`` and later commits."""
        df = self._scan(
            spark,
            [
                commit_id
                for commit_id in self.commits(spark, before)
                if commit_id >= start_id
            ],
        )
        return df.filter(~F.col("is_deleted")).select(self.columns)

    def upsert(
        self, df: DataFrame, commit_id: int, delete_where: Column | bool = False
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_where`` become tombstones."""
        self._commit(df.withColumn("is_deleted", F.lit(delete_where)), commit_id)
        self._publish_view(
            df.sparkSession,
            self._view(Folder(df.sparkSession, self._folder).full_path()),
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, commit_id: int) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""

        def to_keyed_structs(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                F.struct(*self.key).alias("key"), F.struct(*self.columns).alias(alias)
            )

        joined_df = to_keyed_structs(old_df, "old").join(
            to_keyed_structs(new_df, "new"), "key", "full"
        )
        changes_df = joined_df.filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        ).withColumn("row", F.coalesce("new", "old"))
        self.upsert(
            changes_df.select("row.*", "new"),
            commit_id,
            delete_where=F.col("new").isNull(),
        )

    def _view(self, changes_path: str) -> str:
        return (
            f"SELECT {self._column_list(self._hidden)} FROM (\n"
            f"  SELECT *, row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {BATCH} DESC) AS _age\n"
            f"  FROM parquet.`{changes_path}`\n"
            f") WHERE _age = 1 AND NOT is_deleted AND {self._shown_if}\n"
        )


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Return the current rows of any Parquet output table, even while its job is running."""
    folder = Folder(spark, path)
    return (
        spark.sql(folder.read_note(VIEW_FILE))
        if folder.holds(VIEW_FILE)
        else spark.read.parquet(path)
    )
