"""Helpers for directories on shared storage and for intermediate tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from changewatch.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list["Folder"] | None] = ContextVar(
    "scratch_folders", default=None
)


class Folder:
    """A directory on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self._path, name))

    def names(self) -> list[str]:
        """Return the names of the entries in this directory, or an empty list if it does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to this directory without running a Spark job."""
        with closing(
            self._file_system.create(self._hadoop_path(self._path, name))
        ) as file:
            file.write(bytearray(text.encode()))

    def read_note(self, name: str) -> str:
        with closing(
            self._file_system.open(self._hadoop_path(self._path, name))
        ) as file:
            return bytes(file.readAllBytes()).decode()

    def rename(self, new_path: str) -> None:
        if not self._file_system.rename(self._path, self._hadoop_path(new_path)):
            raise OSError(f"could not rename {self._path.toString()} to {new_path}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only local mode falls back to a temporary directory, because other nodes in a cluster could not
    access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changewatch-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage that is deleted when the ``scratch_scope`` or the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    scoped_folders = _scratch_folders.get()
    folder.create()
    if scoped_folders is None:
        folder.remove_on_exit()
    else:
        scoped_folders.append(folder)
    return path


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, defaulting to a scratch directory for jobs run only for the DataFrame they return."""
    return target or _create_scratch_folder(spark, "output")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics, so
    the result is broadcast only if it is small.
    """
    path = _create_scratch_folder(df.sparkSession, prefix)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block, so long-running streams do not accumulate them."""
    scoped_folders: list[Folder] = []
    token = _scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()
