"""Tests for commit tables, time range filters and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changewatch.sources.commits import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    read_output,
)
from changewatch.sources.folders import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from changewatch.streaming.revisit import TimeRanges
from tests.support import rows

SCHEMA = "name STRING, amount BIGINT"


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


def test_replayed_commit_is_idempotent(spark, frame, target):
    table = AppendTable(target, SCHEMA)
    table.append(frame(("a", 1)), 0)
    table.append(frame(("b", 2)), 1)
    table.append(frame(("b", 2)), 1)
    assert rows(table.read(spark)) == [("a", 1), ("b", 2)]
    assert rows(table.read(spark, before=1)) == [("a", 1)]


def test_incomplete_commit_is_not_read(spark, frame, target):
    table = SnapshotTable(target, SCHEMA)
    table.write(frame(("whole", 1)), 0)
    with pytest.raises(PySparkException):
        table.write(
            frame(("unfinished", 2)).withColumn(
                "name", F.raise_error("name").cast("string")
            ),
            1,
        )
    assert rows(table.read(spark)) == [("whole", 1)]
    assert table.next_commit(spark) == 1


def test_replace_writes_only_changed_rows_and_supports_null_keys(spark, frame, target):
    table = UpsertTable(target, SCHEMA, ["name"])
    table.upsert(frame(("same", 1), ("gone", 1), (None, 1)), 0)
    table.replace(table.read(spark), frame(("same", 1), ("new", 1), (None, None)), 1)
    assert rows(table.read(spark)) == [(None, None), ("new", 1), ("same", 1)]
    assert rows(table.written_since(spark, 1)) == [(None, None), ("new", 1)]


def test_read_output_supports_every_table_type(spark, frame, target):
    append_table = AppendTable(f"{target}/appended", SCHEMA)
    upsert_table = UpsertTable(f"{target}/upserted", SCHEMA, ["name"])
    snapshot_table = SnapshotTable(f"{target}/snapshots", SCHEMA)
    for commit_id, changes_df in enumerate(
        [frame(("a", 1), ("b", 1)), frame(("b", 2))]
    ):
        for write in (append_table.append, upsert_table.upsert, snapshot_table.write):
            write(changes_df, commit_id)
    upsert_table.upsert(frame(), 2)
    frame(("c", 3)).write.parquet(f"{target}/plain")
    assert rows(read_output(spark, append_table.path)) == [
        ("a", 1, 0),
        ("b", 1, 0),
        ("b", 2, 1),
    ]
    assert rows(read_output(spark, upsert_table.path)) == [("a", 1), ("b", 2)]
    assert rows(read_output(spark, snapshot_table.path)) == [("b", 2)]
    assert rows(read_output(spark, f"{target}/plain")) == [("c", 3)]


def test_table_view_runs_as_plain_sql(spark, frame, target):
    table = UpsertTable(target, SCHEMA, ["name"])
    for commit_id, changes_df in {
        2: frame(("a", 1), ("b", 1)),
        10: frame(("a", 0), ("b", 2)),
    }.items():
        table.upsert(changes_df, commit_id, delete_where=F.col("amount") == 0)
    assert rows(spark.sql(Path(target, "view.sql").read_text())) == [("b", 2)]


def test_snapshot_cleanup_preserves_versions_from_previous_run(frame, target):
    SnapshotTable(target, SCHEMA).write(frame(("a", 0)), 0)
    (previous_version_dir,) = Path(target, "versions").iterdir()
    table = SnapshotTable(target, SCHEMA)
    for commit_id in range(1, 6):
        table.write(frame(("a", commit_id)), commit_id)
    assert previous_version_dir.exists()
    assert len(list(Path(target, "versions").iterdir())) == 3


def test_time_ranges_cover_clustered_timestamps_and_outliers(spark):
    timestamps_df = spark.range(200_000).withColumn("ts", F.timestamp_seconds("id"))
    expected_df = timestamps_df.filter(
        F.col("id").between(99_000, 100_000) | F.col("id").isin(5, 60_000)
    )
    assert rows(
        timestamps_df.filter(TimeRanges.covering(expected_df, "ts").hold("ts"))
    ) == rows(expected_df)


def test_materialized_tables_are_removed_from_shared_folder_on_scope_exit(spark, frame):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    with scratch_scope():
        assert rows(materialize(frame(("a", 1)), "scoped")) == [("a", 1)]
        assert len(list(shared_dir.glob("scoped-*"))) == 1
    assert list(shared_dir.glob("scoped-*")) == []


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
