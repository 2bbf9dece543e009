"""Schemas and readers for the input tables.

A source is a directory containing ``<table>.parquet`` for each table a job reads, either as a single file or as
a directory of files. Streaming jobs pick up new files as they are added to a table's directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewatch.sources.folders import Folder

CELL_ARRAY_TYPE = "ARRAY<STRUCT<family: STRING, qualifier: STRING, row_key: STRING, value: STRING, ts_ms: BIGINT>>"
STORED_CELL_SCHEMA = (
    "row_key STRING, family STRING, qualifier STRING, value STRING, ts_ms BIGINT"
)

# By default, the streaming file source ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

SCHEMAS = {
    "change_events": (
        "change_id BIGINT, conn_id BIGINT, call_no BIGINT, ts TIMESTAMP, op STRING, "
        f"row_key STRING, family STRING, qualifier STRING, cells {CELL_ARRAY_TYPE}"
    ),
    "raw_cells": "update_id BIGINT, row_key BINARY, family BINARY, qualifier BINARY, value BINARY, ts_ms BIGINT",
    "wire_messages": "conn_id BIGINT, seq BIGINT, ts TIMESTAMP, msg STRING",
    "sink_logs": "conn_id BIGINT, collected_at TIMESTAMP, body STRING",
    "feed_lines": "line_id BIGINT, ts TIMESTAMP, sent_at TIMESTAMP, gateway_id BIGINT, line STRING",
    "line_labels": "line_id BIGINT, is_incident BOOLEAN",
    "source_cells": STORED_CELL_SCHEMA,
    "replica_cells": STORED_CELL_SCHEMA,
    "sink_connections": (
        "conn_id BIGINT, gateway_id BIGINT, opened_at TIMESTAMP, closed_at TIMESTAMP, resumes_conn_id BIGINT"
    ),
    "gateways": "gateway_id BIGINT, site STRING, sink_host STRING, sink_port INT",
    "column_families": "family STRING, max_versions INT, ttl_seconds BIGINT",
    "watch_rules": (
        "rule_id BIGINT, window_ms BIGINT, slide_ms BIGINT, phase_ms BIGINT, threshold BIGINT, gateway_id BIGINT"
    ),
}


def table_path(source: str, table_name: str) -> str:
    return f"{source}/{table_name}.parquet"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a whole input table with its declared schema."""
    return _select_declared_columns(
        spark.read.schema(SCHEMAS[table_name]).parquet(table_path(source, table_name)),
        table_name,
    )


def stream_table(
    spark: SparkSession, source: str, table_name: str, **options: str | int
) -> DataFrame:
    """Read an input table as a stream with its declared schema, passing ``options`` to the file source."""
    path = table_path(source, table_name)
    if Folder(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{source}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS, **options
    )
    return _select_declared_columns(reader.parquet(path), table_name)


def _select_declared_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the declared columns, dropping any that Spark adds through partition discovery."""
    return df.select(StructType.fromDDL(SCHEMAS[table_name]).names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)
