"""Outputs that a batch job overwrites on every run: Parquet tables, text logs and JSON Lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.sources.inputs import SCHEMAS

logger = logging.getLogger(__name__)

LIVE_LOGS = "live_logs"

_LIVE_LOG_FIELDS = {
    "conn_id": "bigint",
    "seq": "bigint",
    "piece_no": "int",
    "terminated": "boolean",
    "piece": "string",
}
# Preserve nulls and microsecond precision, and format timestamps so they sort lexicographically.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def overwrite_table(df: DataFrame, target: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` under ``target`` with ``df`` and read it back."""
    path = f"{target}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_rows(df: DataFrame, target: str, name: str, message: str) -> None:
    """Write rows that need review to the table ``name`` and, if there are any, log a warning with the count."""
    row_count = overwrite_table(df, target, name).count()
    if row_count:
        logger.warning("%d %s; see %s/%s", row_count, message, target, name)


def overwrite_text_log(lines_df: DataFrame, target: str, name: str) -> DataFrame:
    """Write ``(conn_id, line_no, line)`` as tab-separated UTF-8 text and read it back.

    Each line includes its connection ID and line number, so a long log can span multiple files and short
    logs can share one, which avoids the small files problem.
    """
    path = f"{target}/{name}"
    text_df = lines_df.select(F.concat_ws("\t", "conn_id", "line_no", "line"))
    text_df.write.mode("overwrite").text(path, lineSep="\n")
    return read_text_log(lines_df.sparkSession, path)


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by ``overwrite_text_log``."""
    fields = F.split("value", "\t", 3)
    return spark.read.text(path, lineSep="\n").select(
        fields[0].cast("bigint").alias("conn_id"),
        fields[1].cast("bigint").alias("line_no"),
        fields[2].alias("line"),
    )


def format_live_log(fragments_df: DataFrame) -> DataFrame:
    """Format each message fragment from ``framing.split_messages`` as a tab-separated live log line."""
    return fragments_df.select(F.concat_ws("\t", *_LIVE_LOG_FIELDS).alias("value"))


def read_live_log(spark: SparkSession, path: str) -> DataFrame:
    """Parse a directory of ``format_live_log`` output back into message fragments."""
    fields = F.split("value", "\t", len(_LIVE_LOG_FIELDS))
    columns = (
        fields[index].cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(_LIVE_LOG_FIELDS.items())
    )
    return spark.read.text(path, lineSep="\n").select(*columns)


def overwrite_json_changes(changes_df: DataFrame, target: str, name: str) -> DataFrame:
    """Write change events as JSON Lines, preserving nulls and microseconds, and read them back."""
    path = f"{target}/{name}"
    changes_df.write.mode("overwrite").options(**LOSSLESS_JSON_OPTIONS).json(path)
    return read_json_changes(changes_df.sparkSession, path)


def read_json_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by ``overwrite_json_changes``, failing on any malformed record."""
    return spark.read.schema(SCHEMAS["change_events"]).json(path, mode="FAILFAST")
