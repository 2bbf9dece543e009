"""Streaming ingestion of plain text files.

A socket cannot be replayed after a failure, so a listener outside Spark writes the data to a landing directory. Files
must be moved there once complete; names that start with a dot or an underscore mark in-progress files.
"""

import logging
import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch.operators import paging
from changewatch.sources.commits import AppendTable, UpsertTable
from changewatch.sources.folders import materialize
from changewatch.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS, SCHEMAS
from changewatch.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob
from changewatch.streaming.state import INITIAL_COMMIT, MicroBatch
from changewatch.streaming.tail import PAGE_KEY, update_pages

logger = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_READ_FAILURE_PATTERN = re.compile(r"FAILED_READ_FILE|PATH_NOT_FOUND")
_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")
_ARRIVAL_ORDER = ["ts", "conn_id", "file"]


def stream_text_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest the text files in the ``source`` directory, assign each line a unique id, and tail the lines.

    Files may have any name and size. They are split on LF, CR or CRLF and written to ``feed_lines.parquet``, so
    ``target`` can be the source of the tail and watch jobs; a byte order mark is dropped. Arrival time defaults to the
    file's modification time, and the gateway and connection to null. The file name can override these, with the time
    in epoch microseconds, as in ``gateway-3.conn-17.at-1738627200000000.log``.

    The first ten lines of each batch interval are printed and stored in ``shown_lines``. Unreadable files and files
    with invalid UTF-8 bytes, which are replaced with U+FFFD, are logged and listed in ``faulty_files``.
    """
    job = StreamJob(
        spark, source, target, pace, batch_interval_ms=pace.batch_interval_ms
    )
    origin_fields = "file STRING, conn_id BIGINT, line_no BIGINT"
    line_table = AppendTable(
        job.path("feed_lines.parquet"), f"{SCHEMAS['feed_lines']}, {origin_fields}"
    )
    file_table = AppendTable(
        job.path("files"), "file STRING, first_line_id BIGINT, line_count BIGINT"
    )
    error_table = AppendTable(job.path("faulty_files"), "file STRING, reason STRING")
    page_schema = f"batch_end TIMESTAMP, place INT, line_id BIGINT, ts TIMESTAMP, {origin_fields}, line STRING, has_more BOOLEAN"
    page_table = UpsertTable(job.path("shown_lines"), page_schema, PAGE_KEY)

    def process_batch(batch: MicroBatch) -> None:
        # Collecting is safe: Spark has already listed these paths and holds them for the micro-batch.
        raw_lines, unreadable_paths = _try_read_files(
            batch.spark, [row.path for row in batch.rows.collect()]
        )
        errors = batch.spark.createDataFrame(
            [(path, "unreadable") for path in unreadable_paths],
            "file STRING, reason STRING",
        )
        if raw_lines is not None:
            (next_id,) = (
                batch.stored(file_table)
                .agg(F.max(F.col("first_line_id") + F.col("line_count")))
                .first()
            )
            splits = batch.cache(_compute_split_offsets(raw_lines, next_id or 0))
            line_table.append(_assign_line_ids(raw_lines, splits), batch.commit)
            file_aggs = [
                F.min("first_line_id").alias("first_line_id"),
                F.sum("line_count").alias("line_count"),
            ]
            file_table.append(splits.groupBy("file").agg(*file_aggs), batch.commit)
            errors = errors.union(
                splits.filter(~F.col("is_utf8"))
                .select("file", F.lit("not_utf8"))
                .distinct()
            )
            update_pages(
                job,
                batch,
                page_table,
                batch.written(line_table),
                [*_ARRIVAL_ORDER, "line_no"],
            )
        error_table.append(errors, batch.commit)
        if error_count := batch.written(error_table).count():
            logger.warning(
                "%d file(s) could not be read in full; see %s",
                error_count,
                error_table.path,
            )

    # Write an empty initial partition so that downstream jobs can start before any line has arrived.
    line_table.append(line_table.read(spark, before=INITIAL_COMMIT), INITIAL_COMMIT)
    listing = spark.readStream.load(
        source,
        "binaryFile",
        _FILE_LISTING_SCHEMA,
        **UNLIMITED_FILE_AGE_OPTIONS,
        **pace.source_options(),
    )
    job.process(listing.select("path"), process_batch)
    shown_flags = page_table.read(spark).select("line_id", F.lit(True).alias("shown"))
    flagged_lines = paging.with_batch_end(
        line_table.read(spark), pace.batch_interval_ms
    ).join(shown_flags, "line_id", "left")
    return flagged_lines.select(
        "conn_id", "line_no", "line", "line_id", "batch_end", "shown"
    ).fillna(False, ["shown"])


def capture_socket_text(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest raw socket text into ``wire_messages``, so that ``target`` can be the source of other jobs.

    Each file in ``source`` is named ``<conn_id>-<seq>.txt`` and holds one message: any chunk of its connection's text
    that fits in a task. Files with other names cannot be mapped to a connection and are listed in ``faulty_files``.
    """
    job = StreamJob(spark, source, target, pace)
    files = spark.readStream.options(
        **UNLIMITED_FILE_AGE_OPTIONS, **pace.source_options()
    ).text(source, wholetext=True)
    file_name = F.col("_metadata.file_name")
    is_numbered = file_name.rlike(r"\A[0-9]{1,18}-[0-9]{1,18}\.txt\z")
    name_parts = F.split(file_name, "[-.]")
    parsed_files = files.select(
        "value",
        "_metadata.*",
        is_numbered.alias("is_numbered"),
        name_parts.alias("numbers"),
    )
    misnamed_files = parsed_files.filter(~F.col("is_numbered")).select(
        F.col("file_path").alias("file"), F.lit("misnamed").alias("reason")
    )
    messages = parsed_files.filter("is_numbered").select(
        F.col("numbers")[0].cast("bigint").alias("conn_id"),
        F.col("numbers")[1].cast("bigint").alias("seq"),
        F.col("file_modification_time").alias("ts"),
        F.col("value").alias("msg"),
    )
    return job.land(
        messages,
        "wire_messages.parquet",
        beside=[job.to_files(misnamed_files, "faulty_files")],
    )


def _try_read_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame | None, list[str]]:
    """Return the materialized lines of readable files (or None) and the unreadable paths, isolated by bisection."""
    if not paths:
        return None, []
    try:
        return materialize(_read_file_lines(spark, paths), "text-lines"), []
    except (PySparkException, Py4JJavaError) as error:
        if not _READ_FAILURE_PATTERN.search(str(error)):
            raise
    if len(paths) == 1:
        return None, list(paths)
    left, left_unreadable = _try_read_files(spark, paths[: len(paths) // 2])
    right, right_unreadable = _try_read_files(spark, paths[len(paths) // 2 :])
    return (
        left.union(right) if left and right else left or right
    ), left_unreadable + right_unreadable


def _read_file_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as one row per line. Large files are read in splits, and ``serial`` is consecutive within a split."""

    def extract_from_file_name(label: str) -> Column:
        pattern = rf"(?:\A|[._]){label}-(-?[0-9]+)(?:\z|[._])"
        return F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("bigint")

    return spark.read.text(
        [_GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path) for path in paths]
    ).select(
        F.coalesce(
            F.timestamp_micros(extract_from_file_name("at")),
            "_metadata.file_modification_time",
        ).alias("ts"),
        extract_from_file_name("conn").alias("conn_id"),
        extract_from_file_name("gateway").alias("gateway_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.make_valid_utf8("value").alias("line"),
        F.is_valid_utf8("value").alias("is_utf8"),
    )


def _compute_split_offsets(raw_lines: DataFrame, next_id: int) -> DataFrame:
    """Return one row per split with its first line number and first line id. Ids are assigned in arrival order."""
    splits = raw_lines.groupBy(*_ARRIVAL_ORDER, "split").agg(
        F.min("serial").alias("first_serial"),
        F.count("*").alias("line_count"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    batch_window = Window.orderBy(*_ARRIVAL_ORDER, "split")
    first_line_no, first_line_id = (
        F.sum("line_count").over(window) - F.col("line_count")
        for window in (file_window, batch_window)
    )
    return splits.withColumns(
        {"first_line_no": first_line_no, "first_line_id": first_line_id + next_id}
    )


def _assign_line_ids(raw_lines: DataFrame, splits: DataFrame) -> DataFrame:
    split_offsets = splits.select(
        "file", "split", "first_serial", "first_line_no", "first_line_id"
    )
    index_in_split = F.col("serial") - F.col("first_serial")
    return raw_lines.join(split_offsets, ["file", "split"]).withColumns(
        {
            "line_id": F.col("first_line_id") + index_in_split,
            "line_no": F.col("first_line_no") + index_in_split,
            "sent_at": F.lit(None).cast("timestamp"),
        }
    )
