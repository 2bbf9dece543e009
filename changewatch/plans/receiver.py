"""Receiver-side jobs that turn socket text into lines."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.operators import framing, paging, quality
from changewatch.sources.inputs import read_table


def frame_lines(spark: SparkSession, source: str) -> DataFrame:
    """Reassemble every line that a reader would see on each connection, including connections that never close."""
    return framing.frame_lines(read_table(spark, source, "wire_messages"))


def receive_first_line(spark: SparkSession, source: str) -> DataFrame:
    """Return the first line of each captured connection, which is the only line the receiver reads."""
    return framing.first_lines(read_table(spark, source, "wire_messages"))


def head_per_tick(
    spark: SparkSession,
    source: str,
    *,
    batch_interval_ms: int = paging.BATCH_INTERVAL_MS
) -> DataFrame:
    """Return the first ten lines of each batch interval of the stored feed, as the tail would have shown them."""
    return paging.build_tail_pages(
        paging.with_batch_end(
            read_table(spark, source, "feed_lines"), batch_interval_ms
        )
    )


def line_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count, per gateway and minute, the received lines that are clean, concatenated, malformed or unrecognized."""
    return quality.summarize_line_quality(read_table(spark, source, "feed_lines"))
