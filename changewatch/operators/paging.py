"""Top-N rows per tick, for console output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.ticks import period_end
from changewatch.sources.console import ROWS_PER_TICK

BATCH_INTERVAL_MS = 5_000


def with_batch_end(lines: DataFrame, batch_interval_ms: int) -> DataFrame:
    """Add ``batch_end``, the end of the epoch-aligned batch interval that contains ``ts``."""
    return lines.withColumn("batch_end", period_end(F.col("ts"), batch_interval_ms))


def get_first_page(
    df: DataFrame, tick_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each tick's first page by ``order_by``, with a 1-based rank ``place`` and a ``has_more`` flag.

    Spark limits each task to one page plus one row per tick before the shuffle, so a high-volume tick is
    never sent to a single task in full.
    """
    tick_window = Window.partitionBy(tick_col)
    return (
        df.withColumn("place", F.row_number().over(tick_window.orderBy(*order_by)))
        .filter(F.col("place") <= ROWS_PER_TICK + 1)
        .withColumn("has_more", F.max("place").over(tick_window) > ROWS_PER_TICK)
        .filter(F.col("place") <= ROWS_PER_TICK)
    )


def build_tail_pages(batched_lines: DataFrame) -> DataFrame:
    """Return the first page of lines for each ``batch_end``, in arrival order."""
    page = get_first_page(batched_lines, "batch_end", ["line_id"])
    return page.select("batch_end", "place", "line_id", "line", "has_more")


def build_connection_pages(batched_lines: DataFrame) -> DataFrame:
    """Return the first page of connection lines for each ``batch_end``, with the batch's line count."""
    batch_sizes = batched_lines.groupBy("batch_end").agg(
        F.count("*").alias("batch_lines")
    )
    page = get_first_page(batched_lines, "batch_end", ["ts", "conn_id"])
    return page.join(batch_sizes, "batch_end").select(
        "batch_end", "place", "conn_id", "line", "batch_lines"
    )
