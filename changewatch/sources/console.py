"""Console output for a stream: a few rows per tick, under a header with the tick's timestamp."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TICK = 10
_SEPARATOR = "-" * 43


def print_page(time_ms: int, values: Iterable[str | None], has_more: bool) -> None:
    """Print one page, ending with "..." if it is truncated."""
    lines = ["null" if value is None else value for value in values]
    print(
        "\n".join(
            [
                _SEPARATOR,
                f"Time: {time_ms} ms",
                _SEPARATOR,
                *lines,
                *(["..."] if has_more else []),
                "",
            ]
        )
    )


def print_pages(df: DataFrame, tick_col: str, text: Column, has_more: Column) -> None:
    """Print ``text`` for each row of ``df``, one page per tick, ordered by ``tick_col`` and ``place``.

    ``df`` must already be limited to one page per tick. Rows are fetched one partition at a time, so a
    large backlog of ticks is never loaded into driver memory at once.
    """
    pages_df = df.select(
        F.unix_millis(tick_col).alias("tick_ms"),
        "place",
        text.alias("text"),
        has_more.alias("has_more"),
    )
    for tick_ms, page_rows in groupby(
        pages_df.orderBy("tick_ms", "place").toLocalIterator(),
        key=lambda row: row.tick_ms,
    ):
        page = list(page_rows)
        print_page(tick_ms, (row.text for row in page), page[0].has_more)
