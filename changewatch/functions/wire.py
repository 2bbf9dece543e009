"""Wire format serialization: the text that the sink writes for each call.

Nothing is escaped and only updates end in a line feed, so the other records ("markers") are concatenated with
whatever follows them on the connection.
"""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewatch.functions import calls

# Wire format tags and templates.
UPDATE_TAG = "update:=|"
CELL_FORMAT = "Key:{row_key}|Family:{family}|Qualifier:{qualifier}|Value:{value}|Timestamp:{ts_ms}|"
UPDATE_END = "\n"
MARKER_FORMATS = {
    calls.DELETE_ROW: "delete: {row_key}",
    calls.DELETE_FAMILY: "deleteColumnFamily: {row_key} {family}",
    calls.DELETE_COLUMN: "deleteColumn: {row_key} {family} {qualifier}",
    calls.COMPARE: "compare: {row_key}",
    calls.FLUSH: "flush",
    calls.CLOSE: "close: ",
}
BANNER_FORMAT = "connected to host:port {sink_host}:{sink_port}"

MARKER_TAGS = {op: text.partition("{")[0] for op, text in MARKER_FORMATS.items()}
BANNER_TAG = BANNER_FORMAT.partition("{")[0]


def render_template(template: str, get_field: Callable[[str], Column]) -> Column:
    """Replace each ``{name}`` in ``template`` with ``get_field(name)``. The result is null if any field is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(get_field(name).cast("string"))
    return F.concat(*parts)


def update_message(sortable_cells: Column) -> Column:
    """Build an update message from an array of structs with sort keys first, then the serialized cell as ``text``."""
    return F.concat_ws(
        "", F.lit(UPDATE_TAG), F.sort_array(sortable_cells)["text"], F.lit(UPDATE_END)
    )


def descending_version_key(ts_ms: Column) -> Column:
    """Return a sort key that orders versions newest first. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not(ts_ms).alias("age")


def marker_message() -> Column:
    """Serialize a non-update call. Null fields are written as ``null``."""
    return F.coalesce(
        *(
            F.when(
                calls.op_in(op),
                render_template(template, lambda name: F.coalesce(name, F.lit("null"))),
            )
            for op, template in MARKER_FORMATS.items()
        )
    )


def call_message() -> Column:
    """Serialize any call. Cells are sorted by family, qualifier, descending timestamp, then array position."""

    def to_sortable_cell(cell: Column, position: Column) -> Column:
        text = render_template(CELL_FORMAT, cell.getField).alias("text")
        return F.struct(
            cell["family"],
            cell["qualifier"],
            descending_version_key(cell["ts_ms"]),
            position,
            text,
        )

    update = update_message(F.transform("cells", to_sortable_cell))
    return F.when(calls.op_in(calls.UPDATE), update).otherwise(marker_message())


def aggregate_update_message() -> Column:
    """Aggregate a table row's cells into its update message. Expects one input row per family and qualifier."""
    text = render_template(CELL_FORMAT, F.col).alias("text")
    return update_message(F.collect_list(F.struct("family", "qualifier", text)))


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF, CR or CRLF. The last element is the text after the final line break and may be empty."""
    return F.split(_normalize_line_breaks(text), "\n")


def text_lines(text: Column) -> Column:
    """Return the lines of a complete text, including empty lines and any non-empty unterminated final line."""
    without_last_break = F.regexp_replace(_normalize_line_breaks(text), r"\n\z", "")
    return F.when(text != "", F.split(without_last_break, "\n")).otherwise(F.array())


def _normalize_line_breaks(text: Column) -> Column:
    """Normalize line breaks to LF. This is several times faster than matching LF, CR and CRLF with a regex."""
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
