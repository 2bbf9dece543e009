"""Wire format parsing. The format has no escaping, so only unambiguous text is accepted."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewatch.functions import calls, wire

MARKER_TAG_PATTERN = "|".join(wire.MARKER_TAGS.values())
_FIELD = r"[^|]*+"
_BANNER = rf"\A{wire.BANNER_TAG}([A-Za-z0-9.-]+:[0-9]+)"


def _cell_pattern(field: str = _FIELD) -> str:
    return wire.CELL_FORMAT.replace("|", r"\|").format(
        **dict.fromkeys(calls.TEXT_FIELDS, field), ts_ms="[0-9]{1,18}"
    )


def update_pattern(field: str = _FIELD) -> str:
    """Return a regex matching the update tag followed by complete cells.

    The possessive quantifier keeps stack usage constant regardless of the number of cells.
    """
    return f"{re.escape(wire.UPDATE_TAG)}(?:{_cell_pattern(field)})*+"


def extract_update(line: Column) -> Column:
    """Return the substring starting at the line's first update tag, or null if there is none."""
    start = F.instr(line, wire.UPDATE_TAG)
    return F.when(start > 0, F.substr(line, start))


def is_sound(update: Column, ending: str = "") -> Column:
    """Return whether ``update`` is well-formed: the tag, complete cells with no extra pipes, then only ``ending``."""
    return update.rlike(rf"\A{update_pattern()}{ending}\z")


def split_cells(update: Column) -> Column:
    """Split a well-formed update into an array of cell strings."""
    return F.regexp_extract_all(update, F.lit(_cell_pattern()), 0)


def parse_cell_fields(cell_text: Column) -> dict[str, Column]:
    """Parse one cell of a well-formed update into typed columns, keyed by field name."""
    parts = F.split(cell_text, r"\|")
    labels = re.findall(r"(\w+:)\{(\w+)\}", wire.CELL_FORMAT)
    fields = {
        name: F.substr(parts[i], F.lit(len(label) + 1))
        for i, (label, name) in enumerate(labels)
    }
    return {**fields, "ts_ms": fields["ts_ms"].cast("bigint")}


def first_row_key(line: Column) -> Column:
    """Return the row key of the line's first cell, even in a malformed update; null if missing or truncated."""
    pattern = rf"{re.escape(wire.UPDATE_TAG)}Key:({_FIELD})\|"
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def extract_op(record: Column) -> Column:
    """Return the op identified by the leading tag of ``record``, or null if no tag matches."""
    tags = {calls.UPDATE: wire.UPDATE_TAG, **wire.MARKER_TAGS}
    return F.coalesce(*(F.when(record.startswith(tag), op) for op, tag in tags.items()))


def glued_records(line: Column) -> Column:
    """Split concatenated records before each marker tag that precedes the line's update, leaving the update intact."""
    markers = F.split(
        F.substring_index(line, wire.UPDATE_TAG, 1), f"(?={MARKER_TAG_PATTERN})"
    )
    update = F.array(F.coalesce(extract_update(line), F.lit("")))
    return F.array_remove(F.concat(markers, update), "")


def line_kind(line: Column) -> Column:
    """Classify a received line as ``missing``, ``clean``, ``glued``, ``broken``, ``markers`` or ``other``."""
    return (
        F.when(line.isNull(), "missing")
        .when(
            is_sound(extract_update(line)),
            F.when(line.startswith(wire.UPDATE_TAG), "clean").otherwise("glued"),
        )
        .when(line.contains(wire.UPDATE_TAG), "broken")
        .when(extract_op(line).isNotNull(), "markers")
        .otherwise("other")
    )


def is_valid_message(msg: Column) -> Column:
    """Return whether ``msg`` is exactly one complete record of any type; false for null."""
    any_marker_pattern = "|".join(_marker_pattern(op) for op in wire.MARKER_FORMATS)
    return msg.isNotNull() & (
        is_sound(msg, wire.UPDATE_END) | msg.rlike(any_marker_pattern)
    )


def extract_marker_field(msg: Column, field: str) -> Column:
    """Extract ``field`` from a complete marker, or return null if its op has no such field."""
    return F.coalesce(
        *(
            F.when(
                msg.startswith(wire.MARKER_TAGS[op]),
                F.regexp_extract(msg, _marker_pattern(op), fields.index(field) + 1),
            )
            for op, fields in calls.FIELDS_BY_OP.items()
            if field in fields
        )
    )


def extract_banner_sink(body: Column) -> Column:
    """Return the ``host:port`` from the banner at the start of a log, or null if there is none."""
    return F.nullif(F.regexp_extract(body, _BANNER, 1), F.lit(""))


def strip_banner(body: Column) -> Column:
    return F.regexp_replace(body, _BANNER, "")


def _marker_pattern(op: str) -> str:
    """Return a regex matching a complete marker.

    Only row keys are assumed to contain spaces, so fields are split from the right.
    """
    pattern = wire.MARKER_FORMATS[op].format(
        row_key="((?s:.*))", family="([^ ]*+)", qualifier="([^ ]*+)"
    )
    return rf"\A{pattern}\z"
