"""Helpers for building Parquet sources from Python rows and comparing results against DuckDB."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from changewatch.operators.skew import HOT_KEY_ROWS_SETTING

# Exercise large-table code paths on small inputs by lowering the hot key threshold and disabling auto-broadcast.
# The time zone has a fractional-hour offset, to verify that results do not depend on the session time zone.
CLUSTER_LIKE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
BYTES = pa.binary()
TIME = pa.timestamp("us", "UTC")
CELLS_TYPE = pa.list_(
    pa.struct(
        {"family": TEXT, "qualifier": TEXT, "row_key": TEXT, "value": TEXT, "ts_ms": ID}
    )
)
CELL_KEY_FIELDS = {"row_key": TEXT, "family": TEXT, "qualifier": TEXT}

TABLE_SCHEMAS = {
    "change_events": {
        "change_id": ID,
        "conn_id": ID,
        "call_no": ID,
        "ts": TIME,
        "op": TEXT,
        **CELL_KEY_FIELDS,
        "cells": CELLS_TYPE,
    },
    "raw_cells": {
        "update_id": ID,
        **dict.fromkeys([*CELL_KEY_FIELDS, "value"], BYTES),
        "ts_ms": ID,
    },
    "wire_messages": {"conn_id": ID, "seq": ID, "ts": TIME, "msg": TEXT},
    "sink_logs": {"conn_id": ID, "collected_at": TIME, "body": TEXT},
    "feed_lines": {
        "line_id": ID,
        "ts": TIME,
        "sent_at": TIME,
        "gateway_id": ID,
        "line": TEXT,
    },
    "line_labels": {"line_id": ID, "is_incident": pa.bool_()},
    "source_cells": {**CELL_KEY_FIELDS, "value": TEXT, "ts_ms": ID},
    "replica_cells": {**CELL_KEY_FIELDS, "value": TEXT, "ts_ms": ID},
    "sink_connections": {
        "conn_id": ID,
        "gateway_id": ID,
        "opened_at": TIME,
        "closed_at": TIME,
        "resumes_conn_id": ID,
    },
    "gateways": {"gateway_id": ID, "site": TEXT, "sink_host": TEXT, "sink_port": INT},
    "column_families": {"family": TEXT, "max_versions": INT, "ttl_seconds": ID},
    "watch_rules": dict.fromkeys(
        ["rule_id", "window_ms", "slide_ms", "phase_ms", "threshold", "gateway_id"], ID
    ),
}

BASE_TIME = datetime(2025, 2, 4, tzinfo=UTC)


def second(offset):
    """Return the timestamp ``offset`` seconds after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=offset)


def line(line_id, offset_seconds, text, gateway_id=1):
    return (line_id, second(offset_seconds), second(offset_seconds), gateway_id, text)


def cell(row_key, family, qualifier, value, ts_ms):
    return {
        "row_key": row_key,
        "family": family,
        "qualifier": qualifier,
        "value": value,
        "ts_ms": ts_ms,
    }


def make_change_event(
    change_id, op, row_key=None, family=None, qualifier=None, cells=None, conn_id=1
):
    return (
        change_id,
        conn_id,
        change_id,
        second(change_id),
        op,
        row_key,
        family,
        qualifier,
        cells,
    )


def format_update(*cells):
    """Serialize ``(row_key, family, qualifier, value, ts_ms)`` cells as an update with no trailing newline."""
    encoded_cells = (
        "Key:{}|Family:{}|Qualifier:{}|Value:{}|Timestamp:{}|".format(*fields)
        for fields in cells
    )
    return "update:=|" + "".join(encoded_cells)


def append_parquet_file(source, table, table_rows):
    """Append row tuples to a table as a single new Parquet file."""
    folder = Path(source, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[table], row, strict=True)) for row in table_rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table])),
        folder / f"{uuid.uuid4().hex}.parquet",
    )


def write_source(folder, **tables):
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def remove_last_commit(target):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(target).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            entry.unlink()


def _to_comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def _to_tuples(table):
    return [_to_comparable(record) for record in table.to_pylist()]


def rows(df, *columns):
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    records = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        records,
        key=lambda row: [(value is not None, _sort_key(value)) for value in row],
    )


def _sort_key(value):
    return repr(value) if isinstance(value, tuple) else value


def _run_sql(sql, source):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(source, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql, source):
    return _to_tuples(_run_sql(sql, source))


def _sample_extra_rows(left, right):
    """Return up to 10 rows of the multiset difference (EXCEPT ALL) between two Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.register("one", left).register("other", right)
        return _to_tuples(
            pa.table(connection.sql("FROM one EXCEPT ALL FROM other LIMIT 10"))
        )


def assert_matches_sql(df, sql, source, may_be_empty=False):
    actual = df.toArrow()
    expected = _run_sql(sql, source)
    assert may_be_empty or expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert {
        "extra": _sample_extra_rows(actual, expected),
        "missing": _sample_extra_rows(expected, actual),
    } == {"extra": [], "missing": []}


def _get_column_types(table):
    """Return the Python type of each column's values, since DuckDB's implicit casts would hide type mismatches."""
    return [
        [type(value) for value in column.drop_null()[:1].to_pylist()]
        for column in table.columns
    ]
