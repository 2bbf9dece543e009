"""DuckDB reference queries for the ``recovery`` jobs."""

from changewatch.plans.receiver_sql import (
    CELL_PATTERN,
    HAS_VALID_UPDATE,
    UPDATE_OF_LINE,
)
from changewatch.plans.sink_sql import text_lines

BANNER_PATTERN = "^connected to host:port ([A-Za-z0-9.-]+:[0-9]+)"

_CELL_PARTS = f"regexp_extract(cell, '{CELL_PATTERN}', ['row_key', 'family', 'qualifier', 'value', 'ts_ms'])"


def build_line_cells_sql(lines_sql: str, key_columns: str) -> str:
    """Return SQL that selects ``key_columns`` followed by the cells of each ``line`` with a valid update."""
    return f"""
    SELECT {key_columns}, (generate_subscripts(cells, 1) - 1)::INT AS cell_no, unnest(cells).row_key AS row_key,
           unnest(cells).family AS family, unnest(cells).qualifier AS qualifier, unnest(cells).value AS value,
           unnest(cells).ts_ms::BIGINT AS ts_ms
    FROM (
        SELECT *, [{_CELL_PARTS} FOR cell IN regexp_extract_all({UPDATE_OF_LINE}, '{CELL_PATTERN}')] AS cells
        FROM ({lines_sql}) WHERE {HAS_VALID_UPDATE}
    )
    """


DECODED_CELLS = build_line_cells_sql("SELECT * FROM feed_lines", "line_id")

RECOVERED_CELLS = f"""
SELECT cells.*, nullif(regexp_extract(body, '{BANNER_PATTERN}', 1), '') AS sink
FROM ({build_line_cells_sql(text_lines("SELECT conn_id, body AS text FROM sink_logs"), "conn_id, line_no")}) AS cells
JOIN sink_logs USING (conn_id)
"""

DECODED_CALLS = rf"""
WITH tagged AS (
    SELECT conn_id, seq, msg, split_part(msg, ':', 1) AS op, string_split(msg, ' ')[2:] AS words
    FROM (SELECT DISTINCT * FROM wire_messages)
    WHERE msg IN ('flush', 'close: ') OR msg LIKE 'delete: %' OR msg LIKE 'compare: %'
       OR msg LIKE 'deleteColumnFamily: % %' OR msg LIKE 'deleteColumn: % % %'
       OR regexp_full_match(msg, 'update:=\|({CELL_PATTERN})*\n')
), listed AS (
    SELECT *, if(op = 'update', [
        {{'family': part.family, 'qualifier': part.qualifier, 'row_key': part.row_key, 'value': part.value,
          'ts_ms': part.ts_ms::BIGINT}}
        FOR part IN [{_CELL_PARTS} FOR cell IN regexp_extract_all(msg, '{CELL_PATTERN}')]
    ], NULL) AS cells
    FROM tagged
)
SELECT conn_id, seq, op,
       CASE
           WHEN op = 'update' THEN cells[1].row_key
           WHEN op IN ('delete', 'compare') THEN array_to_string(words, ' ')
           WHEN op = 'deleteColumnFamily' THEN array_to_string(words[:-2], ' ')
           WHEN op = 'deleteColumn' THEN array_to_string(words[:-3], ' ')
       END AS row_key,
       CASE op WHEN 'deleteColumnFamily' THEN words[-1] WHEN 'deleteColumn' THEN words[-2] END AS family,
       if(op = 'deleteColumn', words[-1], NULL) AS qualifier, cells
FROM listed
"""

CONCATENATED_RECORDS = r"""
WITH positions AS (
    SELECT line_id, line,
           unnest(generate_series(1, coalesce(nullif(strpos(line, 'update:=|'), 0), length(line)))) AS start
    FROM feed_lines
), starts AS (
    SELECT *, regexp_extract(
        substr(line, start, 20), '^(update:=\||(delete|deleteColumn|deleteColumnFamily|compare|close): |flush)'
    ) AS tag
    FROM positions WHERE start = 1 OR tag <> ''
)
SELECT line_id, (row_number() OVER in_line - 1)::INT AS record_no,
       if(tag = '', 'unknown', split_part(tag, ':', 1)) AS op,
       substr(line, start, lead(start, 1, length(line) + 1) OVER in_line - start) AS record_text
FROM starts WINDOW in_line AS (PARTITION BY line_id ORDER BY start)
"""
