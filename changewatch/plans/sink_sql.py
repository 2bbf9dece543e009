"""DuckDB reference queries for the ``sink`` jobs."""

DISTINCT_CALLS = (
    "SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM change_events"
)

CELL_TEXT = """
'Key:' || row_key || '|Family:' || family || '|Qualifier:' || qualifier || '|Value:' || value
    || '|Timestamp:' || ts_ms || '|'
"""

LISTED_CELLS = f"""
SELECT change_id, conn_id, ts, op, (place - 1)::INT AS cell_no, cell.*,
       cell.row_key || cell.family || cell.qualifier || cell.value || cell.ts_ms IS NOT NULL AS is_complete
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM ({DISTINCT_CALLS}))
"""

RENDERED_CALLS = f"""
WITH bodies AS (
    SELECT change_id, bool_and(is_complete) AS is_complete,
           string_agg({CELL_TEXT}, '' ORDER BY family, qualifier, ts_ms DESC, cell_no) AS body
    FROM ({LISTED_CELLS}) GROUP BY change_id
), rendered AS (
    SELECT change_id, conn_id, ts, op,
           CASE op
               WHEN 'update' THEN if(is_complete IS FALSE, NULL, 'update:=|' || coalesce(body, '') || chr(10))
               WHEN 'delete' THEN 'delete: ' || k
               WHEN 'deleteColumnFamily' THEN 'deleteColumnFamily: ' || k || ' ' || f
               WHEN 'deleteColumn' THEN 'deleteColumn: ' || k || ' ' || f || ' ' || q
               WHEN 'compare' THEN 'compare: ' || k
               WHEN 'flush' THEN 'flush'
               WHEN 'close' THEN 'close: '
           END AS msg,
           if(op = 'compare', true, NULL) AS reply
    FROM (
        SELECT *, coalesce(row_key, 'null') AS k, coalesce(family, 'null') AS f, coalesce(qualifier, 'null') AS q
        FROM ({DISTINCT_CALLS})
    ) LEFT JOIN bodies USING (change_id)
)
SELECT * FROM rendered WHERE msg IS NOT NULL
"""

SENT_MESSAGES = f"SELECT conn_id, change_id AS seq, ts, msg FROM ({RENDERED_CALLS})"

ENCODED_CHANGES = f"SELECT change_id, conn_id, op, msg, reply FROM ({RENDERED_CALLS})"

ENCODED_MARKERS = f"SELECT change_id, conn_id, op, msg FROM ({RENDERED_CALLS}) WHERE op NOT IN ('update', 'compare')"

ENCODED_COMPARES = f"SELECT change_id, conn_id, msg, reply FROM ({RENDERED_CALLS}) WHERE op = 'compare'"

BOOTSTRAP_MESSAGES = rf"""
WITH newest AS (
    SELECT * FROM source_cells
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC) = 1
)
SELECT row_key, 'update:=|' || string_agg({CELL_TEXT}, '' ORDER BY family, qualifier) || chr(10) AS msg,
       count(*) AS cell_count, strlen(msg) AS msg_bytes,
       NOT bool_or(regexp_matches(row_key || family || qualifier || value, '[|\r\n]')) AS is_safe
FROM newest GROUP BY row_key
"""


def text_lines(texts_sql: str) -> str:
    """Return SQL that splits each ``(conn_id, text)`` row into ``(conn_id, line_no, line)`` rows."""
    return rf"""
    SELECT conn_id, place - 1 AS line_no, line
    FROM (
        SELECT conn_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place, len(pieces) AS places
        FROM (SELECT conn_id, regexp_split_to_array(text, '\r\n|\r|\n') AS pieces FROM ({texts_sql}))
    )
    WHERE place < places OR line <> ''
    """


SINK_LOG_LINES = text_lines(f"""
SELECT conn_id, coalesce('connected to host:port ' || sink_host || ':' || sink_port, '') || sent AS text
FROM (SELECT conn_id, string_agg(msg, '' ORDER BY seq) AS sent FROM ({SENT_MESSAGES}) GROUP BY conn_id)
LEFT JOIN sink_connections USING (conn_id) LEFT JOIN gateways USING (gateway_id)
""")

UNSAFE_FIELDS = rf"""
WITH calls AS ({DISTINCT_CALLS}), written AS (SELECT * FROM ({LISTED_CELLS}) WHERE op = 'update'),
printed (change_id, op, field_name, text) AS (
    SELECT change_id, op, unnest(['row_key', 'family', 'qualifier', 'value']),
           unnest([row_key, family, qualifier, value])
    FROM written
    UNION ALL SELECT change_id, op, 'row_key', row_key FROM calls
        WHERE op IN ('delete', 'compare', 'deleteColumnFamily', 'deleteColumn')
    UNION ALL SELECT change_id, op, 'family', family FROM calls WHERE op IN ('deleteColumnFamily', 'deleteColumn')
    UNION ALL SELECT change_id, op, 'qualifier', qualifier FROM calls WHERE op = 'deleteColumn'
), found AS (
    SELECT *, 'line_break' AS hazard FROM printed WHERE regexp_matches(text, '[\r\n]')
    UNION ALL SELECT *, 'pipe' FROM printed WHERE op = 'update' AND contains(text, '|')
    UNION ALL SELECT *, 'space' FROM printed WHERE op IN ('deleteColumnFamily', 'deleteColumn') AND contains(text, ' ')
    UNION ALL SELECT *, 'missing' FROM printed WHERE text IS NULL
)
SELECT change_id, field_name, hazard, op, count(*) AS hits FROM found GROUP BY ALL
"""
