"""DuckDB reference queries for the ``receiver`` jobs."""

LINES = """
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(sent_at)) AS sent_at) FROM feed_lines
"""

BATCH_END = "time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND"

CELL_PATTERN = r"Key:([^|]*)\|Family:([^|]*)\|Qualifier:([^|]*)\|Value:([^|]*)\|Timestamp:([0-9]{1,18})\|"
UPDATE_OF_LINE = (
    "if(contains(line, 'update:=|'), substr(line, strpos(line, 'update:=|')), NULL)"
)
HAS_VALID_UPDATE = (
    rf"regexp_full_match({UPDATE_OF_LINE}, 'update:=\|({CELL_PATTERN})*')"
)


def build_framed_lines_sql(messages_sql: str) -> str:
    """Return SQL that concatenates each connection's text, splits it into lines and maps them to messages by offset."""
    return rf"""
    WITH placed AS (
        SELECT *, sum(strlen(msg)) OVER (PARTITION BY conn_id ORDER BY seq) - strlen(msg) AS msg_start
        FROM (SELECT DISTINCT * FROM ({messages_sql}) WHERE msg <> '')
    ), texts AS (
        SELECT conn_id,
               regexp_extract_all(string_agg(msg, '' ORDER BY seq), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS pieces
        FROM placed GROUP BY conn_id
    ), cut AS (
        SELECT conn_id, line_no, rtrim(piece, chr(13) || chr(10)) AS line, line <> piece AS terminated,
               sum(strlen(piece)) OVER (PARTITION BY conn_id ORDER BY line_no) - strlen(piece) AS line_start
        FROM (SELECT conn_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS line_no FROM texts)
    )
    SELECT conn_id, line_no, line, terminated, min(seq) AS first_seq, make_timestamp(epoch_us(max(ts))) AS ts
    FROM cut JOIN placed USING (conn_id)
    WHERE msg_start <= line_start + strlen(line) AND msg_start + strlen(msg) > line_start
    GROUP BY conn_id, line_no, line, terminated
    """


FRAMED_LINES = build_framed_lines_sql("SELECT * FROM wire_messages")

FIRST_LINES = (
    f"SELECT conn_id, ts, line, terminated FROM ({FRAMED_LINES}) WHERE line_no = 0"
)

TAIL_PAGES = f"""
SELECT batch_end, (row_number() OVER (PARTITION BY batch_end ORDER BY line_id))::INT AS place, line_id, line,
       count(*) OVER (PARTITION BY batch_end) > 10 AS has_more
FROM (SELECT *, {BATCH_END} AS batch_end FROM ({LINES}))
QUALIFY place <= 10
"""

LINE_QUALITY = f"""
SELECT gateway_id, date_trunc('minute', ts) AS minute_start,
       CASE
           WHEN line IS NULL THEN 'missing'
           WHEN {HAS_VALID_UPDATE} THEN if(starts_with(line, 'update:=|'), 'clean', 'glued')
           WHEN contains(line, 'update:=|') THEN 'broken'
           WHEN regexp_matches(line, '^((delete|deleteColumn|deleteColumnFamily|compare|close): |flush)') THEN 'markers'
           ELSE 'other'
       END AS kind,
       count(*) AS line_count, sum(coalesce(strlen(line), 0))::BIGINT AS total_bytes
FROM ({LINES}) GROUP BY ALL
"""
