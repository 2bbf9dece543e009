"""DuckDB reference queries for the ``health`` jobs."""

from changewatch.plans.receiver_sql import FRAMED_LINES
from changewatch.plans.recovery_sql import BANNER_PATTERN
from changewatch.plans.sink_sql import DISTINCT_CALLS, LISTED_CELLS, text_lines

IS_DELETE = "op IN ('delete', 'deleteColumnFamily', 'deleteColumn')"
_IS_MUTATION = f"(op = 'update' OR {IS_DELETE})"
KEYED_MUTATIONS = (
    f"SELECT * FROM ({DISTINCT_CALLS}) WHERE {_IS_MUTATION} AND row_key IS NOT NULL"
)

CALL_GAPS = """
SELECT conn_id, lag(call_no, 1, -1) OVER (PARTITION BY conn_id ORDER BY call_no) + 1 AS first_missing,
       call_no - 1 AS last_missing, call_no - first_missing AS missing_calls, resumed_at
FROM (
    SELECT conn_id, call_no, make_timestamp(epoch_us(min(ts))) AS resumed_at
    FROM change_events WHERE call_no >= 0 GROUP BY conn_id, call_no
)
QUALIFY missing_calls > 0
"""

CONNECTION_SUMMARY = f"""
SELECT conn_id, gateway_id, site, count(*) AS calls, count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER ({IS_DELETE}) AS deletes,
       coalesce(sum(len(cells)) FILTER (op = 'update'), 0)::BIGINT AS cell_count,
       count(DISTINCT row_key) FILTER ({_IS_MUTATION}) AS rows_touched, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE arg_max(op, change_id) WHEN 'close' THEN 'closed' WHEN 'flush' THEN 'flushed' ELSE 'cut' END AS ending
FROM ({DISTINCT_CALLS}) LEFT JOIN sink_connections USING (conn_id) LEFT JOIN gateways USING (gateway_id)
GROUP BY conn_id, gateway_id, site
"""

FLUSH_BATCHES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (op IN ('flush', 'close')) OVER (
        PARTITION BY conn_id ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS batch_no
    FROM ({DISTINCT_CALLS})
), seals AS (
    SELECT conn_id, batch_no, op AS sealed_by, ts AS sealed_at FROM numbered WHERE op IN ('flush', 'close')
)
SELECT conn_id, batch_no, count(*) AS mutations, count(DISTINCT row_key) AS rows_touched,
       min(change_id) AS first_change_id, sealed_by, epoch_us(sealed_at) - epoch_us(min(ts)) AS wait_us
FROM numbered LEFT JOIN seals USING (conn_id, batch_no) WHERE {_IS_MUTATION}
GROUP BY conn_id, batch_no, sealed_by, sealed_at
"""

FIRST_LINE_LOSS = f"""
SELECT gateway_id, count(DISTINCT conn_id) AS conn_count, count(*) AS lines_sent,
       count(*) FILTER (line_no > 0) AS lines_lost,
       count(*) FILTER (line_no > 0 AND contains(line, 'update:=|')) AS updates_lost,
       sum(if(line_no > 0, strlen(line), 0))::BIGINT AS bytes_lost, lines_lost / lines_sent AS lost_share
FROM ({FRAMED_LINES}) LEFT JOIN sink_connections USING (conn_id) GROUP BY gateway_id
"""

_LOG_TEXTS = f"SELECT conn_id, regexp_replace(body, '{BANNER_PATTERN}', '') AS text FROM sink_logs"

LOG_AND_WIRE_AGREEMENT = f"""
WITH logged AS MATERIALIZED ({text_lines(_LOG_TEXTS)}), sent AS MATERIALIZED ({FRAMED_LINES}),
log_rest AS (SELECT conn_id, line FROM logged EXCEPT ALL SELECT conn_id, line FROM sent),
wire_rest AS (SELECT conn_id, line FROM sent EXCEPT ALL SELECT conn_id, line FROM logged),
differing AS (
    SELECT conn_id, line_no FROM logged FULL JOIN sent USING (conn_id, line_no)
    WHERE logged.line IS DISTINCT FROM sent.line
)
SELECT conn_id,
       (SELECT count(*) FROM logged WHERE conn_id = logs.conn_id) AS log_lines,
       (SELECT count(*) FROM sent WHERE conn_id = logs.conn_id) AS wire_lines,
       (SELECT count(*) FROM log_rest WHERE conn_id = logs.conn_id) AS only_log,
       (SELECT count(*) FROM wire_rest WHERE conn_id = logs.conn_id) AS only_wire,
       (SELECT min(line_no) FROM differing WHERE conn_id = logs.conn_id) AS first_diff
FROM sink_logs AS logs
"""

RECONNECT_CHAINS = """
WITH RECURSIVE chains (conn_id, root_conn_id, hops, chain_opened_at) AS (
    SELECT conn_id, conn_id, 0::BIGINT, make_timestamp(epoch_us(opened_at)) FROM sink_connections AS own
    WHERE NOT EXISTS (SELECT 1 FROM sink_connections WHERE conn_id = own.resumes_conn_id)
    UNION ALL
    SELECT later.conn_id, root_conn_id, hops + 1, chain_opened_at
    FROM chains JOIN sink_connections AS later ON later.resumes_conn_id = chains.conn_id
)
SELECT conn_id, gateway_id, root_conn_id, hops, chain_size, chain_opened_at
FROM sink_connections
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_conn_id) AS chain_size FROM chains) USING (conn_id)
"""

COLUMN_PROFILE = rf"""
SELECT family, qualifier, count(*) AS cell_count, count(DISTINCT row_key) AS row_count,
       count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value = '') AS empty_values,
       count(*) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS numeric_values,
       max(strlen(value)) AS max_bytes, min(ts) AS first_seen, count(exported) = 0 AS is_new
FROM ({LISTED_CELLS})
LEFT JOIN (SELECT DISTINCT family, qualifier, true AS exported FROM source_cells) USING (family, qualifier)
WHERE op = 'update' AND family IS NOT NULL AND qualifier IS NOT NULL GROUP BY family, qualifier
"""

SPLIT_POINTS = f"""
WITH ranked AS (
    SELECT row_key, row_number() OVER (ORDER BY row_key) AS place, count(*) OVER (PARTITION BY row_key) AS weight
    FROM ({KEYED_MUTATIONS})
)
SELECT split_no::INT AS split_no, row_key AS split_key, weight AS key_mutations
FROM range(1, 16) AS splits (split_no) JOIN ranked ON place = (split_no * (SELECT count(*) FROM ranked) + 15) // 16
"""

# The exact counts that ``approx_changed_rows`` estimates.
EXACT_CHANGED_ROWS = f"""
SELECT site, minute_start, count(*) AS mutations, count(DISTINCT row_key) AS changed_rows
FROM (
    SELECT coalesce(site, 'unknown') AS site, date_trunc('minute', ts) AS minute_start, row_key
    FROM ({KEYED_MUTATIONS}) LEFT JOIN sink_connections USING (conn_id) LEFT JOIN gateways USING (gateway_id)
)
GROUP BY CUBE (site, minute_start) HAVING count(*) > 0
"""

# All lag values underlying the percentiles of ``approx_replication_lag``.
EXACT_LAGS = f"""
SELECT gateway_id, minute_start, count(*) FILTER (lag NOT BETWEEN 0 AND 86400000) AS implausible,
       coalesce(list(lag::BIGINT ORDER BY lag) FILTER (lag BETWEEN 0 AND 86400000), []) AS lags
FROM (
    SELECT gateway_id, date_trunc('minute', ts) AS minute_start,
           least(greatest(epoch_us(ts) // 1000 - ts_ms::HUGEINT, -1), 86400001) AS lag
    FROM ({LISTED_CELLS}) LEFT JOIN sink_connections USING (conn_id) WHERE op = 'update' AND ts_ms IS NOT NULL
)
GROUP BY gateway_id, minute_start
"""
