"""DuckDB reference queries for the ``replicas`` jobs, using the default settings."""

from changewatch.plans.sink_sql import CELL_TEXT

_IS_CURRENT = """
row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC, value DESC NULLS LAST) = 1
"""
_SOURCE = f"SELECT * FROM source_cells QUALIFY {_IS_CURRENT}"
_REPLICA = f"SELECT * FROM replica_cells QUALIFY {_IS_CURRENT}"

REPLICA_DIFFERENCES = f"""
SELECT row_key, family, qualifier,
       CASE
           WHEN r.ts_ms IS NULL THEN 'missing' WHEN s.ts_ms IS NULL THEN 'extra'
           WHEN r.ts_ms < s.ts_ms THEN 'stale' WHEN r.ts_ms > s.ts_ms THEN 'ahead' ELSE 'different'
       END AS status,
       s.value AS source_value, s.ts_ms AS source_ts_ms, r.value AS replica_value, r.ts_ms AS replica_ts_ms
FROM ({_SOURCE}) AS s FULL JOIN ({_REPLICA}) AS r USING (row_key, family, qualifier)
WHERE s.ts_ms IS DISTINCT FROM r.ts_ms OR s.value IS DISTINCT FROM r.value
"""

REPAIR_MESSAGES = f"""
WITH drifted AS (
    SELECT *, source_value AS value, source_ts_ms AS ts_ms FROM ({REPLICA_DIFFERENCES})
), messages (row_key, kind, family, qualifier, msg) AS (
    SELECT row_key, 0, NULL, NULL, 'delete: ' || row_key FROM replica_cells ANTI JOIN source_cells USING (row_key)
    UNION
    SELECT row_key, 1, family, NULL, 'deleteColumnFamily: ' || row_key || ' ' || family
    FROM replica_cells ANTI JOIN source_cells USING (row_key, family)
    WHERE row_key IN (SELECT row_key FROM source_cells)
    UNION
    SELECT row_key, 2, family, qualifier, 'deleteColumn: ' || row_key || ' ' || family || ' ' || qualifier
    FROM drifted SEMI JOIN source_cells USING (row_key, family) WHERE status <> 'missing'
    UNION
    SELECT row_key, 3, NULL, NULL, 'update:=|' || string_agg({CELL_TEXT}, '' ORDER BY family, qualifier) || chr(10)
    FROM drifted WHERE status <> 'extra' GROUP BY row_key
)
SELECT row_key, (row_number() OVER (PARTITION BY row_key ORDER BY kind, family, qualifier) - 1)::INT AS step, msg
FROM messages
"""

# Expected result of the digest comparison in ``range_checksums``.
RANGE_AGREEMENT = f"""
SELECT substr(row_key, 1, 6) AS key_range, count(s.ts_ms) AS source_count, count(r.ts_ms) AS replica_count,
       bool_and(s.ts_ms IS NOT DISTINCT FROM r.ts_ms AND s.value IS NOT DISTINCT FROM r.value) AS in_sync
FROM ({_SOURCE}) AS s FULL JOIN ({_REPLICA}) AS r USING (row_key, family, qualifier) GROUP BY key_range
"""

RETAINED_VERSIONS = """
SELECT row_key, family, qualifier, ts_ms, value, version_no
FROM (
    SELECT row_key, family, qualifier, ts_ms, max(value) AS value,
           row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC) AS version_no
    FROM replica_cells GROUP BY row_key, family, qualifier, ts_ms
) LEFT JOIN column_families USING (family)
WHERE coalesce(version_no <= max_versions, true)
  AND coalesce(ts_ms >= 1738626600000 - ttl_seconds::HUGEINT * 1000, true)
"""

TYPED_ROWS = rf"""
WITH judged AS (
    SELECT *, CASE
        WHEN (family, qualifier) IN (('meter', 'temp'), ('trade', 'total'))
            THEN regexp_full_match(value, '-?[0-9]{{1,15}}(\.[0-9][0-9]?)?')
        WHEN (family, qualifier) = ('tally', 'logins') THEN regexp_full_match(value, '-?[0-9]{{1,15}}')
    END AS fits
    FROM ({_REPLICA})
)
SELECT row_key,
       (max(value) FILTER (family = 'meter' AND qualifier = 'temp' AND fits))::DECIMAL(18, 2) AS meter_temp,
       (max(value) FILTER (family = 'trade' AND qualifier = 'total' AND fits))::DECIMAL(18, 2) AS trade_total,
       (max(value) FILTER (family = 'tally' AND qualifier = 'logins' AND fits))::BIGINT AS tally_logins,
       max(value) FILTER (family = 'status' AND qualifier = 'mode') AS status_mode,
       max(value) FILTER (family = 'log' AND qualifier = 'msg') AS log_msg,
       (count(*) FILTER (NOT fits))::INT AS bad_values, count(*) AS column_count, max(ts_ms) AS updated_ms
FROM judged GROUP BY row_key
"""
