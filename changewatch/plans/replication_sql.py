"""DuckDB reference queries for the ``replication`` jobs, using the default snapshot timestamps."""

from changewatch.plans.sink_sql import DISTINCT_CALLS, LISTED_CELLS

_FEED_CTES = f"""
calls AS MATERIALIZED ({DISTINCT_CALLS}),
listed AS MATERIALIZED (SELECT * FROM ({LISTED_CELLS}) WHERE is_complete),
writes AS (SELECT * FROM listed WHERE op = 'update'),
deletes AS MATERIALIZED (
    SELECT op, row_key, if(op = 'delete', NULL, family) AS family,
           if(op = 'deleteColumn', qualifier, NULL) AS qualifier, change_id, ts
    FROM calls
    WHERE (op = 'delete' AND row_key IS NOT NULL)
       OR (op = 'deleteColumnFamily' AND row_key || calls.family IS NOT NULL)
       OR (op = 'deleteColumn' AND row_key || calls.family || calls.qualifier IS NOT NULL)
)
"""

# True when delete d applies to the column of cell version v and occurs after v.
_DELETE_COVERS_CELL = """
d.row_key = v.row_key AND (d.family IS NULL OR d.family = v.family)
    AND (d.qualifier IS NULL OR d.qualifier = v.qualifier) AND (v.change_id IS NULL OR d.change_id > v.change_id)
"""
_LATEST_VERSION_FIRST = (
    "v.ts_ms DESC, v.change_id DESC NULLS LAST, v.value DESC NULLS LAST"
)


def build_current_cells_sql(export_sql: str, cutoff_ts: str = "infinity") -> str:
    """Return SQL for the current cells after applying the changes before ``cutoff_ts`` to ``export_sql``."""
    return f"""
    WITH {_FEED_CTES}
    SELECT row_key, family, qualifier, value, ts_ms, change_id
    FROM (({export_sql}) UNION ALL BY NAME SELECT * FROM writes WHERE ts < TIMESTAMP '{cutoff_ts}') AS v
    WHERE NOT EXISTS (SELECT 1 FROM deletes AS d WHERE {_DELETE_COVERS_CELL} AND d.ts < TIMESTAMP '{cutoff_ts}')
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY {_LATEST_VERSION_FIRST}) = 1
    """


MERGED_REPLICA = build_current_cells_sql("SELECT * FROM replica_cells")

COMPACTED_FEED = f"""
SELECT 'update' AS op, * FROM ({build_current_cells_sql("SELECT NULL::VARCHAR AS row_key WHERE false")})
UNION ALL (
    WITH {_FEED_CTES}
    SELECT op, row_key, family, qualifier, NULL, NULL, change_id
    FROM deletes AS v WHERE NOT EXISTS (SELECT 1 FROM deletes AS d WHERE {_DELETE_COVERS_CELL})
)
"""

CHANGED_CELLS = f"""
SELECT row_key, family, qualifier,
       CASE WHEN earlier.ts_ms IS NULL THEN 'inserted' WHEN later.ts_ms IS NULL THEN 'deleted' ELSE 'updated' END
           AS kind,
       earlier.value AS old_value, earlier.ts_ms AS old_ts_ms, later.value AS new_value, later.ts_ms AS new_ts_ms
FROM ({build_current_cells_sql("SELECT * FROM source_cells", "2025-02-03 23:55:00")}) AS earlier
FULL JOIN ({build_current_cells_sql("SELECT * FROM source_cells", "2025-02-04 00:05:00")}) AS later
    USING (row_key, family, qualifier)
WHERE earlier.value IS DISTINCT FROM later.value
"""

CELL_HISTORY = f"""
WITH {_FEED_CTES}, columns AS (
    SELECT DISTINCT row_key, family, qualifier, NULL::BIGINT AS change_id FROM writes
), events AS (
    SELECT row_key, family, qualifier, change_id, op, value, ts_ms FROM writes
    UNION ALL
    SELECT v.row_key, v.family, v.qualifier, d.change_id, d.op, NULL, NULL
    FROM columns AS v JOIN deletes AS d ON {_DELETE_COVERS_CELL}
), lives AS (
    SELECT *, count(*) FILTER (op <> 'update') OVER (PARTITION BY row_key, family, qualifier ORDER BY change_id) AS life
    FROM events
), states AS (
    SELECT DISTINCT row_key, family, qualifier, change_id, op, held.value, held.ts_ms
    FROM (
        SELECT *, max(if(op = 'update', {{'ts_ms': ts_ms, 'change_id': change_id, 'value': value}}, NULL))
            OVER (PARTITION BY row_key, family, qualifier, life ORDER BY change_id) AS held
        FROM lives
    )
), turns AS (
    SELECT * FROM states WINDOW in_order AS (PARTITION BY row_key, family, qualifier ORDER BY change_id)
    QUALIFY value IS DISTINCT FROM lag(value) OVER in_order OR ts_ms IS DISTINCT FROM lag(ts_ms) OVER in_order
)
SELECT row_key, family, qualifier, change_id AS from_change_id, value, ts_ms,
       lead(change_id) OVER onward AS to_change_id, lead(op) OVER onward AS ended_by
FROM turns WINDOW onward AS (PARTITION BY row_key, family, qualifier ORDER BY change_id)
QUALIFY ts_ms IS NOT NULL
"""

COMPARE_RESULTS = f"""
WITH {_FEED_CTES}, probes AS (SELECT * FROM listed WHERE op = 'compare'), answers AS (
    SELECT p.change_id, v.value = p.value AND v.ts_ms = p.ts_ms AS is_match
    FROM probes AS p
    JOIN (SELECT * FROM replica_cells UNION ALL BY NAME SELECT * FROM writes) AS v USING (row_key, family, qualifier)
    WHERE (v.change_id IS NULL OR v.change_id < p.change_id)
      AND NOT EXISTS (SELECT 1 FROM deletes AS d WHERE {_DELETE_COVERS_CELL} AND d.change_id < p.change_id)
    QUALIFY row_number() OVER (PARTITION BY p.change_id, p.cell_no ORDER BY {_LATEST_VERSION_FIRST}) = 1
)
SELECT change_id, row_key, coalesce(asked, 0) AS checked, coalesce(matched, 0) AS matching,
       checked = matching AS in_sync
FROM calls
LEFT JOIN (SELECT change_id, count(*) AS asked FROM probes GROUP BY ALL) USING (change_id)
LEFT JOIN (SELECT change_id, count(*) AS matched FROM answers WHERE is_match GROUP BY ALL) USING (change_id)
WHERE op = 'compare'
"""

STALE_WRITES = f"""
WITH {_FEED_CTES}
SELECT w.change_id, w.cell_no, row_key, family, qualifier, v.change_id AS rival_change_id, v.ts_ms AS rival_ts_ms,
       CASE WHEN w.ts_ms < v.ts_ms THEN 'stale' WHEN w.value = v.value THEN 'replay' ELSE 'conflict' END AS kind
FROM writes AS w JOIN writes AS v USING (row_key, family, qualifier)
WHERE v.change_id < w.change_id AND v.ts_ms >= w.ts_ms
QUALIFY row_number() OVER (PARTITION BY w.change_id, w.cell_no ORDER BY {_LATEST_VERSION_FIRST}) = 1
"""
