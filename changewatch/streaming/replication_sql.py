"""DuckDB SQL for the final results of ``replication``."""

from changewatch.plans.recovery_sql import DECODED_CELLS
from changewatch.plans.replication_sql import build_current_cells_sql

LIVE_REPLICA = build_current_cells_sql("SELECT * FROM source_cells")

NEWEST_CELLS = f"""
SELECT row_key, family, qualifier, value, ts_ms, line_id, count(*) OVER same_column AS writes
FROM ({DECODED_CELLS}) WINDOW same_column AS (PARTITION BY row_key, family, qualifier)
QUALIFY row_number() OVER (same_column ORDER BY ts_ms DESC, line_id DESC, cell_no DESC) = 1
"""

TABLE_TOTALS = rf"""
SELECT group_value, count(*) AS row_count,
       coalesce(sum(TRY_CAST(amount AS DECIMAL(38, 2))) FILTER (is_valid), 0)::DECIMAL(38, 2) AS amount_sum,
       count(*) FILTER (NOT is_valid) AS bad_amounts
FROM (
    SELECT max(value) FILTER (qualifier = 'stage') AS group_value, max(value) FILTER (qualifier = 'total') AS amount,
           regexp_full_match(amount, '-?[0-9]{{1,15}}(\.[0-9]{{1,2}})?') AS is_valid
    FROM ({LIVE_REPLICA}) WHERE family = 'trade' AND qualifier IN ('stage', 'total') GROUP BY row_key
)
GROUP BY group_value
"""

VALUE_INDEX = rf"""
SELECT token, row_key, family, qualifier, count(*) AS occurrences
FROM (SELECT *, unnest(regexp_extract_all(value, '[^ \t\n\x0B\f\r+]+')) AS token FROM ({LIVE_REPLICA}))
GROUP BY ALL
"""
