"""DuckDB SQL for the expected final results of ``monitors``, with the default settings."""

from changewatch.plans.health_sql import IS_DELETE, KEYED_MUTATIONS
from changewatch.plans.receiver_sql import LINES
from changewatch.plans.watch_sql import WINDOW_TICKS

HOT_ROWS = f"""
SELECT row_key, tick, count(*) AS mutations, count(*) FILTER ({IS_DELETE}) AS deletes,
       count(DISTINCT conn_id) AS conn_count
FROM (SELECT *, {WINDOW_TICKS} AS tick FROM ({KEYED_MUTATIONS})) GROUP BY row_key, tick HAVING count(*) > 10
"""

GATEWAY_SILENCES = f"""
WITH gaps AS (
    SELECT gateway_id, ts AS last_seen, lead(ts) OVER (PARTITION BY gateway_id ORDER BY ts) AS resumed_at
    FROM (SELECT DISTINCT gateway_id, ts FROM ({LINES}) WHERE gateway_id IS NOT NULL)
)
SELECT gaps.*, site FROM gaps LEFT JOIN gateways USING (gateway_id)
WHERE coalesce(resumed_at, (SELECT max(ts) FROM ({LINES}))) > last_seen + INTERVAL 30 SECOND
UNION ALL
SELECT gateway_id, NULL, NULL, site FROM gateways ANTI JOIN feed_lines USING (gateway_id)
"""
