"""DuckDB reference queries for the ``tuning`` jobs, using the default settings."""

from changewatch.plans.receiver_sql import BATCH_END, LINES
from changewatch.plans.watch_sql import (
    RUNNING_COUNTS_EVERY_TICK,
    TOKENS,
    WINDOW_COUNTS,
    build_dense_running_counts_sql,
)

STATE_GROWTH = f"""
WITH ticks AS (
    SELECT unnest(generate_series(min({BATCH_END}), max({BATCH_END}) + INTERVAL 5 SECOND, INTERVAL 5 SECOND)) AS tick
    FROM ({LINES})
), state AS (
    SELECT * FROM ({RUNNING_COUNTS_EVERY_TICK}) LEFT JOIN ({WINDOW_COUNTS}) USING (token, tick)
)
SELECT tick, count(token) AS known_tokens, count(*) FILTER (cnt = running_count) AS new_tokens,
       count(cnt) AS active_tokens, count(*) FILTER (running_count > 10) AS anomalous_tokens,
       coalesce(sum(strlen(token)), 0)::BIGINT AS key_bytes, coalesce(sum(running_count), 0)::BIGINT AS running_total
FROM ticks LEFT JOIN state USING (tick) GROUP BY tick
"""

THRESHOLD_SWEEP = f"""
WITH measures AS (
    SELECT 'window' AS measured, token, cnt AS measure FROM ({WINDOW_COUNTS})
    UNION ALL SELECT 'running', token, running_count FROM ({build_dense_running_counts_sql(LINES, above=5)})
), settings AS (
    SELECT basis, unnest([5, 10, 20, 50, 100, 1000])::BIGINT AS threshold
    FROM (SELECT unnest(['window', 'running']) AS basis)
)
SELECT basis, threshold, count(token) AS alerts, count(DISTINCT token) AS tokens
FROM settings LEFT JOIN measures ON measured = basis AND measure > threshold GROUP BY ALL
"""

BURST_EPISODES = f"""
SELECT token, min(tick) AS first_tick, max(tick) AS last_tick, max(cnt) AS peak_count,
       first(tick ORDER BY cnt DESC, tick) AS peak_tick
FROM (
    SELECT *, epoch_ms(tick) - 5000 * row_number() OVER (PARTITION BY token ORDER BY tick) AS episode
    FROM ({WINDOW_COUNTS}) WHERE cnt > 10
)
GROUP BY token, episode
"""

TOP_TOKENS = f"""
SELECT tick, (row_number() OVER (PARTITION BY tick ORDER BY cnt DESC, token))::INT AS place, token, cnt,
       cnt / sum(cnt) OVER (PARTITION BY tick) AS share
FROM ({WINDOW_COUNTS}) QUALIFY place <= 10
"""

TOKEN_SPIKES = f"""
SELECT busy.token, tick, cnt, count(seen.ts) AS baseline, 6 * cnt / nullif(baseline, 0) AS ratio
FROM (SELECT * FROM ({WINDOW_COUNTS}) WHERE cnt > 10) AS busy
LEFT JOIN ({TOKENS}) AS seen
    ON seen.token = busy.token AND seen.ts >= tick - INTERVAL 70 SECOND AND seen.ts < tick - INTERVAL 10 SECOND
WHERE tick >= (SELECT min(ts) + INTERVAL 70 SECOND FROM ({LINES}))
GROUP BY busy.token, tick, cnt HAVING 2 * cnt > baseline
"""

# Exact counts for validating the estimates from ``approx_distinct_tokens``.
EXACT_DISTINCT_TOKENS = f"""
SELECT tick, sum(cnt)::BIGINT AS occurrences, count(*) AS window_distinct,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY tick))::BIGINT AS total_distinct
FROM (SELECT *, tick = min(tick) OVER (PARTITION BY token) AS is_new FROM ({WINDOW_COUNTS})) GROUP BY tick
"""
