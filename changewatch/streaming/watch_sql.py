"""DuckDB SQL for the final results of ``watch``, with the default settings."""

from changewatch.plans.receiver_sql import FRAMED_LINES, LINES
from changewatch.plans.watch_sql import (
    ALERT_MESSAGE,
    ANOMALIES,
    FEED_ANOMALIES,
    FIRST_CROSSINGS,
    RECEIVED_FEED,
    RUNNING_COUNTS,
    WINDOW_COUNTS,
    running_counts,
)

_LATEST_ARRIVAL_TS = f"(SELECT max(ts) FROM ({LINES}))"

CLOSED_ANOMALIES = f"SELECT * FROM ({ANOMALIES}) WHERE tick <= {_LATEST_ARRIVAL_TS}"

CLOSED_FIRST_CROSSINGS = f"SELECT *, {ALERT_MESSAGE} FROM ({FIRST_CROSSINGS}) WHERE first_tick <= {_LATEST_ARRIVAL_TS}"

ALERTS_AFTER_CUTOVER = f"""
SELECT token, tick, running_count FROM ({RUNNING_COUNTS})
WHERE running_count > 10 AND tick > TIMESTAMP '2025-02-04 00:00:00' AND tick <= {_LATEST_ARRIVAL_TS}
"""

WIRE_ANOMALIES = f"""
SELECT token, tick, running_count, {ALERT_MESSAGE} FROM ({running_counts(FRAMED_LINES)}) WHERE running_count > 10
"""

CLOSED_FEED_ANOMALIES = f"SELECT * FROM ({FEED_ANOMALIES}) WHERE tick <= (SELECT max(ts) FROM ({RECEIVED_FEED}))"

EXPIRING_ANOMALIES = f"""
WITH gaps AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY token ORDER BY tick) > INTERVAL 60 SECOND AS after_lull
    FROM ({WINDOW_COUNTS})
), runs AS (
    SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY token ORDER BY tick) AS run FROM gaps
)
SELECT token, min(tick) AS run_start, max(tick) AS run_end, min(tick) FILTER (so_far > 10) AS alert_tick,
       sum(cnt)::BIGINT AS total_count
FROM (SELECT *, sum(cnt) OVER (PARTITION BY token, run ORDER BY tick) AS so_far FROM runs)
GROUP BY token, run HAVING total_count > 10
"""
