"""DuckDB SQL for the expected final results of ``counts``, with the default settings."""

from changewatch.plans.receiver_sql import BATCH_END, LINES
from changewatch.plans.watch_sql import window_counts

ARRIVAL_TIME_COUNTS = window_counts(LINES)

CLASSIFIED_LINES = f"""
WITH batched AS (SELECT *, {BATCH_END} AS batch_end FROM ({LINES})), cutoffs AS (
    SELECT batch_end, max(max(sent_at)) OVER (ORDER BY batch_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 30 SECOND AS cutoff
    FROM batched GROUP BY batch_end
)
SELECT line_id, sent_at, line, CASE WHEN sent_at IS NULL THEN 'undated' WHEN sent_at < cutoff THEN 'late' END AS reason
FROM batched JOIN cutoffs USING (batch_end)
"""

EVENT_TIME_COUNTS = window_counts(
    f"SELECT sent_at AS ts, line FROM ({CLASSIFIED_LINES}) WHERE reason IS NULL"
)
