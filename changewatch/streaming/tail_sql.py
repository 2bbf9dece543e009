"""DuckDB SQL for the final results of ``tail``, with the default batch interval."""

from changewatch.plans.receiver_sql import BATCH_END, LINES, TAIL_PAGES
from changewatch.plans.watch_sql import RECEIVED_FEED

PASSTHROUGH_LINES = f"SELECT line_id, ts, line FROM ({LINES})"

DISPLAYED_LINES = TAIL_PAGES

DISPLAYED_FEED_LINES = f"""
SELECT batch_end, (row_number() OVER (PARTITION BY batch_end ORDER BY ts, conn_id))::INT AS place, conn_id, line,
       count(*) OVER (PARTITION BY batch_end) AS batch_lines
FROM (SELECT *, {BATCH_END} AS batch_end FROM ({RECEIVED_FEED}))
QUALIFY place <= 10
"""
