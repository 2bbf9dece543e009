"""DuckDB SQL for the final results of ``sink``."""

from changewatch.plans.receiver_sql import (
    CELL_PATTERN,
    HAS_VALID_UPDATE,
    UPDATE_OF_LINE,
)
from changewatch.plans.sink_sql import DISTINCT_CALLS, RENDERED_CALLS, SINK_LOG_LINES

DELIVERED_MESSAGES = f"SELECT unnest(['log', 'wire']) AS target, change_id, conn_id, msg FROM ({RENDERED_CALLS})"

RELAYED_LINES = (
    "SELECT unnest(['log', 'wire']) AS target, line_id, line FROM feed_lines"
)

DEDUPLICATED_CALLS = f"""
SELECT change_id, conn_id, call_no, ts, op, row_key, len(cells)::INT AS cell_count FROM ({DISTINCT_CALLS})
"""

REPLAYABLE_LOG_LINES = f"""
SELECT *, if({HAS_VALID_UPDATE}, len(regexp_extract_all({UPDATE_OF_LINE}, '{CELL_PATTERN}')), 0) AS replayed_cells
FROM ({SINK_LOG_LINES})
"""
