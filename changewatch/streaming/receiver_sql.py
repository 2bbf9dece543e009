"""DuckDB SQL for the expected final results of ``receiver``."""

from changewatch.plans.receiver_sql import FIRST_LINES, LINES

RECEIVED_LINES = FIRST_LINES

ARCHIVED_LINES = (
    f"SELECT *, ts::DATE AS arrival_day, hour(ts)::INT AS arrival_hour FROM ({LINES})"
)
