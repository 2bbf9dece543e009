"""DuckDB reference queries for the ``watch`` jobs, using the default window and threshold."""

from changewatch.plans.receiver_sql import BATCH_END, LINES, build_framed_lines_sql
from changewatch.plans.sink_sql import LISTED_CELLS, SENT_MESSAGES

ALERT_MESSAGE = "'anomaly detected on ' || token AS message"
WINDOW_TICKS = f"unnest([{BATCH_END}, {BATCH_END} + INTERVAL 5 SECOND])"


def tokens(lines_sql: str) -> str:
    """Return SQL that explodes each ``line`` into one row per token, adding ``pos`` and ``token`` columns."""
    return rf"""
    SELECT * EXCLUDE (cut), (generate_subscripts(cut, 1) - 1)::INT AS pos, unnest(cut) AS token
    FROM (
        SELECT * EXCLUDE (spaced), if(line <> '' AND spaced = '', [], string_split(spaced, ' ')) AS cut
        FROM (SELECT *, rtrim(regexp_replace(line, '[\t\n\x0B\f\r+]', ' ', 'g'), ' ') AS spaced FROM ({lines_sql}))
    )
    """


def window_counts(lines_sql: str) -> str:
    return f"""
    SELECT token, tick, count(*) AS cnt FROM (SELECT token, {WINDOW_TICKS} AS tick FROM ({tokens(lines_sql)})) GROUP BY ALL
    """


def running_counts(lines_sql: str) -> str:
    return f"""
    SELECT *, (sum(cnt) OVER (PARTITION BY token ORDER BY tick))::BIGINT AS running_count
    FROM ({window_counts(lines_sql)})
    """


def build_dense_running_counts_sql(lines_sql: str, above: int) -> str:
    """Return SQL for running counts greater than ``above``, computed over a dense grid of ticks per token."""
    return f"""
    WITH counts AS ({window_counts(lines_sql)}), grid AS (
        SELECT token, unnest(generate_series(
            min(tick), (SELECT max({BATCH_END}) + INTERVAL 5 SECOND FROM ({lines_sql})), INTERVAL 5 SECOND
        )) AS tick
        FROM counts GROUP BY token HAVING sum(cnt) > {above}
    )
    SELECT token, tick, (sum(cnt) OVER (PARTITION BY token ORDER BY tick))::BIGINT AS running_count
    FROM grid LEFT JOIN counts USING (token, tick)
    QUALIFY running_count > {above}
    """


TOKENS = f"SELECT line_id, pos, token, ts FROM ({tokens(LINES)})"

TOKEN_COUNTS = f"""
SELECT token, count(*) AS cnt, count(DISTINCT line_id) AS line_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM ({TOKENS}) GROUP BY token
"""

WINDOW_COUNTS = window_counts(LINES)

RUNNING_COUNTS = running_counts(LINES)

RUNNING_COUNTS_EVERY_TICK = build_dense_running_counts_sql(LINES, above=0)

RUNNING_COUNT_SPANS = f"""
SELECT token, min(tick) AS from_tick, max(tick) AS to_tick, running_count
FROM ({RUNNING_COUNTS_EVERY_TICK}) GROUP BY token, running_count
"""

ANOMALIES = f"SELECT *, {ALERT_MESSAGE} FROM ({build_dense_running_counts_sql(LINES, above=10)})"

RECEIVED_FEED = f"SELECT conn_id, ts, line FROM ({build_framed_lines_sql(SENT_MESSAGES)}) WHERE line_no = 0"

FEED_ANOMALIES = f"""
WITH received AS MATERIALIZED ({RECEIVED_FEED})
SELECT *, {ALERT_MESSAGE} FROM ({build_dense_running_counts_sql("SELECT * FROM received", above=10)})
"""

RULE_CROSSINGS = f"""
WITH rules AS MATERIALIZED (
    SELECT * FROM watch_rules WHERE slide_ms BETWEEN 1 AND window_ms AND threshold >= 0
), watched AS (
    SELECT rules.*, token, epoch_us(date_trunc('millisecond', ts)) // 1000 AS ms
    FROM ({tokens(LINES)}) AS seen JOIN rules ON rules.gateway_id IS NULL OR rules.gateway_id = seen.gateway_id
), ticked AS (
    SELECT rule_id, threshold, token, unnest(generate_series(
        ms - ((ms - phase_ms) % slide_ms + slide_ms) % slide_ms + slide_ms, ms + window_ms, slide_ms
    )) AS tick_ms
    FROM watched
), running AS (
    SELECT rule_id, token, threshold, tick_ms,
           sum(count(*)) OVER (PARTITION BY rule_id, token ORDER BY tick_ms) AS so_far
    FROM ticked GROUP BY rule_id, token, threshold, tick_ms
)
SELECT rule_id, token, make_timestamp(min(tick_ms) * 1000) AS first_tick,
       min(so_far)::BIGINT AS running_count, max(so_far)::BIGINT AS final_count
FROM running WHERE so_far > threshold GROUP BY rule_id, token
"""

FIRST_CROSSINGS = f"""
SELECT token, min(tick) AS first_tick, min(running_count) AS running_count
FROM ({RUNNING_COUNTS}) WHERE running_count > 10 GROUP BY token
"""

ALERT_EVIDENCE = rf"""
SELECT token, line_id, first_tick, gateway_id, count(*) AS occurrences,
       regexp_extract_all(line, 'update:=\|Key:([^|]*)\|', 1)[1] AS row_key
FROM ({tokens(LINES)}) JOIN ({FIRST_CROSSINGS}) USING (token)
WHERE ts >= first_tick - INTERVAL 10 SECOND AND ts < first_tick
GROUP BY ALL
"""

ALERT_GROUPS = f"""
WITH RECURSIVE evidence AS MATERIALIZED ({ALERT_EVIDENCE}), links AS MATERIALIZED (
    SELECT DISTINCT one.token, other.token AS linked FROM evidence AS one JOIN evidence AS other USING (line_id)
), reached (token, origin) AS (
    SELECT token, token FROM evidence
    UNION SELECT linked, origin FROM reached JOIN links USING (token)
), members AS (
    SELECT token, first_tick, min(origin) AS group_token
    FROM reached JOIN (SELECT DISTINCT token, first_tick FROM evidence) USING (token) GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_token) AS group_size,
       min(first_tick) OVER (PARTITION BY group_token) AS group_start
FROM members
"""

VALUE_OUTLIERS = rf"""
WITH readings AS (
    SELECT *, value::DOUBLE AS number FROM ({LISTED_CELLS})
    WHERE op = 'update' AND is_complete AND regexp_full_match(value, '-?[0-9]{{1,15}}(\.[0-9]{{1,15}})?')
)
SELECT change_id, cell_no, ts, row_key, family, qualifier, value, count(*) OVER earlier AS baseline_count,
       (number - avg(number) OVER earlier) / stddev_samp(number) OVER earlier AS score
FROM readings
WINDOW earlier AS (
    PARTITION BY family, qualifier ORDER BY epoch_us(ts) // 60000000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 10 AND min(number) OVER earlier < max(number) OVER earlier AND abs(score) > 3
"""
