"""DuckDB reference SQL for the output of the core streaming jobs."""

from clicktide.plans.common_sql import (
    ARCHIVE_EVENTS,
    CLOCKED,
    FINAL_CLOCK,
    MINUTE,
    RECEIVED_MS,
    TIMER_OUTCOMES,
    TIMERS,
    TOPIC_EVENTS,
    click_window_ctes,
    floor_to,
)

_RUNNING_COUNTS = """
SELECT arrival_seq, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS event_count,
    'User: ' || user_id || ', Event Count: ' || event_count AS message
FROM used"""

_WINDOW_MESSAGE = """'User: ' || user_id || ', Count: ' || event_count || ', Window: '
    || window_start_ms || ' - ' || window_end_ms AS message"""

_MINUTE_COUNTS = f"""
SELECT *, {_WINDOW_MESSAGE}
FROM (
    SELECT user_id, {MINUTE} AS window_start_ms, {MINUTE} + 60000 AS window_end_ms,
        count(*) AS event_count
    FROM clocked WHERE clock_ms IS NULL OR clock_ms < {MINUTE} + 65000 GROUP BY ALL
)
WHERE window_end_ms + 5000 <= (FROM final)"""

_BURST_ALERTS = """
SELECT *, 'User ' || user_id || ' has clicked ' || click_count || ' times in the last 30 seconds.'
    AS message
FROM (
    SELECT user_id, window_start_ms, window_start_ms + 30000 AS window_end_ms,
        count(*) AS click_count
    FROM memberships WHERE clock_ms IS NULL OR clock_ms < window_start_ms + 35000 GROUP BY ALL
)
WHERE click_count > 10 AND window_end_ms + 5000 <= (FROM final)"""

SESSION_LOG_ROWS = """
SELECT arrival_seq, 'received' AS kind, user_id, event_time_ms AS time_ms,
    'Received event for user:' || user_id || ' at timestamp: ' || event_time_ms AS message
FROM timers
UNION ALL
SELECT arrival_seq, 'timeout', user_id, timer_ms,
    'Session timed out for user:' || user_id || ' at timestamp: ' || timer_ms
FROM timers WHERE outcome = 'fired'"""

RUNNING_COUNT_JOB = f"WITH {TOPIC_EVENTS} {_RUNNING_COUNTS}"

MINUTE_COUNT_JOB = f"WITH {TOPIC_EVENTS}, {CLOCKED} {_MINUTE_COUNTS}"

# `passed`: the first arrival that advances each partition's watermark past a window.
MINUTE_COUNT_BY_SLOWEST_PARTITION = f"""
WITH {TOPIC_EVENTS},
windowed AS (SELECT *, {MINUTE} AS window_start_ms FROM used),
passed AS (
    SELECT window_start_ms, topic_partition, min(arrival_seq) AS passed_by
    FROM (SELECT DISTINCT window_start_ms FROM windowed)
    JOIN used ON event_time_ms >= window_start_ms + 65000 GROUP BY ALL
),
closed AS (
    SELECT window_start_ms, max(passed_by) AS closed_by FROM passed GROUP BY ALL
    HAVING count(*) = (SELECT count(DISTINCT topic_partition) FROM used)
)
SELECT user_id, window_start_ms, window_start_ms + 60000 AS window_end_ms, count(*) AS event_count,
    {_WINDOW_MESSAGE}
FROM windowed JOIN closed USING (window_start_ms) WHERE arrival_seq < closed_by
GROUP BY user_id, window_start_ms"""

CLICK_BURST_ALERT_JOB = f"""
WITH {TOPIC_EVENTS}, {CLOCKED}, {click_window_ctes("clocked")} {_BURST_ALERTS}"""

SESSION_TIMEOUT_JOB = f"WITH {TOPIC_EVENTS}, {TIMERS} {SESSION_LOG_ROWS}"

_LOG_LINES = f"""{click_window_ctes("clocked")},
lines AS (
    SELECT 'running_count_job' AS job_name, message FROM ({_RUNNING_COUNTS})
    UNION ALL SELECT 'minute_count_job', message FROM ({_MINUTE_COUNTS})
    UNION ALL SELECT 'click_burst_alert_job', message FROM ({_BURST_ALERTS})
    UNION ALL SELECT 'session_timeout_job', message FROM ({SESSION_LOG_ROWS})
)
SELECT job_name, message, count(*) AS line_count FROM lines GROUP BY ALL"""

ALL_JOBS_MESSAGE_LOG = f"WITH {TOPIC_EVENTS}, {TIMERS}, {_LOG_LINES}"

# Like the shared `clocked` and `final` CTEs, but using the minimum clock across partitions.
_CLOCKED_BY_SLOWEST = """
own_clocks AS (
    SELECT arrival_seq, max(event_time_ms) FILTER (topic_partition = awaited) OVER (
        PARTITION BY awaited ORDER BY arrival_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_ms
    FROM (SELECT *, unnest((SELECT list(DISTINCT topic_partition) FROM used)) AS awaited FROM used)
),
clocked AS MATERIALIZED (
    SELECT * FROM used JOIN (
        SELECT arrival_seq, min(coalesce(own_ms, -9223372036854775807)) AS clock_ms
        FROM own_clocks GROUP BY ALL
    ) USING (arrival_seq)
),
final AS (
    SELECT min(own_ms) AS clock_ms
    FROM (SELECT max(event_time_ms) AS own_ms FROM used GROUP BY topic_partition)
)"""

ALL_JOBS_BY_SLOWEST_PARTITION = f"""
WITH {TOPIC_EVENTS}, {_CLOCKED_BY_SLOWEST}, {TIMER_OUTCOMES}, {_LOG_LINES}"""

HISTORY_REPLAY_JOB = f"""
WITH {ARCHIVE_EVENTS}, {TIMERS}, {click_window_ctes("clocked")},
minutes AS (
    SELECT user_id, count(*) AS closed, sum(event_count)::BIGINT AS events
    FROM ({_MINUTE_COUNTS}) GROUP BY ALL
),
alerts AS (SELECT user_id, count(*) AS raised FROM ({_BURST_ALERTS}) GROUP BY ALL)
SELECT user_id, count(*) AS event_count, coalesce(closed, 0) AS window_count,
    coalesce(events, 0) AS windowed_events, coalesce(raised, 0) AS alert_count,
    count(*) FILTER (outcome = 'fired') AS timeout_count
FROM timers LEFT JOIN minutes USING (user_id) LEFT JOIN alerts USING (user_id) GROUP BY ALL"""

# `delivered`: each event with its hourly batch (`delivery`) and the watermark at the batch's start.
_DELIVERED = f"""{TOPIC_EVENTS},
hourly AS (SELECT *, {floor_to(RECEIVED_MS, 3_600_000)} AS delivery FROM used),
delivered AS (
    SELECT *, greatest(0, max(event_time_ms) OVER (
        ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000) AS watermark_ms
    FROM hourly
)"""

MINUTE_COUNT_HOURLY_RESTARTS = f"""
WITH {_DELIVERED}
SELECT user_id, {MINUTE} AS window_start_ms, {MINUTE} + 60000 AS window_end_ms,
    count(*) AS event_count
FROM delivered
WHERE window_end_ms > watermark_ms AND window_end_ms <= greatest(0, {FINAL_CLOCK} - 5000)
GROUP BY ALL"""

# Replay the hourly batches in order. `held` is the state just before each batch ends: the accepted
# events not yet emitted, each with the timeout of the session it belongs to at that point.
SESSION_TIMEOUT_HOURLY_RESTARTS = f"""
WITH RECURSIVE {_DELIVERED},
runs AS MATERIALIZED (
    SELECT delivery, row_number() OVER (ORDER BY delivery) AS run,
        greatest(0, max(max(event_time_ms)) OVER (ORDER BY delivery) - 5000) AS closing_ms
    FROM hourly GROUP BY delivery
),
kept AS MATERIALIZED (
    SELECT run, user_id, arrival_seq, event_time_ms
    FROM delivered JOIN runs USING (delivery) WHERE event_time_ms + 30000 > watermark_ms
),
held(run, user_id, arrival_seq, event_time_ms, timeout_ms) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
    UNION ALL
    SELECT run, user_id, arrival_seq, event_time_ms, min(own_timeout_ms) OVER (
        PARTITION BY user_id ORDER BY event_time_ms DESC, arrival_seq DESC)
    FROM (
        SELECT *, if(
            lead(event_time_ms) OVER (PARTITION BY user_id ORDER BY event_time_ms, arrival_seq)
                <= event_time_ms + 30000, NULL, event_time_ms + 30000) AS own_timeout_ms
        FROM (
            SELECT run + 1 AS run, user_id, arrival_seq, event_time_ms
            FROM held LEFT JOIN runs USING (run) WHERE user_id IS NULL OR timeout_ms > closing_ms
            UNION ALL
            SELECT * FROM kept WHERE run = (SELECT max(run) + 1 FROM held)
        )
        WHERE run <= (SELECT max(run) FROM runs)
    )
)
SELECT user_id, min(event_time_ms) AS session_start_ms, timeout_ms, count(*) AS event_count
FROM held JOIN runs USING (run) WHERE timeout_ms <= closing_ms GROUP BY ALL"""
