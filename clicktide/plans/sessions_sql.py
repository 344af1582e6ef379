"""DuckDB SQL queries for the session and timeout reports."""

from clicktide.plans.common_sql import (
    ARCHIVE_EVENTS,
    BURST_CLICKS,
    FINAL_CLOCK,
    TIMERS,
    floor_to,
    session_ctes,
    utc_date,
)
from clicktide.plans.core_jobs_sql import SESSION_LOG_ROWS

SESSION_TIMEOUTS = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()}
SELECT user_id, session_end_ms AS last_event_ms, session_end_ms + 30000 AS timeout_ms
FROM sessions"""

SESSION_TIMEOUTS_ARRIVAL = f"""
WITH {ARCHIVE_EVENTS}, {TIMERS}
SELECT arrival_seq, user_id, timer_ms AS timeout_ms FROM timers WHERE outcome = 'fired'"""

SESSION_TIMER_OUTCOMES = f"""
WITH {ARCHIVE_EVENTS}, {TIMERS}
SELECT arrival_seq, user_id, timer_ms, outcome,
    coalesce(lag(outcome) OVER w = 'cancelled' AND lag(timer_ms) OVER w > timer_ms, false)
        AS moved_back
FROM timers WINDOW w AS (PARTITION BY user_id ORDER BY arrival_seq)"""

SESSION_EVENT_LOG = f"WITH {ARCHIVE_EVENTS}, {TIMERS} {SESSION_LOG_ROWS}"

TIMEOUT_MEANING_DIFFERENCES = f"""
WITH {ARCHIVE_EVENTS}, {TIMERS}, {session_ctes()},
silences AS (
    SELECT user_id, session_end_ms + 30000 AS timeout_ms
    FROM sessions WHERE {FINAL_CLOCK} > timeout_ms + 5000
),
fired AS (SELECT user_id, timer_ms AS timeout_ms FROM timers WHERE outcome = 'fired')
SELECT *, 'missed' AS difference FROM (FROM silences EXCEPT FROM fired)
UNION ALL
SELECT *, 'spurious' FROM (FROM fired EXCEPT FROM silences)"""

USER_SESSIONS = f"WITH {ARCHIVE_EVENTS}, {session_ctes()} SELECT * FROM sessions"

SESSION_GAP_SWEEP = " UNION ALL ".join(f"""(
    WITH {ARCHIVE_EVENTS}, {session_ctes(gap_ms)}
    SELECT {gap_ms}::BIGINT AS gap_ms, count(*) AS session_count,
        count(*) FILTER (event_count = 1) AS single_event_sessions,
        avg(session_end_ms - session_start_ms) AS mean_duration_ms,
        max(session_end_ms - session_start_ms) AS max_duration_ms
    FROM sessions)""" for gap_ms in (10_000, 30_000, 60_000, 300_000, 1_800_000))

CONCURRENT_SESSIONS = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()},
touched AS (
    SELECT session_start_ms, unnest(range(
        {floor_to("session_start_ms", 60_000)}, session_end_ms + 30000, 60000)) AS minute_start_ms
    FROM sessions
),
changes AS (
    SELECT session_start_ms AS instant_ms, 1 AS change FROM sessions
    UNION ALL SELECT session_end_ms + 30000, -1 FROM sessions
    UNION ALL SELECT minute_start_ms, 0 FROM touched
),
peaks AS (
    SELECT {floor_to("instant_ms", 60_000)} AS minute_start_ms, max(open_now)::BIGINT AS peak
    FROM (SELECT instant_ms, sum(change) OVER (ORDER BY instant_ms) AS open_now FROM changes)
    GROUP BY ALL
)
SELECT minute_start_ms, count(*) AS open_sessions,
    count(*) FILTER (session_start_ms >= minute_start_ms) AS started_sessions,
    max(peak) AS peak_sessions
FROM touched JOIN peaks USING (minute_start_ms) GROUP BY ALL"""

DAILY_SESSION_SUMMARY = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()}, {BURST_CLICKS},
marked AS (
    SELECT user_id, session_no, bool_or(arrival_seq IN (FROM burst_clicks)) AS has_burst
    FROM numbered GROUP BY ALL
)
SELECT {utc_date("session_start_ms")} AS session_date, has_burst, count(*) AS session_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (event_count = 1) AS single_event_sessions,
    list_sort(list(session_end_ms - session_start_ms))[(count(*) + 1) // 2] AS median_duration_ms,
    avg(event_count) AS mean_events
FROM sessions JOIN marked USING (user_id, session_no) GROUP BY ALL"""
