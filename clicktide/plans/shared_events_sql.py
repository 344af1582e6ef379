"""DuckDB SQL queries for the rescaled rules on the shared ``events`` table."""

from clicktide.plans.common_sql import (
    FINAL_CLOCK,
    click_window_ctes,
    floor_to,
    session_ctes,
)

_SHARED_EVENTS = f"""
used AS (
    SELECT event_id AS arrival_seq, user_id::VARCHAR AS user_id, event_type, NULL AS page_id,
        {floor_to("epoch_us(ts)", 1000)} // 1000 AS event_time_ms
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""
_DAY = floor_to("event_time_ms", 86_400_000)

SHARED_EVENTS_DAILY_COUNTS = f"""
WITH {_SHARED_EVENTS}
SELECT user_id, {_DAY} AS window_start_ms, {_DAY} + 86400000 AS window_end_ms,
    count(*) AS event_count
FROM used WHERE event_time_ms > 0 AND window_end_ms + 5000 <= {FINAL_CLOCK} GROUP BY ALL"""

SHARED_EVENTS_CLICK_BURSTS = f"""
WITH {_SHARED_EVENTS}, {click_window_ctes(slide_ms=14_400_000, threshold=2)} SELECT * FROM flagged"""

SHARED_EVENTS_SESSION_TIMEOUTS = f"""
WITH {_SHARED_EVENTS}, {session_ctes(21_600_000)}
SELECT user_id, session_start_ms, session_end_ms + 21600000 AS timeout_ms, event_count
FROM sessions"""

SHARED_EVENTS_CLOSED_SESSIONS = f"""
{SHARED_EVENTS_SESSION_TIMEOUTS} WHERE timeout_ms + 5000 <= {FINAL_CLOCK}"""
