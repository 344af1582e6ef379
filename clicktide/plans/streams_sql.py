"""DuckDB SQL queries for the expected output of the additional streaming jobs."""

from clicktide.plans.common_sql import (
    DECODED,
    FINAL_CLOCK,
    MINUTE,
    RECEIVED_MS,
    TIMED_TOPIC_EVENTS,
    TOPIC_EVENTS,
    click_window_ctes,
    session_ctes,
)

_EVENTS_WITH_SECTION = (
    "sectioned AS (SELECT * FROM used LEFT JOIN site_pages USING (page_id))"
)

RUNNING_COUNT_WITH_EXPIRY = f"""
WITH {TOPIC_EVENTS},
paused AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at))
        OVER (PARTITION BY user_id ORDER BY arrival_seq) AS pause_us
    FROM used
),
visits AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000)
        OVER (PARTITION BY user_id ORDER BY arrival_seq) AS visit
    FROM paused
)
SELECT arrival_seq, user_id,
    row_number() OVER (PARTITION BY user_id, visit ORDER BY arrival_seq) AS event_count
FROM visits"""

STREAM_RUNNING_COUNT_FROM_ARCHIVE = f"""
WITH {TOPIC_EVENTS},
history AS (SELECT user_id, count(*) AS archived FROM activity_archive GROUP BY ALL)
SELECT arrival_seq, user_id, coalesce(archived, 0)
    + row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS event_count
FROM used LEFT JOIN history USING (user_id)"""

STREAM_USER_STATE_UPSERT = f"""
WITH {TOPIC_EVENTS}
SELECT user_id, count(*) AS event_count, max(arrival_seq) AS last_arrival_seq,
    last(event_time_ms ORDER BY arrival_seq) AS last_event_time_ms,
    last(page_id ORDER BY arrival_seq) AS last_page_id, max(event_time_ms) AS max_event_time_ms
FROM used GROUP BY ALL"""

STREAM_MINUTE_COUNTS_LATE_UPDATES = f"""
WITH {TOPIC_EVENTS}
SELECT user_id, {MINUTE} AS window_start_ms, count(*) AS event_count,
    count(*) FILTER ({RECEIVED_MS} >= {MINUTE} + 65000) AS delayed_count
FROM used GROUP BY ALL"""

STREAM_RETRY_FREE_CLICK_ALERTS = f"""
WITH {DECODED},
used AS (
    SELECT DISTINCT user_id, event_id, event_type, page_id, event_time_ms
    FROM valid WHERE event_time_ms > 0
),
{click_window_ctes()}
SELECT * FROM flagged WHERE window_end_ms + 5000 <= {FINAL_CLOCK}"""

_SESSIONS = f"""
WITH {TIMED_TOPIC_EVENTS}, {session_ctes()}
SELECT user_id, session_start_ms, session_end_ms + 30000 AS timeout_ms, event_count, click_count,
    exit_page_id
FROM sessions"""

STREAM_CLOSED_SESSIONS = f"{_SESSIONS} WHERE timeout_ms + 5000 <= {FINAL_CLOCK}"

STREAM_OPEN_SESSIONS = f"{_SESSIONS} WHERE timeout_ms + 5000 > {FINAL_CLOCK}"

STREAM_SECTION_TRAFFIC = f"""
WITH {TIMED_TOPIC_EVENTS}, {_EVENTS_WITH_SECTION},
per_user AS (
    SELECT coalesce(page_section, 'unknown') AS page_section, {MINUTE} AS window_start_ms, user_id,
        count(*) AS events
    FROM sectioned GROUP BY ALL
)
SELECT page_section, window_start_ms, sum(events)::BIGINT AS event_count, count(*) AS user_count,
    max(events) AS top_user_events
FROM per_user WHERE window_start_ms + 65000 <= {FINAL_CLOCK} GROUP BY ALL"""

STREAM_ABANDONED_BASKETS = f"""
WITH {TIMED_TOPIC_EVENTS}, {_EVENTS_WITH_SECTION}
SELECT DISTINCT user_id, event_time_ms AS basket_time_ms, event_time_ms + 300000 AS deadline_ms
FROM sectioned b
WHERE page_section = 'basket' AND {FINAL_CLOCK} > event_time_ms + 305000 AND NOT EXISTS (
    FROM sectioned n
    WHERE n.user_id = b.user_id AND n.page_section IN ('basket', 'payment')
        AND n.event_time_ms > b.event_time_ms AND n.event_time_ms <= b.event_time_ms + 300000
)"""

STREAM_PAYMENTS_AFTER_BURST = f"""
WITH {TIMED_TOPIC_EVENTS}, {_EVENTS_WITH_SECTION}, {click_window_ctes()}
SELECT arrival_seq, user_id, event_time_ms, count(*) AS alert_count,
    max(window_end_ms) AS last_alert_end_ms
FROM sectioned JOIN flagged USING (user_id)
WHERE page_section = 'payment' AND window_end_ms BETWEEN event_time_ms - 300000 AND event_time_ms
    AND event_time_ms + 5000 < {FINAL_CLOCK}
GROUP BY ALL"""

STREAM_JOBS_QUARANTINE = f"""
WITH {DECODED}
SELECT unnest(['stream_closed_sessions', 'stream_section_traffic', 'stream_retry_free_click_alerts',
        'stream_user_state_upsert']) AS job_name,
    arrival_seq, topic_partition, message_key, payload, reason
FROM decoded WHERE reason IS NOT NULL"""
