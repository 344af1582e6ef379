"""DuckDB reference SQL for the user reports."""

from clicktide.plans.common_sql import (
    ARCHIVE_EVENTS,
    MINUTE,
    click_window_ctes,
    session_ctes,
    utc_date,
)

_ACTIVE_DAYS = f"""{ARCHIVE_EVENTS},
active AS (
    SELECT DISTINCT user_id, {utc_date("event_time_ms")} AS activity_date,
        min(activity_date) OVER (PARTITION BY user_id) AS cohort_date
    FROM used WHERE event_time_ms > 0
)"""

USER_ACTIVITY_PROFILE = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()}, {click_window_ctes()},
minutes AS (SELECT user_id, {MINUTE} AS minute_ms, count(*) AS events FROM used GROUP BY ALL),
visits AS (
    SELECT user_id, page_id, count(*) AS events FROM used WHERE page_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, sum(event_count)::BIGINT AS event_count, sum(click_count)::BIGINT AS click_count,
    min(session_start_ms) AS first_event_ms, max(session_end_ms) AS last_event_ms,
    (SELECT max(events) FROM minutes WHERE user_id = s.user_id) AS peak_minute_count,
    (SELECT count(*) FROM flagged WHERE user_id = s.user_id) AS alert_count,
    count(*) AS session_count,
    (SELECT first(page_id ORDER BY events DESC, page_id) FROM visits WHERE user_id = s.user_id)
        AS top_page_id
FROM sessions s GROUP BY user_id"""

ACTIVE_USERS_ROLLING = f"""
WITH {_ACTIVE_DAYS}
SELECT activity_date, count(*) AS daily_users,
    (SELECT count(DISTINCT user_id) FROM active
        WHERE activity_date BETWEEN a.activity_date - 6 AND a.activity_date) AS weekly_users,
    count(*) FILTER (activity_date = cohort_date) AS new_users
FROM active a GROUP BY activity_date"""

RETENTION_COHORTS = f"""
WITH {_ACTIVE_DAYS},
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY ALL)
SELECT cohort_date, (activity_date - cohort_date)::INT AS day_offset, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (cohort_date) GROUP BY cohort_date, day_offset, cohort_users"""
