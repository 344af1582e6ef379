"""DuckDB reference SQL that recomputes the backfilled tables from scratch."""

from clicktide.plans.common_sql import MINUTE, session_ctes

# `used`: the archived events, including duplicates, plus one row per newly uploaded event key.
_ARCHIVED_AND_NEW = """
archived AS (
    SELECT *, false AS is_new, coalesce(event_time_ms - lag(event_time_ms)
        OVER (PARTITION BY user_id ORDER BY event_time_ms) > 30000, true) AS opened_session
    FROM activity_archive WHERE user_id IS NOT NULL
),
used AS (
    SELECT * FROM archived
    UNION ALL BY NAME
    SELECT *, true AS is_new
    FROM (
        SELECT user_id, event_id, event_time_ms FROM activity_backfill WHERE user_id IS NOT NULL
        EXCEPT
        SELECT user_id, event_id, event_time_ms FROM archived
    )
)"""

BACKFILL_EVENT_MERGE = """
WITH versions AS (
    SELECT * FROM activity_archive UNION ALL BY NAME SELECT * FROM activity_backfill
),
identities AS (
    SELECT user_id, event_id, event_time_ms,
        arg_min([event_type, page_id], arrival_seq) AS archived,
        coalesce(arg_max([event_type, page_id], upload_seq), archived) AS final
    FROM versions WHERE user_id IS NOT NULL GROUP BY user_id, event_id, event_time_ms
)
SELECT user_id, event_id, event_time_ms, final[1] AS event_type, final[2] AS page_id,
    CASE
        WHEN archived IS NULL THEN 'inserted'
        WHEN final IS DISTINCT FROM archived THEN 'updated'
        ELSE 'unchanged'
    END AS merge_result
FROM identities"""

BACKFILL_MINUTE_COUNT_UPSERT = f"""
WITH {_ARCHIVED_AND_NEW}
SELECT user_id, {MINUTE} AS window_start_ms, count(*) AS event_count,
    count(*) FILTER (is_new) AS added_count
FROM used GROUP BY ALL"""

BACKFILL_SESSION_REPAIR = f"""
WITH {_ARCHIVED_AND_NEW}, {session_ctes()}
SELECT user_id, min(event_time_ms) AS session_start_ms, max(event_time_ms) AS session_end_ms,
    count(*) AS event_count, count(*) FILTER (is_new) AS added_count,
    count(*) FILTER (opened_session) AS former_sessions
FROM numbered GROUP BY user_id, session_no"""
