"""DuckDB SQL queries for the watermark and late-data audits."""

from clicktide.plans.common_sql import (
    ARCHIVE_EVENTS,
    CLOCKED,
    DECODED,
    MINUTE,
    RECEIVED_MS,
    TOPIC_EVENTS,
    click_window_ctes,
    floor_to,
)

LATE_EVENT_AUDIT = f"""
WITH {ARCHIVE_EVENTS}, {CLOCKED}
SELECT arrival_seq, user_id, event_id, event_time_ms, {MINUTE} + 60000 AS window_end_ms,
    clock_ms - 5000 AS watermark_ms
FROM clocked WHERE window_end_ms <= watermark_ms"""

WATERMARK_DELAY_SWEEP = f"WITH {ARCHIVE_EVENTS}, {CLOCKED}" + " UNION ALL ".join(f"""
    SELECT {delay_ms}::BIGINT AS delay_ms, coalesce(sum(late), 0)::BIGINT AS late_events,
        count(*) FILTER (late > 0) AS affected_windows,
        count(*) FILTER (late = events) AS lost_windows, sum(late) / sum(events) AS late_share
    FROM (
        SELECT count(*) AS events,
            count(*) FILTER (clock_ms >= {MINUTE} + 60000 + {delay_ms}) AS late
        FROM clocked GROUP BY user_id, {MINUTE}
    )""" for delay_ms in (0, 1_000, 5_000, 30_000, 120_000, 600_000))

LATE_CLICK_WINDOW_LOSSES = f"""
WITH {TOPIC_EVENTS}, {CLOCKED}, {click_window_ctes("clocked")}
SELECT user_id, window_start_ms,
    count(*) FILTER (clock_ms IS NULL OR clock_ms < window_start_ms + 35000) AS on_time_count,
    count(*) FILTER (clock_ms >= window_start_ms + 35000) AS late_count,
    on_time_count <= 10 AND count(*) > 10 AS alert_missed
FROM memberships GROUP BY user_id, window_start_ms HAVING late_count > 0"""

WATERMARK_PROGRESS = f"""
WITH {TOPIC_EVENTS},
timed AS (SELECT *, {floor_to(RECEIVED_MS, 60_000)} AS minute_start_ms FROM used),
minutes AS (
    SELECT minute_start_ms, count(*) AS event_count,
        max(max(event_time_ms)) OVER (ORDER BY minute_start_ms) - 5000 AS watermark_ms
    FROM timed GROUP BY minute_start_ms
),
windows AS (
    SELECT user_id, {MINUTE} + 60000 AS end_ms, min(minute_start_ms) AS first_minute_ms
    FROM timed GROUP BY ALL
)
SELECT *, minute_start_ms + 60000 - watermark_ms AS lag_ms,
    (SELECT count(*) FROM windows
        WHERE first_minute_ms <= minute_start_ms AND end_ms > watermark_ms) AS open_windows
FROM minutes"""

PARTITION_WATERMARK_LAG = f"""
WITH {TOPIC_EVENTS},
watched AS (
    SELECT arrival_seq, topic_partition, event_time_ms,
        unnest((SELECT list(DISTINCT topic_partition) FROM used)) AS watched_partition
    FROM used
),
clocks AS (
    SELECT *, {MINUTE} + 65000 <= max(event_time_ms) FILTER (topic_partition = watched_partition)
        OVER (PARTITION BY watched_partition ORDER BY arrival_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_past
    FROM watched
),
judged AS (
    SELECT arrival_seq, topic_partition, bool_or(is_past) AS by_fastest,
        bool_and(coalesce(is_past, false)) AS by_slowest
    FROM clocks GROUP BY ALL
)
SELECT topic_partition, count(*) AS event_count, count(*) FILTER (by_fastest) AS late_by_fastest,
    count(*) FILTER (by_slowest) AS late_by_slowest
FROM judged GROUP BY ALL"""

ASSIGNED_RECORD_TIMES = f"""
WITH {DECODED},
stamped AS (
    SELECT arrival_seq, if(reason <> 'no_user', {RECEIVED_MS}, event_time_ms) AS assigned_ms,
        coalesce(reason <> 'no_user', false) AS used_fallback
    FROM decoded
)
SELECT *, max(assigned_ms) OVER (ORDER BY arrival_seq) - 5001 AS watermark_ms FROM stamped"""
