"""DuckDB SQL queries for the event count reports."""

from clicktide.plans.common_sql import ARCHIVE_EVENTS, FINAL_CLOCK, MINUTE, floor_to

_MINUTES = f"""{ARCHIVE_EVENTS},
minutes AS (
    SELECT user_id, {MINUTE} AS window_start_ms, {MINUTE} + 60000 AS window_end_ms,
        count(*) AS event_count
    FROM used GROUP BY ALL
)"""

CLICK_EVENTS = """
SELECT arrival_seq, user_id, event_id, event_type, page_id, event_time_ms
FROM activity_archive WHERE event_type = 'click'"""

RUNNING_EVENT_COUNT = f"""
WITH {ARCHIVE_EVENTS}
SELECT arrival_seq, user_id, event_id,
    row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS event_count
FROM used"""

TUMBLING_USER_COUNTS = f"WITH {_MINUTES} SELECT * FROM minutes"

TUMBLING_USER_COUNTS_CLOSED = (
    f"{TUMBLING_USER_COUNTS} WHERE window_end_ms + 5000 <= {FINAL_CLOCK}"
)

TOP_USERS_PER_HOUR = f"""
WITH {ARCHIVE_EVENTS},
hours AS (
    SELECT {floor_to("event_time_ms", 3_600_000)} AS hour_start_ms, user_id, count(*) AS event_count
    FROM used GROUP BY ALL
)
SELECT hour_start_ms,
    (row_number() OVER (PARTITION BY hour_start_ms ORDER BY event_count DESC, user_id))::INT
        AS user_rank,
    user_id, event_count,
    event_count / sum(event_count) OVER (PARTITION BY hour_start_ms) AS hour_share
FROM hours QUALIFY user_rank <= 10"""

ACTIVITY_COUNT_ROLLUP = f"""
WITH {ARCHIVE_EVENTS},
grained AS (
    SELECT *, {floor_to("event_time_ms", "width")} AS window_start_ms
    FROM (
        SELECT *, unnest(['minute', 'hour', 'day']) AS grain,
            unnest([60000, 3600000, 86400000]) AS width
        FROM used
    )
)
SELECT grain, window_start_ms, grouping(event_type) = 1 AS all_types, event_type,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM grained
GROUP BY GROUPING SETS ((grain, window_start_ms), (grain, window_start_ms, event_type))"""

USER_RATE_SPIKES = f"""
WITH {_MINUTES}
SELECT user_id, window_start_ms, event_count, count(*) OVER week AS baseline_windows,
    (sum(event_count) OVER week)::BIGINT AS baseline_events,
    event_count * baseline_windows / baseline_events AS spike_ratio
FROM minutes
WINDOW week AS (
    PARTITION BY user_id ORDER BY window_start_ms RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_windows >= 5 AND event_count * baseline_windows > 3 * baseline_events"""
