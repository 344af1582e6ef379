"""DuckDB reference SQL for the click-burst reports."""

from clicktide.plans.common_sql import (
    ARCHIVE_EVENTS,
    BURST_CLICKS,
    MINUTE,
    click_window_ctes,
    floor_to,
    utc_date,
)

SLIDING_CLICK_COUNTS = (
    f"WITH {ARCHIVE_EVENTS}, {click_window_ctes()} SELECT * FROM windows"
)

CLICK_BURST_FLAGS = (
    f"WITH {ARCHIVE_EVENTS}, {click_window_ctes()} SELECT * FROM flagged"
)

BURST_EPISODES = f"""
WITH {ARCHIVE_EVENTS}, {click_window_ctes()},
spaced AS (
    SELECT *, window_start_ms
        > lag(window_end_ms) OVER (PARTITION BY user_id ORDER BY window_start_ms) AS is_apart
    FROM flagged
),
numbered AS (
    SELECT *, count(*) FILTER (is_apart)
        OVER (PARTITION BY user_id ORDER BY window_start_ms) AS episode
    FROM spaced
)
SELECT user_id, min(window_start_ms) AS episode_start_ms, max(window_end_ms) AS episode_end_ms,
    count(DISTINCT window_start_ms) AS window_count, max(numbered.click_count) AS peak_click_count,
    count(DISTINCT arrival_seq) AS click_count
FROM numbered JOIN memberships USING (user_id, window_start_ms) GROUP BY user_id, episode"""

BURST_ALERTS_WITH_COOLDOWN = f"""
WITH RECURSIVE {ARCHIVE_EVENTS}, {click_window_ctes()},
alerts AS MATERIALIZED (SELECT * FROM flagged),
sent(user_id, sent_ms) AS (
    SELECT user_id, min(window_start_ms) FROM alerts GROUP BY user_id
    UNION ALL
    SELECT user_id, min(window_start_ms) FROM sent JOIN alerts USING (user_id)
    WHERE window_start_ms >= sent_ms + 300000 GROUP BY user_id
)
SELECT user_id, sent_ms AS window_start_ms,
    arg_min(click_count, alerts.window_start_ms) AS click_count, count(*) - 1 AS suppressed_count
FROM sent JOIN alerts USING (user_id)
WHERE alerts.window_start_ms >= sent_ms AND alerts.window_start_ms < sent_ms + 300000
GROUP BY user_id, sent_ms"""

TRAILING_CLICK_BURSTS = f"""
WITH {ARCHIVE_EVENTS}, {BURST_CLICKS}
SELECT arrival_seq, user_id, event_time_ms,
    count(*) OVER (PARTITION BY user_id ORDER BY event_time_ms
        RANGE BETWEEN 29999 PRECEDING AND CURRENT ROW) AS trailing_count,
    arrival_seq IN (FROM burst_clicks) AS in_flagged_window
FROM used WHERE event_type = 'click' QUALIFY trailing_count > 10"""

BURST_THRESHOLD_SWEEP = f"""
WITH {ARCHIVE_EVENTS},
sized AS (
    SELECT *, unnest([10000, 30000, 60000]) AS size_ms FROM used WHERE event_type = 'click'
),
windows AS (
    SELECT user_id, size_ms, {floor_to("event_time_ms", 5_000)} - back AS start_ms,
        count(*) AS clicks
    FROM (SELECT *, unnest(range(0, size_ms, 5000)) AS back FROM sized) GROUP BY ALL
),
labels AS (
    SELECT user_id, last(verdict ORDER BY reviewed_at, review_id) AS label
    FROM user_verdicts WHERE verdict IN ('automated', 'human') GROUP BY ALL
),
rules AS (
    SELECT window_size_ms, unnest([5, 10, 15, 20, 30]) AS click_threshold
    FROM (SELECT unnest([10000, 30000, 60000])::BIGINT AS window_size_ms)
)
SELECT window_size_ms, click_threshold, count(user_id) AS alert_count,
    count(DISTINCT user_id) AS flagged_users,
    count(DISTINCT user_id) FILTER (label = 'automated') AS automated_users,
    count(DISTINCT user_id) FILTER (label = 'human') AS human_users
FROM rules
LEFT JOIN windows ON size_ms = window_size_ms AND clicks > click_threshold
LEFT JOIN labels USING (user_id)
GROUP BY ALL"""

PAGE_CLICKS_WITHOUT_BURSTS = f"""
WITH {ARCHIVE_EVENTS}, {BURST_CLICKS},
clicks AS (
    SELECT *, arrival_seq IN (FROM burst_clicks) AS in_burst
    FROM used WHERE event_type = 'click' AND page_id IS NOT NULL
)
SELECT {utc_date("event_time_ms")} AS event_date, page_id, page_section,
    count(*) FILTER (in_burst) AS burst_clicks, count(*) FILTER (NOT in_burst) AS clean_clicks,
    count(DISTINCT user_id) FILTER (NOT in_burst) AS clean_users
FROM clicks LEFT JOIN site_pages USING (page_id) GROUP BY ALL"""

BURST_RINGS = f"""
WITH RECURSIVE {ARCHIVE_EVENTS},
hammering AS (
    SELECT user_id, page_id, {MINUTE} AS minute_ms
    FROM used WHERE event_type = 'click' GROUP BY ALL HAVING count(*) > 10
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM hammering a JOIN hammering b USING (page_id, minute_ms) WHERE a.user_id <> b.user_id
),
reachable(user_id, reached) AS (
    SELECT * FROM links
    UNION
    SELECT user_id, other FROM reachable JOIN links ON reached = one
)
SELECT user_id, min(reached) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY ALL"""
