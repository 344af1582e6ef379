"""DuckDB SQL queries for the user journey reports."""

from clicktide.plans.common_sql import ARCHIVE_EVENTS, session_ctes, utc_date

_SESSION_WINDOW_CLAUSE = "WINDOW w AS (PARTITION BY user_id, session_no ORDER BY step)"

PAGE_DWELL_AND_EXITS = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()},
placed AS (
    SELECT *, lead(event_time_ms) OVER w - event_time_ms AS dwell_ms, row_number() OVER w AS place
    FROM numbered {_SESSION_WINDOW_CLAUSE}
)
SELECT page_id, count(*) AS event_count, coalesce(sum(dwell_ms), 0)::BIGINT AS total_dwell_ms,
    count(*) FILTER (place = 1) AS entry_count, count(*) FILTER (dwell_ms IS NULL) AS exit_count,
    count(DISTINCT (user_id, session_no)) AS session_count, exit_count / session_count AS exit_rate
FROM placed WHERE page_id IS NOT NULL GROUP BY page_id"""

PAGE_TRANSITIONS = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()},
moves AS (
    SELECT user_id, lag(page_id) OVER w AS from_page_id, page_id AS to_page_id
    FROM numbered {_SESSION_WINDOW_CLAUSE}
)
SELECT from_page_id, to_page_id, count(*) AS move_count, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page_id) AS move_share
FROM moves WHERE from_page_id <> to_page_id GROUP BY from_page_id, to_page_id"""

PAYMENT_FUNNEL = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()},
trails AS (
    SELECT min(event_time_ms) AS start_ms, string_agg(page_section, ' ' ORDER BY step)
        FILTER (page_section IN ('catalog', 'item', 'basket', 'payment')) AS trail
    FROM numbered LEFT JOIN site_pages USING (page_id) GROUP BY user_id, session_no
)
SELECT {utc_date("start_ms")} AS session_date, count(*) AS session_count,
    count(*) FILTER (trail LIKE '%catalog%') AS reached_catalog,
    count(*) FILTER (trail LIKE '%catalog%item%') AS reached_item,
    count(*) FILTER (trail LIKE '%catalog%item%basket%') AS reached_basket,
    count(*) FILTER (trail LIKE '%catalog%item%basket%payment%') AS reached_payment
FROM trails GROUP BY ALL"""

TOP_PAGE_PATHS = f"""
WITH {ARCHIVE_EVENTS}, {session_ctes()},
visits AS (
    SELECT * FROM numbered WHERE page_id IS NOT NULL {_SESSION_WINDOW_CLAUSE}
    QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER w
),
triples AS (
    SELECT user_id, session_no, page_id AS first_page_id, lead(page_id) OVER w AS second_page_id,
        lead(page_id, 2) OVER w AS third_page_id
    FROM visits {_SESSION_WINDOW_CLAUSE}
),
paths AS (
    SELECT first_page_id, second_page_id, third_page_id,
        count(DISTINCT (user_id, session_no)) AS session_count, count(*) AS occurrence_count
    FROM triples WHERE third_page_id IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (
    ORDER BY session_count DESC, first_page_id, second_page_id, third_page_id))::INT AS path_rank, *
FROM paths QUALIFY path_rank <= 100"""
