"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

_JSON_WHITESPACE = r"[ \t\r\n]*"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_JSON_SCALAR = rf"{_JSON_STRING}|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"


def _comma_separated_pattern(item: str) -> str:
    return rf"{_JSON_WHITESPACE}(?:{item}{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}{item}{_JSON_WHITESPACE})*)?"


def _json_object_pattern(value: str) -> str:
    return (
        r"\{"
        + _comma_separated_pattern(
            f"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{value}"
        )
        + r"\}"
    )


def _value(depth: int) -> str:
    """Build a regex that matches strict JSON values nested at most ``depth`` levels deep."""
    if depth == 0:
        return f"(?:{_JSON_SCALAR})"
    inner = _value(depth - 1)
    return rf"(?:{_JSON_SCALAR}|\[{_comma_separated_pattern(inner)}\]|{_json_object_pattern(inner)})"


_JSON_MEMBER = f"({_JSON_STRING}){_JSON_WHITESPACE}:{_JSON_WHITESPACE}({_value(2)})"


def _field_token_sql(name: str) -> str:
    return f"nullif(tokens[-list_position(list_reverse(names), '{name}')], 'null')"


def _token_text_sql(token: str) -> str:
    return f"""if({token} LIKE '"%', json_extract_string({token}, '$'), {token})"""


# `decoded`: every topic record with its event fields and rejection reason.
# `valid`: the valid events.
DECODED = f"""
objects AS (
    SELECT *, nullif(regexp_extract(payload, '^{_JSON_WHITESPACE}{_json_object_pattern(_value(2))}'), '') AS body
    FROM activity_topic
),
members AS (
    SELECT *,
        [json_extract_string(n, '$') FOR n IN regexp_extract_all(body, '{_JSON_MEMBER}', 1)] AS names,
        regexp_extract_all(body, '{_JSON_MEMBER}', 2) AS tokens
    FROM objects
),
last_tokens AS (
    SELECT *, {_field_token_sql("userId")} AS u, {_field_token_sql("eventId")} AS e, {_field_token_sql("eventType")} AS k,
        {_field_token_sql("pageId")} AS p, {_field_token_sql("timestamp")} AS t
    FROM members
),
fields AS (
    SELECT *, {_token_text_sql("u")} AS user_id, {_token_text_sql("e")} AS event_id, {_token_text_sql("k")} AS event_type,
        {_token_text_sql("p")} AS page_id,
        CASE
            WHEN t IS NULL THEN 0
            WHEN regexp_full_match({_token_text_sql("t")}, '[+-]?[0-9]+')
                THEN try_cast({_token_text_sql("t")} AS BIGINT)
            WHEN regexp_full_match(t, '[-0-9.]+') THEN try_cast(split_part(t, '.', 1) AS BIGINT)
            ELSE try_cast(trunc(try_cast(t AS DOUBLE)) AS BIGINT)
        END AS event_time_ms
    FROM last_tokens
),
decoded AS MATERIALIZED (
    SELECT * EXCLUDE (body, names, tokens, u, e, k, p, t),
        CASE
            WHEN body IS NULL THEN 'not_object'
            WHEN event_time_ms IS NULL OR list_has_any([u[1], e[1], k[1], p[1]], ['{{', '['])
                THEN 'bad_value'
            WHEN user_id IS NULL THEN 'no_user'
        END AS other_reason,
        if(NOT list_has_all(['userId', 'eventId', 'eventType', 'pageId', 'timestamp'], names),
            'unknown_field', other_reason) AS reason
    FROM fields
),
valid AS (SELECT * FROM decoded WHERE reason IS NULL)"""


def floor_to(value: str, width: int | str) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``width``."""
    return f"({value} - (({value} % {width}) + {width}) % {width})"


def utc_date(time_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_to(time_ms, 86_400_000)} // 86400000)::INT)"


RECEIVED_MS = f"({floor_to('epoch_us(received_at)', 1000)} // 1000)"
MINUTE = floor_to("event_time_ms", 60_000)

# Each of these defines `used`, a query's input events.
ARCHIVE_EVENTS = "used AS (SELECT * FROM activity_archive WHERE user_id IS NOT NULL)"
TOPIC_EVENTS = f"{DECODED}, used AS (SELECT * FROM valid)"
TIMED_TOPIC_EVENTS = f"{DECODED}, used AS (SELECT * FROM valid WHERE event_time_ms > 0)"

FINAL_CLOCK = "(SELECT max(event_time_ms) FROM used)"

# `clocked`: each input event with its clock, the maximum event time among earlier arrivals.
# `final`: the clock after the last arrival.
CLOCKED = """
clocked AS (
    SELECT *, max(event_time_ms) OVER (
        ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM used
),
final AS (SELECT max(event_time_ms) AS clock_ms FROM used)"""

# `timers`: the outcome of each input event's timer.
TIMER_OUTCOMES = """
timers AS (
    SELECT *, event_time_ms + 30000 AS timer_ms,
        CASE
            WHEN coalesce(lead(clock_ms) OVER w, (FROM final)) > event_time_ms + 35000 THEN 'fired'
            WHEN lead(arrival_seq) OVER w IS NOT NULL THEN 'cancelled'
            ELSE 'pending'
        END AS outcome
    FROM clocked
    WINDOW w AS (PARTITION BY user_id ORDER BY arrival_seq)
)"""
TIMERS = f"{CLOCKED}, {TIMER_OUTCOMES}"


def click_window_ctes(
    events: str = "used", slide_ms: int = 5_000, threshold: int = 10
) -> str:
    """Build the CTEs for sliding click windows.

    `memberships` assigns each click to its six windows, `windows` counts clicks per user and
    window, and `flagged` keeps the windows above ``threshold``.
    """
    return f"""
memberships AS (
    SELECT e.*, {floor_to("event_time_ms", slide_ms)} - back * {slide_ms} AS window_start_ms
    FROM (SELECT *, unnest(range(6)) AS back FROM {events} WHERE event_type = 'click') e
),
windows AS (
    SELECT user_id, window_start_ms, window_start_ms + {6 * slide_ms} AS window_end_ms,
        count(*) AS click_count
    FROM memberships GROUP BY ALL
),
flagged AS (SELECT * FROM windows WHERE click_count > {threshold})"""


# `burst_clicks`: the arrival_seq of every click in a flagged window of its user.
BURST_CLICKS = f"""{click_window_ctes()},
burst_clicks AS (
    SELECT DISTINCT arrival_seq FROM memberships JOIN flagged USING (user_id, window_start_ms)
)"""


def session_ctes(gap_ms: int = 30_000) -> str:
    """Build the sessionization CTEs.

    `numbered` has each input event's step and session number; `sessions` has one row per session.
    """
    return f"""
paused AS (
    SELECT *, row_number() OVER w AS step, event_time_ms - lag(event_time_ms) OVER w AS pause_ms
    FROM used
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time_ms, arrival_seq)
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms IS NULL OR pause_ms > {gap_ms})
        OVER (PARTITION BY user_id ORDER BY step) AS session_no
    FROM paused
),
sessions AS (
    SELECT user_id, session_no, min(event_time_ms) AS session_start_ms,
        max(event_time_ms) AS session_end_ms, count(*) AS event_count,
        count(*) FILTER (event_type = 'click') AS click_count,
        count(DISTINCT page_id) AS page_count,
        first(page_id ORDER BY step) AS entry_page_id, last(page_id ORDER BY step) AS exit_page_id
    FROM numbered GROUP BY ALL
)"""
