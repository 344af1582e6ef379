"""DuckDB SQL queries for decoding, landing and export results and data quality reports."""

from clicktide.plans.common_sql import DECODED, RECEIVED_MS, floor_to, utc_date

DECODE_EVENTS = f"""
WITH {DECODED}
SELECT arrival_seq, user_id, event_id, event_type, page_id, event_time_ms FROM valid"""

ENCODE_EVENTS = """
SELECT arrival_seq, user_id AS message_key,
    json_object('userId', user_id, 'eventId', event_id, 'eventType', event_type,
        'pageId', page_id, 'timestamp', event_time_ms)::VARCHAR AS payload
FROM activity_archive"""

REJECTED_RECORDS = f"""
WITH {DECODED}
SELECT arrival_seq, topic_partition, message_key, payload, reason
FROM decoded WHERE reason IS NOT NULL"""

STRICT_DECODE_STOP_POINTS = f"""
WITH {DECODED},
stopped AS (
    SELECT *, min(arrival_seq) FILTER (reason <> 'no_user')
        OVER (PARTITION BY topic_partition) AS stop_arrival_seq
    FROM decoded
)
SELECT topic_partition, stop_arrival_seq,
    max(payload) FILTER (arrival_seq = stop_arrival_seq) AS stop_payload,
    count(*) FILTER (stop_arrival_seq IS NULL OR arrival_seq < stop_arrival_seq) AS decoded_count,
    count(*) FILTER (arrival_seq >= stop_arrival_seq) AS blocked_count
FROM stopped GROUP BY ALL"""

TOPIC_QUALITY_REPORT = f"""
WITH {DECODED},
timed AS (SELECT *, {floor_to(RECEIVED_MS, 600_000)} AS interval_start_ms FROM decoded),
keyed AS (
    SELECT *, count(message_key)
        OVER (PARTITION BY topic_partition, interval_start_ms, message_key) AS key_count
    FROM timed
)
SELECT topic_partition, interval_start_ms, count(*) AS record_count,
    count(*) FILTER (reason <> 'no_user') AS malformed_count,
    count(*) FILTER (reason = 'no_user') AS no_user_count,
    count(*) FILTER (reason IS NULL AND event_time_ms = 0) AS missing_time_count,
    count(*) FILTER (reason IS NULL AND message_key IS DISTINCT FROM user_id) AS wrong_key_count,
    max(key_count) AS top_key_count, max(coalesce(strlen(payload), 0)) AS max_payload_bytes
FROM keyed GROUP BY ALL"""

TOPIC_LANDING_JOB = f"""
WITH {DECODED}
SELECT if(reason IS NULL, 'events', 'quarantine') AS destination,
    {utc_date(f"if(reason IS NULL, event_time_ms, {RECEIVED_MS})")} AS partition_date,
    count(*) AS row_count, min(arrival_seq) AS first_arrival_seq,
    max(arrival_seq) AS last_arrival_seq
FROM decoded GROUP BY ALL"""

JSON_LINES_EXPORT_RELOAD = f"""
SELECT {utc_date(RECEIVED_MS)} AS export_date, user_id, event_id, event_type, page_id, event_time_ms
FROM activity_archive"""

DEDUPLICATED_EVENTS = """
SELECT min(arrival_seq) AS arrival_seq, user_id, event_id, event_type, page_id, event_time_ms,
    count(*) AS copy_count
FROM activity_archive GROUP BY ALL"""

EVENT_ID_COLLISIONS = """
SELECT event_id, count(*) AS row_count,
    count(DISTINCT (user_id, event_type, page_id, event_time_ms)) AS distinct_events,
    count(DISTINCT user_id) AS distinct_users
FROM activity_archive WHERE event_id IS NOT NULL GROUP BY event_id HAVING distinct_events > 1"""

STREAM_PUBLISH_JOB = f"""
SELECT message_key, if(message_key IS NULL, NULL,
    row_number() OVER (PARTITION BY message_key ORDER BY arrival_seq)) AS key_position, payload
FROM ({ENCODE_EVENTS})"""

QUARANTINE_RECOVERY_JOB = f"""
WITH {DECODED}
SELECT arrival_seq, if(reason IS NULL, 'landed', 'recovered') AS status, user_id, event_id,
    event_type, page_id, event_time_ms
FROM decoded WHERE other_reason IS NULL
UNION ALL BY NAME
SELECT arrival_seq, 'quarantined' AS status, payload, other_reason AS reason
FROM decoded WHERE other_reason IS NOT NULL"""
