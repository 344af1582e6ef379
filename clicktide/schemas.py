"""Explicit schemas for the input tables. Schema inference is not used."""

# The five event fields, in serialization order.
EVENT_FIELDS = ("user_id", "event_id", "event_type", "page_id", "event_time_ms")

EVENT_SCHEMA = "user_id string, event_id string, event_type string, page_id string, event_time_ms bigint"

TOPIC_SCHEMA = (
    "arrival_seq bigint, topic_partition int, message_key string, payload string, "
    "received_at timestamp"
)
# The columns of Spark's Kafka source that the jobs use.
BROKER_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
ARCHIVE_SCHEMA = f"arrival_seq bigint, {EVENT_SCHEMA}, received_at timestamp"
BACKFILL_SCHEMA = f"upload_seq bigint, {EVENT_SCHEMA}, uploaded_at timestamp"
VERDICTS_SCHEMA = (
    "review_id bigint, user_id string, verdict string, reviewed_at timestamp"
)
SITE_PAGES_SCHEMA = "page_id string, page_section string"

# The files store ``ts`` without a time zone. Declaring it as ``timestamp`` reads it as UTC,
# regardless of the session time zone.
SHARED_EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp, user_id bigint, event_type string, props string"
)
