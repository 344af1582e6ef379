"""Human-readable log messages that streaming jobs attach to their output rows."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.settings import SECOND_MS

# Message templates. Log consumers match on this text, so preserve whitespace and punctuation.
RUNNING_COUNT_LINE = "User: {user_id}, Event Count: {event_count}"
WINDOW_COUNT_LINE = (
    "User: {user_id}, Count: {event_count}, Window: {window_start_ms} - {window_end_ms}"
)
BURST_ALERT_LINE = (
    "User {user_id} has clicked {click_count} times in the last {seconds} seconds."
)
RECEIVED_LINE = "Received event for user:{user_id} at timestamp: {time_ms}"
TIMEOUT_LINE = "Session timed out for user:{user_id} at timestamp: {time_ms}"


def running_count_message() -> Column:
    """Format the running count message from ``user_id`` and ``event_count``."""
    return _render_template(RUNNING_COUNT_LINE)


def window_count_message() -> Column:
    """Format the window count message from ``user_id``, ``event_count`` and the window bounds."""
    return _render_template(WINDOW_COUNT_LINE)


def burst_alert_message(window_ms: int) -> Column:
    """Format the burst alert from ``user_id``, ``click_count`` and the exact window duration."""
    seconds = f"{window_ms / SECOND_MS:.3f}".rstrip("0").rstrip(".")
    return _render_template(BURST_ALERT_LINE.replace("{seconds}", seconds))


def session_message() -> Column:
    """Format a session message from ``kind`` (received or timeout), ``user_id`` and ``time_ms``."""
    is_timeout = F.col("kind") == "timeout"
    return F.when(is_timeout, _render_template(TIMEOUT_LINE)).otherwise(
        _render_template(RECEIVED_LINE)
    )


def _render_template(template: str) -> Column:
    """Substitute columns for placeholders, avoiding the per-row parsing of ``format_string``."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)
