"""Registry of streaming jobs by name. Each is started as ``start(spark, job, **parameters)``."""

from clicktide.streaming import (
    landing,
    live_tables,
    running_counts,
    shopping,
    timeouts,
    watermarked,
    window_counts,
)

STREAM_JOBS = {
    "running-count": running_counts.start_running_count,
    "window-count": window_counts.start_window_count,
    "burst-alerts": window_counts.start_burst_alerts,
    "session-timers": timeouts.start_session_timers,
    "landing": landing.start_landing,
    "offset-count": running_counts.start_offset_count,
    "expiring-count": running_counts.start_expiring_count,
    "scheduled-window-count": watermarked.start_batch_window_count,
    "session-timeouts": timeouts.start_session_timeouts,
    "closed-sessions": timeouts.start_closed_sessions,
    "idle-timeouts": timeouts.start_idle_timeouts,
    "retry-free-alerts": window_counts.start_retry_free_alerts,
    "section-traffic": watermarked.start_section_traffic,
    "abandoned-baskets": shopping.start_abandoned_baskets,
    "payments-after-burst": shopping.start_payments_after_burst,
    "user-state": live_tables.start_user_state,
    "live-counts": live_tables.start_live_counts,
    "heavy-users": live_tables.start_heavy_users,
}
