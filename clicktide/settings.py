"""Default durations and thresholds for the jobs. Times are in milliseconds."""

from dataclasses import dataclass

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_DAYS = 7

# Tumbling window duration for per-user event counts.
COUNT_WINDOW_MS = MINUTE_MS
# Watermark delay relative to the maximum event time seen.
ALLOWED_DELAY_MS = 5 * SECOND_MS
# Inactivity gap after which a user's session times out.
SESSION_GAP_MS = 30 * SECOND_MS


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` naming the first argument that is zero or negative."""
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, got {value}")


def require_non_negative(**values: int) -> None:
    """Raise ``ValueError`` naming the first argument that is negative."""
    for name, value in values.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative, got {value}")


@dataclass(frozen=True)
class BurstRule:
    """Burst detection rule: more than ``threshold`` clicks by one user in a sliding window."""

    window_ms: int = 30 * SECOND_MS
    slide_ms: int = 5 * SECOND_MS
    threshold: int = 10

    def __post_init__(self) -> None:
        require_positive(window_ms=self.window_ms, slide_ms=self.slide_ms)
        require_non_negative(threshold=self.threshold)
        if self.window_ms % self.slide_ms:
            raise ValueError("window_ms must be a multiple of slide_ms")


BURST_RULE = BurstRule()
