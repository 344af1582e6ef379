"""Track a streaming job's position per topic partition and the maxima of its time columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Row


class OutOfOrderError(ValueError):
    """Raised when a micro-batch has a record at or before its partition's last processed one."""


class EventTimeClock(NamedTuple):
    """The running maximum of each tracked time column, before and after a micro-batch.

    The clock value is the minimum of these maxima, or ``None`` until every column has a value.
    """

    starts: Sequence[int | None]
    ends: Sequence[int | None]

    @property
    def before(self) -> int | None:
        """The clock value at the start of the micro-batch."""
        return None if None in self.starts else min(self.starts)

    @property
    def after(self) -> int | None:
        """The clock value at the end of the micro-batch."""
        return None if None in self.ends else min(self.ends)


@dataclass(frozen=True)
class Progress:
    """Cumulative progress as of a micro-batch. Stored as JSON, so partition keys are strings.

    ``partition_times`` holds each partition's maximum of the first tracked time column.
    ``settled_time`` is the highest value that the minimum across known partitions has reached.
    """

    latest_times: list[int | None]
    event_count: int = 0
    last_arrivals: dict[str, int] = field(default_factory=dict)
    partition_times: dict[str, int] = field(default_factory=dict)
    settled_time: int | None = None

    def require_order(self, partition_stats: Iterable[Row]) -> None:
        """Raise unless each partition's new records follow its last processed ``arrival_seq``."""
        for stats in partition_stats:
            last_seq = self.last_arrivals.get(str(stats.topic_partition))
            if last_seq is not None and stats.first_seq <= last_seq:
                raise OutOfOrderError(
                    f"partition {stats.topic_partition} delivered arrival_seq {stats.first_seq} "
                    f"after {last_seq} had been processed"
                )

    def advanced(self, partition_stats: Sequence[Row]) -> Progress:
        """Return the progress updated with one batch's per-partition statistics."""
        arrivals = dict(self.last_arrivals)
        times = dict(self.partition_times)
        for stats in partition_stats:
            if stats.topic_partition is not None:
                partition_id = str(stats.topic_partition)
                arrivals[partition_id] = _max_or_none(
                    [arrivals.get(partition_id), stats.last_seq]
                )
                if stats.times and stats.times[0] is not None:
                    times[partition_id] = _max_or_none(
                        [times.get(partition_id), stats.times[0]]
                    )
        return Progress(
            list(
                map(
                    _max_or_none,
                    zip(self.latest_times, *(stats.times for stats in partition_stats)),
                )
            ),
            self.event_count + sum(stats.event_count for stats in partition_stats),
            arrivals,
            times,
            _max_or_none([self.settled_time, min(times.values(), default=None)]),
        )


def _max_or_none(values: Iterable[int | None]) -> int | None:
    return max(set(values) - {None}, default=None)
