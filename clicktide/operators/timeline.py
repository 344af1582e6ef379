"""Ordered scans (lag, lead, running sum, running maximum) that stay parallel under skew.

A plain window sends all rows of a key to one task, and an unpartitioned window sends the whole
table there. A :class:`Timeline` splits each skewed key into consecutive ranges (slices) and scans
each slice independently. Values needed from other slices, such as their total or their last row,
come from a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.time import as_column
from clicktide.operators.slicing import SLICE_COLUMN, slice_heavy_keys
from clicktide.storage.workspace import materialize


@dataclass(frozen=True)
class Scan:
    """Specification for computing one column over a timeline.

    ``summary`` aggregates a slice, given the sort key. ``carry`` computes the value carried into a
    slice from a window over the key's summaries. ``result`` combines that value with a window over
    the slice's own rows. A ``backward`` scan sorts both windows in descending order.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, WindowSpec], Column]
    backward: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _adjacent_row_scan(
    value: Column | str, boundary_agg: Callable, function_name: str
) -> Scan:
    # Call ``lag`` and ``lead`` by name, since only then can their default be a column.
    def shift(column: Column, default: Column) -> Column:
        return F.call_function(function_name, column, F.lit(1), default)

    return Scan(
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda summary, window: shift(summary, F.lit(None)).over(window),
        result=lambda carry, window: shift(as_column(value), carry).over(window),
    )


def lag_scan(value: Column | str) -> Scan:
    """Build a scan for the value in the key's previous row, or null for its first row."""
    return _adjacent_row_scan(value, F.max_by, "lag")


def lead_scan(value: Column | str) -> Scan:
    """Build a scan for the value in the key's next row, or null for its last row."""
    return _adjacent_row_scan(value, F.min_by, "lead")


def running_sum_scan(value: Column | str) -> Scan:
    """Build a scan for the inclusive running sum per key. Values must not be null."""
    return Scan(
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        result=lambda carry, window: F.sum(value).over(_cumulative_frame(window))
        + F.coalesce(carry, F.lit(0)),
    )


def preceding_max_scan(value: Column | str) -> Scan:
    """Build a scan for the maximum value in the key's preceding rows, or null if there is none."""
    return Scan(
        summary=lambda _: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        result=lambda carry, window: F.greatest(
            F.max(value).over(_preceding_frame(window)), carry
        ),
    )


def suffix_min_scan(value: Column | str) -> Scan:
    """Build a scan for the minimum value in the current row and the key's following rows."""
    return Scan(
        summary=lambda _: F.min(value),
        carry=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        result=lambda carry, window: F.least(
            F.min(value).over(_cumulative_frame(window)), carry
        ),
        backward=True,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in a total order within each key. Successive scans share one shuffle."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``. ``keys`` must be non-null and ``order`` unique per key.

        Without keys, all rows form one timeline. The key and order columns are read eagerly to
        compute slice boundaries, so materialize expensive input first.
        """
        sliced = slice_heavy_keys(df, keys, order, row_count)
        has_cuts = sliced is not None
        if not has_cuts:
            sliced = df.withColumn(SLICE_COLUMN, F.lit(None).cast("bigint"))
        return cls(sliced, tuple(keys), tuple(order), has_cuts)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns computed so far."""
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of the skewed keys that were split into slices."""
        return self.sliced.where(F.col(SLICE_COLUMN).isNotNull())

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Subsequent scans see only rows that match ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_column(self, name: str, value: Column) -> Timeline:
        """Add a column computed from the row or from :meth:`slice_window`."""
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def drop(self, *names: str) -> Timeline:
        """Drop the named columns."""
        return replace(self, sliced=self.sliced.drop(*names))

    def stored(
        self, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
    ) -> Timeline:
        """Materialize the rows if sliced. Each scan reads its input twice, which compounds."""
        return (
            replace(self, sliced=materialize_fn(self.sliced)) if self.has_cuts else self
        )

    def slice_window(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        direction = F.desc if backward else F.asc
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )

    def join_slices(self, per_slice: DataFrame) -> Timeline:
        """Left-join a table with one row per slice, reusing the shuffle that the scans need."""
        joined = self.sliced.join(
            per_slice.hint("shuffle_hash"), [*self.keys, SLICE_COLUMN], "left"
        )
        return replace(self, sliced=joined)

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column per named scan."""
        scans_by_carry_column = {f"_carry_{name}": scan for name, scan in scans.items()}
        results = {
            name: scan.result(F.col(carry_column), self.slice_window(scan.backward))
            for name, (carry_column, scan) in zip(scans, scans_by_carry_column.items())
        }
        with_carries = self._with_carries(scans_by_carry_column)
        return replace(
            self, sliced=with_carries.withColumns(results).drop(*scans_by_carry_column)
        )

    def _with_carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Add one column per named scan holding the value carried into the row's slice."""
        if not self.has_cuts:
            return self.sliced.withColumns(dict.fromkeys(scans, F.lit(None)))
        sort_key = F.struct(*self.order)
        key_window = Window.partitionBy(*self.keys)
        summaries = self.cut_rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
        )
        carries = {
            name: scan.carry(
                F.col(name),
                key_window.orderBy(
                    F.desc(SLICE_COLUMN) if scan.backward else SLICE_COLUMN
                ),
            )
            for name, scan in scans.items()
        }
        return self.join_slices(summaries.withColumns(carries)).sliced


def build_arrival_timeline(
    events: DataFrame, *keys: str, row_count: int | None = None
) -> Timeline:
    """Build a timeline of events in arrival order, per key or globally."""
    return Timeline.of(events, keys, ["arrival_seq"], row_count)


def build_user_timeline(events: DataFrame) -> Timeline:
    """Build a per-user timeline ordered by event time, breaking ties by arrival order."""
    return Timeline.of(events, ["user_id"], ["event_time_ms", "arrival_seq"])
