"""Click rings: users linked, directly or transitively, by bursts on the same page and minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.events import CLICK
from clicktide.functions.time import floor_ms
from clicktide.operators.components import connected_components
from clicktide.operators.counts import filter_by_event_type
from clicktide.operators.joins import with_group_totals
from clicktide.settings import BURST_RULE, MINUTE_MS
from clicktide.storage.workspace import materialize


def detect_burst_rings(
    events: DataFrame, threshold: int = BURST_RULE.threshold
) -> DataFrame:
    """Return one row per ring member, with the ring's id (its minimum user id) and size.

    A burst is more than ``threshold`` clicks by one user on one page in one minute. Users with a
    burst on the same page and minute each get an edge to the group's minimum user id rather than
    to one another, so the edge count grows linearly with users instead of quadratically.
    """
    group_keys = ["page_id", "minute_ms"]
    bursts = materialize(
        filter_by_event_type(events, CLICK)
        .where(F.col("page_id").isNotNull())
        .groupBy(
            "page_id",
            floor_ms("event_time_ms", MINUTE_MS).alias("minute_ms"),
            "user_id",
        )
        .count()
        .where(F.col("count") > threshold)
    )
    edges = (
        with_group_totals(
            bursts, group_keys, [F.min("user_id").alias("low")], spread_by="user_id"
        )
        .select(F.col("user_id").alias("high"), "low")
        .where(F.col("high") != F.col("low"))
    )
    members = connected_components(edges).toDF("user_id", "ring_id")
    rings = with_group_totals(
        members, ["ring_id"], [F.count("*").alias("ring_size")], "user_id"
    )
    return rings.select("user_id", "ring_id", "ring_size")
