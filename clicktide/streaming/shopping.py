"""Streaming jobs that detect abandoned baskets and payments following a click burst."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.events import has_time, is_click
from clicktide.functions.time import add_ms
from clicktide.operators.bursts import find_events_after_alerts
from clicktide.operators.enrichment import BASKET, PAYMENT, with_section
from clicktide.operators.lateness import clock_time_columns
from clicktide.operators.timers import has_expired
from clicktide.settings import ALLOWED_DELAY_MS, BURST_RULE, MINUTE_MS, BurstRule
from clicktide.streaming.batches import (
    MicroBatch,
    read_for_batches,
    start_micro_batches,
)
from clicktide.streaming.runtime import StreamJob
from clicktide.streaming.watermarked import (
    group_by_session,
    filter_after_watermark,
    start_watermarked_stream,
    with_watermark,
)
from clicktide.streaming.window_counts import WindowCounter


def start_abandoned_baskets(
    spark: SparkSession,
    job: StreamJob,
    pages: DataFrame,
    patience_ms: int = 5 * MINUTE_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append a row when no basket or payment event follows a basket event within the timeout.

    Basket and payment events are sessionized with a gap of ``patience_ms``. Open sessions track
    the pending deadlines, and a session that ends on a basket page is an abandoned basket.
    """
    is_basket_or_payment = F.col("page_section").isin(BASKET, PAYMENT)
    basket_time_ms = F.when(F.col("page_section") == BASKET, F.col("event_time_ms"))

    def find_abandoned_baskets(events: DataFrame) -> DataFrame:
        # A payment exactly at the deadline still counts, so the watermark must pass the deadline.
        watermarked = with_watermark(
            with_section(events.where(has_time()), pages), delay_ms + 1
        )
        return (
            group_by_session(
                filter_after_watermark(watermarked, is_basket_or_payment), patience_ms
            )
            .agg(
                F.max(basket_time_ms).alias("basket_time_ms"),
                F.max("event_time_ms").alias("last"),
            )
            .where(F.col("basket_time_ms") == F.col("last"))
            .withColumn("deadline_ms", F.unix_millis("session_window.end"))
            .select("user_id", "basket_time_ms", "deadline_ms")
        )

    return start_watermarked_stream(spark, job, ["page_id"], find_abandoned_baskets)


def start_payments_after_burst(
    spark: SparkSession,
    job: StreamJob,
    pages: DataFrame,
    rule: BurstRule = BURST_RULE,
    lookback_ms: int = 5 * MINUTE_MS,
    delay_ms: int = ALLOWED_DELAY_MS,
) -> StreamingQuery:
    """Append each payment-page event that occurs at most ``lookback_ms`` after a burst ends.

    A payment is buffered until the watermark passes it, at which point all earlier alerts are
    known. Payments behind an earlier batch's watermark are dropped as late. The state holds open
    click windows, buffered payments and alerts still within the lookback period. A stream-stream
    join could not distribute payments with the same user and timestamp across tasks.
    """
    if lookback_ms % rule.slide_ms:
        raise ValueError("lookback_ms must be a multiple of the rule's slide_ms")
    counter = WindowCounter(rule.window_ms, rule.slide_ms, delay_ms)

    def is_behind_watermark(time_ms: Column | str, clock_ms: int | None) -> Column:
        return has_expired(time_ms, F.lit(clock_ms), delay_ms)

    def emit_payments(batch: MicroBatch) -> None:
        new_alerts = (
            counter.advance(batch)
            .where(F.col("count") > rule.threshold)
            .select(
                "user_id",
                (F.col("window_start_ms") + rule.window_ms).alias("window_end_ms"),
            )
        )
        new_payments = (
            with_section(batch.events.where(has_time()), pages)
            .where(F.col("page_section") == PAYMENT)
            .where(~is_behind_watermark("event_time_ms", batch.clock.before))
            .select("arrival_seq", "user_id", "event_time_ms")
        )
        alerts = batch.cache(batch.with_carried("alerts", new_alerts))
        payments = batch.cache(batch.with_carried("payments", new_payments))

        is_ready = is_behind_watermark("event_time_ms", batch.clock.after)
        is_alert_expired = is_behind_watermark(
            add_ms("window_end_ms", lookback_ms), batch.clock.after
        )
        batch.emit(
            find_events_after_alerts(
                payments.where(is_ready), alerts, lookback_ms, rule.slide_ms
            )
        )
        batch.carry("payments", payments.where(~is_ready))
        batch.carry("alerts", alerts.where(~is_alert_expired))

    is_counted = (is_click() & has_time()).alias("is_counted")
    records = read_for_batches(
        spark, job, ["user_id", "page_id", "event_time_ms", is_counted]
    )
    return start_micro_batches(records, job, emit_payments, clock_time_columns())
