"""Enrich events with page sections and derive user labels from manual review verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_SECTION = "unknown"
BASKET = "basket"
PAYMENT = "payment"

AUTOMATED = "automated"
HUMAN = "human"


def with_section(
    df: DataFrame, pages: DataFrame, default: str | None = None
) -> DataFrame:
    """Add ``page_section`` from the page table, filling missing values with ``default``.

    The join has no hint. Spark broadcasts the page table if its file size is below the broadcast
    threshold, and shuffles it otherwise.
    """
    joined = df.join(pages.select("page_id", "page_section"), "page_id", "left")
    return joined if default is None else joined.fillna({"page_section": default})


def get_latest_user_labels(verdicts: DataFrame) -> DataFrame:
    """Return each user's latest automated or human verdict as ``label``, with ``reviewed_at``."""
    latest = F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("latest")
    return (
        verdicts.where(F.col("verdict").isin(AUTOMATED, HUMAN))
        .groupBy("user_id")
        .agg(latest)
        .select("user_id", F.col("latest.verdict").alias("label"), "latest.reviewed_at")
    )
