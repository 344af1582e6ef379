"""Mitigate skew by splitting keys too large for one task into contiguous, ordered slices.

Slice boundaries are quantiles of a small sample, as in Spark's range partitioning. They only
determine where a row is processed: no rows are dropped, and results computed from the slices do
not depend on the boundaries.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A row's slice id, increasing with the sort order within its key; null if the key is not split.
SLICE_COLUMN = "_slice"

# Spark session config key for the minimum slice size that justifies a separate task.
MIN_SLICE_ROWS_SETTING = "spark.clicktide.minSliceRows"

_MIN_SLICE_ROWS = 4_096
# Slices are hash partitioned, so the load is balanced only if each shuffle partition gets many.
_SLICES_PER_PARTITION = 32
# Together these cap the sample at about a million rows of three numbers, regardless of input size.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32
# Below this limit, two integers are equal if and only if they are equal as doubles.
_EXACT_DOUBLE_LIMIT = 2**53
_PART_COLUMN = "_part"


def slice_heavy_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_count: int | None = None,
) -> DataFrame | None:
    """Return ``df`` with ``SLICE_COLUMN`` added, or ``None`` if no key needs to be split.

    ``order_cols`` names one or two non-null integer or boolean columns. When too many rows share a
    value of the first, as duplicate events do, they are split by the second. Pass an approximate
    ``row_count`` to avoid an extra pass over the data.
    """
    row_count = df.count() if row_count is None else row_count
    slice_count = _choose_slice_count(df.sparkSession, row_count)
    if slice_count <= 1:
        return None

    key_hash = F.xxhash64(F.lit(0), *keys)
    sample = (
        df.sample(
            fraction=min(1.0, slice_count * _SAMPLES_PER_SLICE / row_count), seed=0
        )
        .select(key_hash, *[F.col(name).cast("double") for name in order_cols])
        .toArrow()
    )
    hashes, *order_values = (column.to_numpy() for column in sample.columns)
    step = max(1, sample.num_rows // slice_count)
    distinct_hashes, hash_counts = np.unique(hashes, return_counts=True)
    heavy_hashes = distinct_hashes[hash_counts >= 2 * step]
    if not heavy_hashes.size:
        return None

    is_heavy = np.isin(hashes, heavy_hashes)
    bounds, bound_counts = np.unique(
        np.sort(order_values[0][is_heavy])[::step], return_counts=True
    )
    sliced = _with_bucket(df, order_cols[0], bounds, SLICE_COLUMN)
    slice_id = F.col(SLICE_COLUMN)

    skewed_values = bounds[(bound_counts > 1) & (np.abs(bounds) < _EXACT_DOUBLE_LIMIT)]
    if skewed_values.size and len(order_cols) > 1:
        tiebreak_values = order_values[1][
            is_heavy & np.isin(order_values[0], skewed_values)
        ]
        tiebreak_bounds = np.unique(np.sort(tiebreak_values)[::step])
        sliced = _with_bucket(sliced, order_cols[1], tiebreak_bounds, _PART_COLUMN)
        # A skewed value is its bucket's lower bound, so the other rows sort after all its parts.
        last_part = tiebreak_bounds.size + 1
        is_skewed = F.col(order_cols[0]).cast("double").isin(skewed_values.tolist())
        slice_id = slice_id * (last_part + 1) + F.when(
            is_skewed, F.col(_PART_COLUMN)
        ).otherwise(last_part)

    slice_id = F.when(key_hash.isin(heavy_hashes.tolist()), slice_id.cast("bigint"))
    return sliced.select(*df.columns, slice_id.alias(SLICE_COLUMN))


def salt_heavy_keys(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``salt`` that splits each heavy key's events by arrival order; 0 for other keys."""
    sliced = slice_heavy_keys(events, keys, ["arrival_seq"])
    if sliced is None:
        return events.withColumn("salt", F.lit(0))
    return sliced.withColumn("salt", F.zeroifnull(SLICE_COLUMN)).drop(SLICE_COLUMN)


def _choose_slice_count(spark: SparkSession, row_count: int) -> int:
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        row_count // int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))),
        _MAX_SLICES,
    )


def _with_bucket(
    df: DataFrame, input_col: str, bounds: np.ndarray, output_col: str
) -> DataFrame:
    """Add each row's bucket index: the number of ``bounds`` less than or equal to its value."""
    value_col = f"{output_col}_value"
    splits = [-np.inf, *bounds.tolist(), np.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=value_col, outputCol=output_col)
    return bucketizer.transform(
        df.withColumn(value_col, F.col(input_col).cast("double"))
    )
