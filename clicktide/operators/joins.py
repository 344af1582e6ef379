"""Join strategies for skewed keys and tables that are too large to fit in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.storage.workspace import materialize

BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ROW = 32
_MASK_BITS = 64
# Up to this many tasks, 64 salts split a group with a third of all rows into about one task each.
_TASKS_PER_MASK = 4 * _MASK_BITS
_PROBES_PER_TASK = 16
# At this load, the Bloom filter has a false positive rate of about 40%.
_KEYS_PER_FILTER_WORD = 32


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate whether a materialized DataFrame fits within :data:`BROADCAST_BYTES`."""
    size_bytes = df.count() * _BYTES_PER_ROW
    if 0 < size_bytes <= BROADCAST_BYTES and any(
        dtype != "bigint" for _, dtype in df.dtypes
    ):
        size_bytes += df.select(
            F.sum(F.octet_length(F.struct("*").cast("string")))
        ).first()[0]
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits; otherwise a join shuffles it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table, using a broadcast join if it fits or else a salted join."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, spread_by, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a key salted across all partitions, replicating ``lookup`` rows per salt in use."""
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), shuffle_partitions(df))
    )
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    Rows are salted. The aggregation uses a map-side combine and records the salts in use in a
    bitmask, so its result is replicated only to those salts. With many shuffle partitions, skewed
    groups get additional salts. Groups that have a null key or fail ``having`` are dropped.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), _MASK_BITS).cast("int")
    )
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, _salt)) AS _salt")
    )
    if having is not None:
        groups = groups.where(having)
    used_salts = F.expr(
        f"filter(sequence(0, {_MASK_BITS - 1}), n -> bit_get(_salt, n) = 1)"
    )
    replicated = groups.withColumn("_salt", F.explode(used_salts))
    if shuffle_partitions(df) > _TASKS_PER_MASK:
        salted, replicated = _salt_skewed_groups(
            salted, replicated, F.xxhash64(*keys), spread_by
        )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that do not, minimizing the shuffle.

    ``keys`` is a materialized table with a single column, named after the join key in ``df``. If
    it is too large to broadcast, a bounded-size Bloom filter is broadcast instead, and only the
    rows that pass it are shuffled for the exact match. If there are enough keys to saturate the
    filter, all rows are shuffled.
    """
    (field,) = keys.schema
    key = df[field.name].cast(field.dataType)
    lookup_key = keys[field.name]
    n_words = BROADCAST_BYTES // _BYTES_PER_ROW
    candidates, pruned = df, df.limit(0)
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    elif keys.count() <= n_words * _KEYS_PER_FILTER_WORD:
        word, mask = _bloom_word_and_mask(lookup_key, n_words)
        bloom = materialize(
            keys.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )
        word, mask = _bloom_word_and_mask(key, n_words)
        might_contain = (word == bloom["word"]) & (
            mask.bitwiseAND(bloom["bits"]) == mask
        )
        candidates, pruned = _split_by_match(
            df, F.broadcast(bloom), key.isNotNull() & might_contain
        )
    matched, unmatched = _split_by_match(candidates, keys, key == lookup_key)
    return matched, pruned.union(unmatched)


def _salt_skewed_groups(
    salted: DataFrame, replicated: DataFrame, group_hash: Column, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Re-salt both join sides, giving a skewed group one salt per partition its rows would fill.

    Group sizes are estimated from a sample, which affects only partitioning. Salt counts are
    multiples of 64, so each salt in the bitmask maps to a known set of new salts. The counts sum to
    at most the number of shuffle partitions, which bounds the broadcast size.
    """
    n_partitions = shuffle_partitions(salted)
    fraction = min(1.0, _PROBES_PER_TASK * n_partitions / max(salted.count(), 1))
    sample = materialize(
        salted.select(group_hash.alias("_group")).sample(fraction, seed=0)
    )
    n_masks = F.floor(
        F.count("*") * n_partitions / (max(sample.count(), 1) * _MASK_BITS)
    ).cast("int")
    skewed = sample.groupBy("_group").agg(n_masks.alias("_masks")).where("_masks > 1")
    n_salts = F.coalesce("_masks", F.lit(1)) * _MASK_BITS

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_group", group_hash).join(
            F.broadcast(skewed), "_group", "left"
        )
        return joined.withColumn("_salt", salt).drop("_group", "_masks")

    return (
        with_salt(salted, F.pmod(F.xxhash64(spread_by), n_salts).cast("int")),
        with_salt(
            replicated, F.explode(F.sequence("_salt", n_salts - 1, F.lit(_MASK_BITS)))
        ),
    )


def _split_by_match(
    df: DataFrame, lookup: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    return df.join(lookup, condition, "left_semi"), df.join(
        lookup, condition, "left_anti"
    )


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the key's word index in a blocked Bloom filter and the mask of its two bits."""

    def hash_to_bucket(seed: int, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(seed)), n_buckets).cast("int")

    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, hash_to_bucket(n, _MASK_BITS)) for n in (1, 2)
    )
    return hash_to_bucket(0, n_words), first_bit.bitwiseOR(second_bit)
