import pytest
from pyspark.sql import functions as F

from clicktide.operators import joins
from tests.support import get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with one row each for keys 0 and 1 and the rest on hot key 2."""
    return spark.range(600).withColumn("key", F.least("id", F.lit(2)))


def test_group_totals_are_joined_to_every_row_of_hot_key(skewed):
    totals = joins.with_group_totals(
        skewed, ["key"], [F.count("*").alias("n")], spread_by="id"
    )

    assert rows(totals, "id", "n") == [(n, 1 if n < 2 else 598) for n in range(600)]


def test_hot_key_salting_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 320)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(8_000, numPartitions=2).withColumn(
        "key", F.least("id", F.lit(500))
    )
    totals = joins.with_group_totals(
        df, ["key"], [F.count("*").alias("n")], spread_by="id"
    )

    actual = rows(totals.withColumn("task", F.spark_partition_id()), "id", "n", "task")
    assert [row[:2] for row in actual] == [
        (n, 1 if n < 500 else 7_500) for n in range(8_000)
    ]
    assert len({partition_id for _, _, partition_id in actual[500:]}) > 128
    assert totals.columns == ["key", "id", "n"]


def test_group_totals_handle_empty_input_with_many_shuffle_partitions(
    skewed, monkeypatch
):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 100_000)

    assert (
        rows(joins.with_group_totals(skewed.limit(0), ["key"], [F.count("*")], "id"))
        == []
    )


@pytest.mark.parametrize(("width", "is_salted"), [(10, False), (1_000, True)])
def test_lookup_table_is_salted_when_too_large_to_broadcast(
    spark, skewed, monkeypatch, width, is_salted
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    lookup_df = spark.range(1, 4).selectExpr(
        "id AS key", f"repeat(id, {width}) AS value"
    )
    joined_df = joins.lookup_join(skewed, lookup_df, "key", spread_by="id", how="left")

    assert ("_salt" in get_physical_plan(joined_df)) == is_salted
    assert rows(joined_df, "value") == [
        (None,),
        ("1" * width,),
        *[("2" * width,)] * 598,
    ]


@pytest.mark.parametrize(
    ("limit", "is_screened"), [(2**20, False), (640, True), (64, False)]
)
def test_split_by_keys_result_is_independent_of_broadcast_threshold(
    spark, monkeypatch, limit, is_screened
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    columns = ["id AS word", "int(nullif(id % 2000, 0)) AS key", "0 AS bits"]
    df = spark.range(4_000).selectExpr(*columns)
    matched_df, unmatched_df = joins.split_by_keys(
        df, spark.range(0, 3_000, 10).toDF("key")
    )

    matched_ids = {n for n in range(0, 4_000, 10) if n % 2_000}
    assert ("xxhash64" in get_physical_plan(unmatched_df)) == is_screened
    assert matched_df.dtypes == unmatched_df.dtypes == df.dtypes
    assert rows(matched_df, "word") == [(n,) for n in sorted(matched_ids)]
    assert rows(unmatched_df, "word") == [
        (n,) for n in range(4_000) if n not in matched_ids
    ]
