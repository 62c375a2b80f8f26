"""Test salted joins against the equivalent plain joins."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows
from tripmart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    Skewed,
    broadcast_if_small,
    join_many_to_many,
    join_skewed,
)
from tripmart.sources.inputs import create_dataframe


@pytest.fixture
def lopsided(spark, setting):
    """Disable broadcast joins and return a skewed DataFrame: 50% of rows share one key and 10% have a null key."""
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting(HOT_KEY_SETTING, "20")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    row_id = F.col("id")
    return spark.range(2000).withColumn(
        "key", F.when(row_id < 1000, 0).when(row_id < 1800, row_id)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    labels = [
        (0, "first"),
        (0, "second"),
        (1000, "cold"),
        (None, "never matches"),
        (-1, "unused"),
    ]
    right_df = create_dataframe(spark, labels, {"key": "bigint", "label": "string"})
    salted_df = join_skewed(lopsided, right_df, "key", how)
    plain_df = lopsided.join(right_df, "key", how)
    assert salted_df.columns == plain_df.columns and rows(salted_df) == rows(plain_df)


def test_salted_join_spreads_hot_key_across_partitions(lopsided, setting):
    setting("spark.sql.adaptive.enabled", "false")
    key_counts_df = lopsided.groupBy("key").agg(F.count("*").alias("size"))

    def max_partition_size(joined_df):
        return max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert max_partition_size(lopsided.join(key_counts_df, "key")) >= 1000
    assert max_partition_size(join_skewed(lopsided, key_counts_df, "key")) < 450


def test_many_to_many_join_spreads_small_hub_across_partitions_by_default(spark):
    left_df, right_df = (
        spark.range(2000, numPartitions=1).toDF(name).withColumn("via", F.lit("hub"))
        for name in "ab"
    )
    for pairs_df in (
        join_many_to_many(left_df, right_df, "via"),
        Skewed(broadcast_if_small(left_df), ["via"], many_partners=True).join(right_df),
    ):
        partition_stats = (
            pairs_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum(F.col("a") * F.col("b")))
            .collect()
        )
        _, counts, checksums = zip(*partition_stats)
        assert (sum(counts), sum(checksums)) == (
            2000**2,
            sum(range(2000)) ** 2,
        ) and max(counts) < 0.6 * 2000**2


def test_many_to_many_join_matches_plain_join(lopsided):
    right_df = lopsided.filter("id % 100 = 0").toDF("other", "key")
    assert rows(join_many_to_many(lopsided, right_df, "key")) == rows(
        lopsided.join(right_df, "key")
    )


def test_salted_join_rejects_join_type_that_keeps_replicated_rows(lopsided):
    with pytest.raises(ValueError, match="full"):
        join_skewed(lopsided, lopsided, "key", "full")
