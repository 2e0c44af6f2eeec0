import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.builders import values
from tests.comparison import assert_same_rows
from wattvault.operators.crowding import (
    GROUP_ROWS_SETTING,
    find_skewed_groups,
    salted_join,
)
from wattvault.runtime import materialize


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are -1, a third are null and the rest are unique."""
    key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END")
    return spark.range(30_000, numPartitions=40).withColumn("key", key)


def test_sampling_detects_skewed_keys_and_estimates_their_size(skewed, configure):
    configure(GROUP_ROWS_SETTING, 1000)
    splits_by_key = dict(find_skewed_groups(skewed, ["key"]).collect())
    assert splits_by_key == pytest.approx({-1: 10, None: 10}, abs=1)
    configure(GROUP_ROWS_SETTING, 20_000)
    assert find_skewed_groups(skewed, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(-2, 50).selectExpr("floor(id / 2) AS key", "id AS match")
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_skewed_keys_when_joining_an_aggregate(
    skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    aggregated_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    joined_df = salted_join(skewed, aggregated_df, ["key"], "left")
    partition_counts_df = joined_df.groupBy("key", "last", spark_partition_id()).count()
    assert values(partition_counts_df, "count")[-1] < 10_000 / 3


def test_salted_join_distributes_skewed_key_from_single_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = materialize(
        spark.range(30_000, numPartitions=1).withColumn("key", lit(1)), "one_file"
    )
    joined_df = salted_join(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    partition_counts_df = joined_df.groupBy("last", spark_partition_id()).count()
    assert values(partition_counts_df, "count")[-1] < 30_000 / 3


def test_salted_join_preserves_columns_of_any_name_and_type(spark, skewed):
    left_df = skewed.selectExpr(
        "*", "id AS _salt", "id AS _PARTS", "map(1, id) AS m", "id AS `a.b`"
    )
    right_df = spark.range(-2, 50).toDF("key")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )
