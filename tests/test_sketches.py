"""Test that sketch estimates stay within their error bounds."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import DAY_1
from wattvault.analytics import sketches
from wattvault.plans.history import approx_load_counts, approx_value_quantiles


@pytest.fixture(params=["hostile_plant", "medium_plant"])
def plant(request):
    return request.getfixturevalue(request.param)


def test_sketches_of_large_signal_merge_across_partitions(spark):
    readings_df = spark.range(500_000, numPartitions=16).select(
        lit(10).alias("sub_sys"),
        lit(DAY_1).alias("load_day"),
        lit(1).alias("num_sign"),
        col("id").alias("time"),
        lit(0).alias("mcs"),
        col("id").cast("float").alias("data"),
    )
    for row in sketches.compute_value_quantiles(readings_df).collect():
        assert row.estimate == pytest.approx(row.pct * 5000, abs=5000)
    for row in sketches.estimate_distinct_counts(
        sketches.build_load_sketches(readings_df)
    ).collect():
        assert row.approx_instants == pytest.approx(500_000, rel=0.05)
