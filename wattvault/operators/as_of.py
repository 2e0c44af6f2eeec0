"""As-of join: match each probe row to the nearest readings of its signal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, last, struct, when

from wattvault.operators.slices import SLICE, get_partition_sizing, slice_timeline


def join_as_of(probes: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``before`` and ``after`` structs to each probe row, null where there is no reading.

    ``before`` is the time, mcs and data of the last reading of the probe's ``num_sign`` at or
    before its ``time`` and ``mcs``; ``after`` is the first reading after the probe. Spark prunes
    the computation of either struct if the caller does not select it.

    Probes and readings are unioned into one sorted timeline, then forward- and backward-filled,
    so the cost is a sort rather than a pairwise comparison. Both inputs should be cheap to read
    more than once. Duplicates in either input count once.
    """
    values_df = readings.select("num_sign", "time", "mcs", col("data").alias("_value"))
    is_probe = col("_value").isNull()
    reading = when(~is_probe, struct("time", "mcs", col("_value").alias("data")))
    timeline = slice_timeline(probes.unionByName(values_df, allowMissingColumns=True))
    slice_keys = ["num_sign", SLICE]

    cross_slice_window = Window.partitionBy("num_sign").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_bounds = timeline.groupBy(slice_keys).agg(
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        count_if(is_probe).alias("probes"),
    )
    cross_slice_fills = (
        get_partition_sizing(timeline)
        .spread(slice_bounds, "num_sign")
        .withColumn("_earlier", F.max("last").over(cross_slice_window.orderBy(SLICE)))
        .withColumn(
            "_later", F.min("first").over(cross_slice_window.orderBy(desc(SLICE)))
        )
        .where(col("probes") > 0)
        .select(*slice_keys, "_earlier", "_later")
    )

    order = [col("time"), col("mcs"), is_probe, col("_value")]
    window = Window.partitionBy(slice_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_slice_fills = {
        "before": last(reading, ignorenulls=True).over(window.orderBy(order)),
        "after": last(reading, ignorenulls=True).over(
            window.orderBy([key.desc() for key in order])
        ),
    }
    return (
        timeline.withColumns(in_slice_fills)
        .where(is_probe)
        .join(cross_slice_fills, slice_keys)
        .select(
            *probes.columns,
            coalesce("before", "_earlier").alias("before"),
            coalesce("after", "_later").alias("after"),
        )
    )
