"""Route rows whose event time is implausibly far from their load day to a side output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattvault.functions.times import days_late
from wattvault.model.schemas import LOAD, Family
from wattvault.sources.partitioned import PartitionedTable

TOLERANCE_DAYS = 1


def is_on_time() -> Column:
    """Check whether ``time`` is within ``TOLERANCE_DAYS`` of the load day; null if it is null."""
    return F.abs(days_late()) <= TOLERANCE_DAYS


def get_side_output_table(
    spark: SparkSession, root: str, family: Family
) -> PartitionedTable:
    """Return the table of out-of-tolerance events under ``root``, partitioned by batch ID."""
    columns = {**LOAD, **family.raw_reading, "batch_no": "bigint"}
    return PartitionedTable(spark, f"{root}/set_aside", columns, ("batch_no",))


def write_side_output(
    table: PartitionedTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Write a batch's out-of-tolerance rows, overwriting its partition on retry."""
    rejected_df = batch_df.where(~is_on_time()).withColumn("batch_no", lit(batch_id))
    table.replace(rejected_df, [{"batch_no": batch_id}])
