"""Partition streaming tables by day and signal hash bucket so each batch touches few files."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wattvault.model.schemas import Columns
from wattvault.sources.files import Folder
from wattvault.sources.partitioned import FileLayout, PartitionedTable

NUM_BUCKETS_CONF_KEY = "spark.wattvault.streamBuckets"
"""Spark config key for the number of signal buckets in a new stream."""

READING_DAY_COL = "reading_day"
BUCKET_COL = "bucket"

_DEFAULT_NUM_BUCKETS = 8


def get_signal_bucket(spark: SparkSession, root: str) -> Column:
    """Return the signal's hash bucket. The bucket count is saved under ``root`` on first use."""
    folder = Folder(spark, root)
    if not folder.any_match("buckets=*"):
        folder.create(
            f"buckets={int(spark.conf.get(NUM_BUCKETS_CONF_KEY, str(_DEFAULT_NUM_BUCKETS)))}"
        )
    num_buckets = int(folder.any_match("buckets=*").removeprefix("buckets="))
    return pmod(xxhash64("num_sign"), lit(num_buckets)).cast("int")


def build_bucketed_table(
    spark: SparkSession, path: str, columns: Columns
) -> PartitionedTable:
    """Return a table partitioned by ``reading_day`` and ``bucket``."""
    columns = {**columns, READING_DAY_COL: "date", BUCKET_COL: "int"}
    return PartitionedTable(
        spark, path, columns, (READING_DAY_COL, BUCKET_COL), FileLayout.COMPACT
    )
