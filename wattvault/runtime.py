"""Spark session utilities for jobs: scratch storage, configuration and small DataFrames."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial, reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattvault.model.schemas import Columns, to_ddl

_CONCURRENT_JOBS = 4

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session with the library's defaults, which are not needed for correctness."""
    builder = SparkSession.builder.appName("wattvault").config(
        map=_SESSION_SETTINGS | settings
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a session that runs in one process may leave the setting out.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{_process_temp_dir().name}"
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{scratch_root(spark)}/{unique_name(prefix)}"


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random UUID suffix."""
    return f"{prefix}_{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This computes the result once, truncates its lineage, and lets it survive executor loss.
    """
    return write_and_read(df, scratch_folder(df.sparkSession, prefix), compression)


def write_and_read(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name.

    Columns must match unless ``fill_missing`` is set, which fills missing columns with nulls.
    """
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all actions to finish, even if one of them fails.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[S, T](
    spark: SparkSession, job: Callable[[S], T], items: Iterable[S]
) -> list[T]:
    """Apply ``job`` to a few independent items concurrently and return results in input order."""
    return run_concurrently(spark, *(partial(job, item) for item in items))


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temp directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="wattvault-", ignore_cleanup_errors=True)
