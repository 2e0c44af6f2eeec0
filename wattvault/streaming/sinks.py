"""Helpers for running streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattvault.sources.intermediate import intermediate
from wattvault.sources.partitioned import PartitionedTable
from wattvault.sources.rewriting import complete_pending_rewrites, rewrite


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its ID.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise, it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).trigger(**trigger)
    return writer.outputMode("update").foreachBatch(write_batch).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def upsert_rows(
    table: PartitionedTable, updates_df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert ``updates_df`` on ``key_cols``, rewriting only the affected partitions."""
    complete_pending_rewrites(table)
    # Materialize once, since each action on a stateful batch would update the state store again.
    with intermediate(updates_df, "batch") as updates_df:
        partitions = [
            row.asDict()
            for row in updates_df.select(*table.partition_by).distinct().collect()
        ]
        if partitions:
            unchanged_df = table.read(partitions).join(
                updates_df, list(key_cols), "left_anti"
            )
            rewrite(table, unchanged_df.unionByName(updates_df), partitions)
