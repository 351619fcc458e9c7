"""Helpers for streams that write their micro-batches to the warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.merge import upsert
from ledgerloom.sources.table import Table
from ledgerloom.sources.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler(batch_df, run_id)` for each micro-batch. A replayed batch gets the same `run_id`.

    If `every` is a trigger interval such as "1 minute", the stream keeps running. Otherwise it processes
    the available data and stops. In both cases it resumes from its checkpoint on restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint can't reuse old run ids.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{stream_name}/{query_id}/{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint_path(stream_name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def upsert_into(
    table: Table, updates_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert updated aggregates into `table`. They are totals, not increments, so replays are idempotent."""
    table.create(updates_df.schema)
    table.replace(upsert(table.read(), updates_df, key_columns))
