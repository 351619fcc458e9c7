"""Backfill streaming jobs from a directory of raw extracts so they can continue with live loads.

The extracts at `path` are added incrementally to the raw tables of a new warehouse. After each increment,
the stream restarts from its checkpoint and processes the new data. The warehouse is created at `target`,
or in the shared scratch directory by default.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import FAILED_TRANSACTIONS, PENDING_TRANSACTIONS
from ledgerloom.functions.casts import cast_decimals_to_double, time_literal
from ledgerloom.plans.reports import DAILY_METRICS_REPORT
from ledgerloom.queries.common import CUTOVER, create_warehouse
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.extracts import Extracts
from ledgerloom.streaming import metrics, transactions

logger = logging.getLogger(__name__)

WEEKLY_CUTOFFS = (CUTOVER - timedelta(weeks=1), CUTOVER)
# Each partition opens and commits a state store per micro-batch, so it needs enough rows to justify the overhead.
_MIN_ROWS_PER_STATE_STORE = 250_000
_FILES_PER_BATCH = 1000
_TABLES_PER_BATCH = 4


def stream_stage_transactions(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cuts: Sequence[datetime] = WEEKLY_CUTOFFS,
) -> DataFrame:
    """Stream pending transactions into staging, deduplicated by id, and return them with their import times.

    Deduplication depends on arrival order, so history is loaded chronologically, split at the import times in `cuts`.
    """
    warehouse = create_warehouse(spark, target)
    history_df = Extracts(spark, path).read(PENDING_TRANSACTIONS.raw_table)
    for start, end in pairwise(
        map(time_literal, [datetime.min, *sorted(cuts), datetime.max])
    ):
        in_period = (F.col("_imported_at") >= start) & (F.col("_imported_at") < end)
        warehouse.table(PENDING_TRANSACTIONS.raw_table).append(
            history_df.filter(in_period)
        )
        transactions.stage_earliest_records(warehouse).awaitTermination()
    if missing_key_count := transactions.count_rows_without_key(warehouse):
        logger.warning(
            "%d pending rows had no id and were not staged", missing_key_count
        )
    return cast_decimals_to_double(
        warehouse.read(PENDING_TRANSACTIONS.staging_table).select(
            *PENDING_TRANSACTIONS.columns, "_imported_at"
        )
    )


def stream_transaction_summary(
    spark: SparkSession, path: str, target: str | None = None
) -> DataFrame:
    """Stream pending and then failed transactions into a deduplicated daily summary, reading the extracts in place."""
    warehouse = create_warehouse(spark, target)
    extracts = Extracts(spark, path)
    history_dfs = {
        name: extracts.read(name)
        for name in (PENDING_TRANSACTIONS.raw_table, FAILED_TRANSACTIONS.raw_table)
    }
    for name, df in history_dfs.items():
        warehouse.table(name).create(df.schema)
    total_rows = sum(df.count() for df in history_dfs.values())
    target_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_STATE_STORE
    )
    stream_options = {
        "state_partitions": min(target_partitions, get_shuffle_partitions(spark)),
        "files_per_batch": _FILES_PER_BATCH,
    }
    for name in history_dfs:
        extracts.attach_to(warehouse, [name])
        transactions.summarise_transactions(
            warehouse, **stream_options
        ).awaitTermination()
    return cast_decimals_to_double(warehouse.read(transactions.SUMMARY_TABLE))


def stream_daily_metrics(
    spark: SparkSession, path: str, target: str | None = None
) -> DataFrame:
    """Stream all raw tables into the daily import metrics, a few tables per batch, reading the extracts in place."""
    warehouse = create_warehouse(spark, target)
    extracts = Extracts(spark, path)
    table_names = extracts.raw_names()
    for start in range(0, len(table_names), _TABLES_PER_BATCH):
        extracts.attach_to(warehouse, table_names[start : start + _TABLES_PER_BATCH])
        metrics.track_daily_metrics(warehouse).awaitTermination()
    return warehouse.read(DAILY_METRICS_REPORT.name).drop("updated_at")
