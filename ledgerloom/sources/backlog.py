"""Partition raw rows by import period so that a series of merges scans the raw table only once.

Spark can't push TIMESTAMP_NTZ predicates down to Parquet, so each filter on `_imported_at` is a full table scan.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.casts import time_literal
from ledgerloom.session import create_isolated_session
from ledgerloom.sources.filesystem import Folder
from ledgerloom.sources.scratch import CountedRows, new_scratch_path
from ledgerloom.sources.table import Table

# Each task keeps one writer open per period and falls back to sorting only beyond a month of daily periods.
_MAX_OPEN_FILES = 32


def create_backlog_session(spark: SparkSession) -> SparkSession:
    """Create the session for reading the input of `split_by_import_time`, so the partitioned write avoids a sort."""
    return create_isolated_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    )


def split_by_import_time(
    spark: SparkSession, df: DataFrame, cutoffs: Sequence[datetime]
) -> list[CountedRows]:
    """Return the rows imported in [previous cutoff, cutoff) for each of the ascending `cutoffs`, read via `spark`."""
    imported_before = [
        F.col("_imported_at") < time_literal(cutoff) for cutoff in cutoffs
    ]
    period_index = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(imported_before))
    )
    table = Table(
        spark, "backlog", Folder(spark, new_scratch_path(spark, "raw-backlog"))
    )
    table.append_parts(df, "", period_index, [{} for _ in cutoffs])
    return [CountedRows(table.read([batch]), batch.rows) for batch in table.batches]
