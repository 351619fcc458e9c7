"""Audit tables: the append-only load log and the key-value metadata table."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.entities import LOG_SCHEMA, LOG_TABLE, METADATA_TABLE
from ledgerloom.operators.merge import first_per_key
from ledgerloom.operators.ranking import add_row_numbers
from ledgerloom.session import create_local_df
from ledgerloom.sources.table import ConcurrentWriteError, Table
from ledgerloom.sources.warehouse import Warehouse

WAREHOUSE_VERSION = "1.0"
CREATED_KEY = "database_created"
VERSION_KEY = "database_version"
REFRESH_KEY = "last_report_refresh"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

# Start and end timestamps of a step.
Period = tuple[datetime, datetime]


class LogEntry(NamedTuple):
    """The log entry for one load step, before an id is assigned."""

    operation: str
    table_name: str
    rows_affected: int
    status: str
    message: str
    started_at: datetime
    completed_at: datetime

    @classmethod
    def success(
        cls,
        operation: str,
        table_name: str,
        rows_affected: int,
        message: str,
        period: Period,
    ) -> "LogEntry":
        return cls(
            operation,
            table_name,
            rows_affected,
            "success",
            message,
            period[0],
            max(period),
        )

    @classmethod
    def failure(
        cls, operation: str, table_name: str, message: str, period: Period
    ) -> "LogEntry":
        """Create a failure entry. The operation's `_failed` suffix excludes it from totals of successful loads."""
        return cls(
            f"{operation}_failed",
            table_name,
            0,
            "failed",
            message,
            period[0],
            max(period),
        )


def create_audit_tables(warehouse: Warehouse, run_time: datetime) -> None:
    """Create the load log and the metadata table if they don't exist."""
    with suppress(ConcurrentWriteError):
        warehouse.table(LOG_TABLE).create(StructType.fromDDL(LOG_SCHEMA))
    if not warehouse.has(METADATA_TABLE):
        set_metadata(
            warehouse,
            {
                CREATED_KEY: run_time.strftime(TIME_FORMAT),
                VERSION_KEY: WAREHOUSE_VERSION,
            },
            run_time,
        )


def log_steps(warehouse: Warehouse, entries: Iterable[LogEntry], run_id: str) -> None:
    """Append a run's file or table entries with sequential ids. A resumed run skips entries it already logged.

    All jobs and streams share this log. On a commit conflict, the writer reassigns the ids and retries.
    """
    log_table = warehouse.table(LOG_TABLE)
    run_batches = log_table.batches_of(run_id)
    logged_entries = (
        set(log_table.read(run_batches).select(*LogEntry._fields[:-2]).collect())
        if run_batches
        else set()
    )
    new_entries = [entry for entry in entries if entry[:-2] not in logged_entries]
    while new_entries:
        rows = [
            (log_id, *entry)
            for log_id, entry in enumerate(new_entries, _get_last_log_id(log_table) + 1)
        ]
        with suppress(ConcurrentWriteError):
            log_table.append(
                create_local_df(warehouse.spark, rows, LOG_SCHEMA).coalesce(1),
                run_id,
                {"last_id": rows[-1][0]},
            )
            return
        log_table = warehouse.table(LOG_TABLE)


def append_log(
    warehouse: Warehouse, entries_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append a DataFrame of log entries with consecutive ids ordered by `order_by`, and return the written rows."""
    log_table = warehouse.table(LOG_TABLE)
    numbered_df = add_row_numbers(entries_df, "id", order_by).withColumn(
        "id", F.col("id") + _get_last_log_id(log_table)
    )
    log_df = numbered_df.select(*StructType.fromDDL(LOG_SCHEMA).names)
    return log_table.read(
        [log_table.append(log_df, measures=[F.max("id").alias("last_id")])]
    )


def set_metadata(
    warehouse: Warehouse, values: Mapping[str, str], written_at: datetime
) -> None:
    """Upsert the given metadata keys, leaving other keys unchanged."""
    rows = [
        (row_id, key, value, written_at)
        for row_id, (key, value) in enumerate(values.items(), 1)
    ]
    updates_df = create_local_df(
        warehouse.spark,
        rows,
        "id bigint, key string, value string, written_at timestamp_ntz",
    )
    if warehouse.has(METADATA_TABLE):
        last_id = (
            warehouse.read(METADATA_TABLE).selectExpr("zeroifnull(max(id))").scalar()
        )
        updates_df = updates_df.withColumn("id", F.col("id") + last_id)
    upsert_metadata(warehouse, updates_df)


def upsert_metadata(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Upsert (id, key, value, written_at) rows, keeping the entire row with the highest id for each key."""
    table = warehouse.table(METADATA_TABLE)
    metadata_df = updates_df.selectExpr(
        "id", "key", "value", "written_at AS created_at", "written_at AS updated_at"
    )
    if table.exists:
        metadata_df = metadata_df.unionByName(table.read())
    table.replace(
        first_per_key(
            metadata_df.withColumn("_age", F.bitwise_not("id")), ["key"], ["_age"]
        ).drop("_age")
    )


def _get_last_log_id(log_table: Table) -> int:
    if not log_table.row_count:
        return 0
    last_id = log_table.batches[-1].notes.get("last_id")
    return log_table.read().agg(F.max("id")).first()[0] if last_id is None else last_id
