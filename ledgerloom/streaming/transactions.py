"""Streams over the raw transaction tables. State never expires, because a row may be redelivered at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from ledgerloom.entities import FAILED_TRANSACTIONS, PENDING_TRANSACTIONS, TIME, Entity
from ledgerloom.functions.casts import conform_to_schema
from ledgerloom.jobs.audit import LogEntry, log_steps
from ledgerloom.jobs.staging import (
    FAILED_CASTS,
    resolve_staging_types,
    with_staging_lineage,
)
from ledgerloom.operators.merge import first_per_new_key, has_null_key, get_known_keys
from ledgerloom.plans.monitoring import MERGE_OPERATION
from ledgerloom.plans.reports import transaction_aggregates
from ledgerloom.session import create_isolated_session
from ledgerloom.sources.scratch import CountedRows
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.micro_batches import start_stream, upsert_into

SUMMARY_TABLE = "rptDailyTransactions"
SUMMARY_KEY = ("source", "event_date", "transaction_type", "status")

# Keep state on disk rather than on the heap, and upload only its changelog with each batch.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stage_earliest_records(
    warehouse: Warehouse,
    entity: Entity = PENDING_TRANSACTIONS,
    every: str | None = None,
    loads_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally stage the earliest imported row for each key in the entity's raw table.

    Keys are deduplicated against the staging table itself, so it can be shared with batch loads.
    Rows with a null key are skipped and counted in each batch's log entry.
    """
    has_key = ~has_null_key(entity.key)

    def stage_batch(batch_df: DataFrame, run_id: str) -> None:
        raw_table = warehouse.table(entity.raw_table)
        staging_table = warehouse.table(entity.staging_table)
        now = warehouse.clock()
        column_types = {
            **resolve_staging_types(raw_table.types, entity.name),
            "_imported_at": TIME,
        }
        incoming_df = conform_to_schema(
            raw_table.read(warehouse.changes(batch_df)[raw_table.name].added),
            column_types,
            count_failures_as=FAILED_CASTS,
        )
        if not staging_table.batches_of(run_id):
            if staging_table.exists:
                staging_table.add_column("_imported_at", TimestampNTZType())
            keyed_count, null_key_count = incoming_df.agg(
                F.count_if(has_key), F.count_if(~has_key)
            ).first()
            keyed_df = incoming_df.filter(has_key)
            known_keys_df = get_known_keys(
                staging_table, CountedRows(keyed_df, keyed_count), entity.key
            )
            new_records_df = first_per_new_key(
                keyed_df, known_keys_df, entity.key, ["_imported_at"]
            )
            metadata = {"rows_without_key": null_key_count}
            staging_table.append(
                with_staging_lineage(new_records_df, entity.raw_table, now),
                run_id,
                metadata,
            )
        (committed_batch,) = staging_table.batches_of(run_id)
        message = f"From {entity.raw_table}; {committed_batch.notes['rows_without_key']} rows had no id"
        entry = LogEntry.success(
            MERGE_OPERATION,
            staging_table.name,
            committed_batch.rows,
            message,
            (now, warehouse.clock()),
        )
        log_steps(warehouse, [entry], run_id)

    commits_df = warehouse.read_commits(entity.raw_table, loads_per_batch)
    return start_stream(
        warehouse, f"stage-{entity.name}", commits_df, stage_batch, every
    )


def count_rows_without_key(
    warehouse: Warehouse, entity: Entity = PENDING_TRANSACTIONS
) -> int:
    """Count the null-key rows skipped by `stage_earliest_records` since staging was last compacted."""
    return sum(
        batch.notes.get("rows_without_key", 0)
        for batch in warehouse.table(entity.staging_table).batches
    )


def summarise_transactions(
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep rptDailyTransactions up to date with counts and amounts per source, date, type and status.

    Each distinct business row ever delivered counts once, even if its file is later replaced, and a late
    row updates its event date. The state store holds a SHA-256 digest of each row seen, so batches are
    deduplicated by lookup instead of by rescanning the history.
    `state_partitions` defaults to the session's shuffle partitions and is fixed when the stream first starts.
    """
    partition_config = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    source_warehouse = Warehouse(
        create_isolated_session(
            warehouse.spark, {**_LARGE_STATE_CONFIG, **partition_config}
        ),
        warehouse.path,
    )

    def read_events(
        entity: Entity, source_label: str, time_column: str, status_sql: str
    ) -> DataFrame:
        values_sql = ", ".join(f"string({name})" for name in entity.columns)
        return conform_to_schema(
            source_warehouse.read_stream(entity.raw_table, files_per_batch),
            entity.columns,
        ).selectExpr(
            f"unhex(sha2(to_json(array('{source_label}', {values_sql})), 256)) AS digest",
            f"'{source_label}' AS source",
            f"date({time_column}) AS event_date",
            "transaction_type",
            f"{status_sql} AS status",
            "amount",
        )

    pending_df = read_events(PENDING_TRANSACTIONS, "pending", "created_date", "status")
    failed_df = read_events(FAILED_TRANSACTIONS, "failed", "attempted_date", "'failed'")
    summary_df = (
        pending_df.union(failed_df)
        .dropDuplicates(["digest"])
        .groupBy(*SUMMARY_KEY)
        .agg(*transaction_aggregates())
    )

    def upsert_batch(batch_df: DataFrame, _run_id: str) -> None:
        upsert_into(warehouse.table(SUMMARY_TABLE), batch_df, SUMMARY_KEY)

    return start_stream(
        warehouse, "transaction-summary", summary_df, upsert_batch, every, "update"
    )
