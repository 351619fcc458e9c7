"""Backfills that build a warehouse by running the batch jobs over a directory of historical raw extracts.

The extracts at `path` are never modified. The new warehouse is written to `target` or, if that is
omitted, to the shared scratch directory as a dry run.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import (
    ACCOUNTS,
    CORE_ENTITIES,
    CUSTOMERS,
    DEFAULT_KEYS,
    FAILED_TRANSACTIONS,
    LOG_TABLE,
    PENDING_TRANSACTIONS,
    TIME,
    Entity,
    MergeKeys,
)
from ledgerloom.functions.casts import cast_decimals_to_double, time_literal
from ledgerloom.jobs.audit import append_log
from ledgerloom.jobs.backfill import list_import_days, backfill_staging
from ledgerloom.jobs.derived import update_history
from ledgerloom.jobs.enrichment import enrich_staging
from ledgerloom.jobs.maintenance import archive_old_rows
from ledgerloom.jobs.reporting import refresh_reports, write_report
from ledgerloom.jobs.staging import (
    EMPTY,
    MergePolicy,
    StagingRun,
    create_staging_table,
    build_merge_report,
    merge_tables,
    raise_on_merge_failure,
    stage_tables,
)
from ledgerloom.plans import inventory, monitoring
from ledgerloom.plans.reports import CUSTOMER_REPORT, REPORTS
from ledgerloom.queries.common import (
    CUTOVER,
    REPORT_TIME,
    STAGING_TIME,
    create_warehouse,
)
from ledgerloom.session import create_local_df
from ledgerloom.sources.extracts import Extracts
from ledgerloom.sources.warehouse import Warehouse


def staging_run(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stage every raw table in two runs, split at `cutover`, and return each merge's row counts."""
    results = stage_tables(
        _bootstrap_warehouse(spark, path, target), _plan_cutover_runs(cutover)
    )
    count_columns = (
        "raw_rows",
        "rows_before",
        "rows_inserted",
        "rows_after",
        "null_key_rows",
    )
    return build_merge_report(spark, results).select(
        _run_number("run_time", cutover), "stg_table", "status", *count_columns
    )


def stg_merge_key(
    spark: SparkSession, path: str, target: str | None = None
) -> DataFrame:
    """Stage pending transactions with one run per import day and return each staged row with its load date."""
    warehouse = _bootstrap_warehouse(
        spark, path, target, [PENDING_TRANSACTIONS.raw_table]
    )
    backfill_staging(
        warehouse,
        PENDING_TRANSACTIONS,
        list_import_days(warehouse, PENDING_TRANSACTIONS),
    )
    staged_df = _read_staged_with_load_time(warehouse, PENDING_TRANSACTIONS)
    return cast_decimals_to_double(
        staged_df.select(
            *PENDING_TRANSACTIONS.columns,
            F.to_date("_stg_loaded_at").alias("loaded_on")
        )
    )


def stg_merge_full_row(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stage failed transactions without a merge key and return each distinct row with the run that first loaded it."""
    return _stage_in_two_runs(
        _bootstrap_warehouse(spark, path, target, [FAILED_TRANSACTIONS.raw_table]),
        FAILED_TRANSACTIONS,
        cutover,
        keys={},
    )


def stg_first_per_key(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stage only the first imported row per account and return it with the run that loaded it."""
    warehouse = _bootstrap_warehouse(spark, path, target, [ACCOUNTS.raw_table])
    return _stage_in_two_runs(
        warehouse, ACCOUNTS, cutover, policy=MergePolicy.FIRST_PER_KEY
    )


def staging_enrichment_load(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stage pre-cutover rows, then insert later products, transactions and sites directly with new ids."""
    warehouse = _bootstrap_warehouse(spark, path, target)
    raise_on_merge_failure(merge_tables(warehouse, [StagingRun(cutover, cutover)]))
    is_post_cutover = F.col("_imported_at") >= time_literal(cutover)
    enrichment_dfs = {
        entity: warehouse.raw(entity)
        .filter(is_post_cutover)
        .select(*entity.columns)
        .distinct()
        for entity in CORE_ENTITIES
        if entity != CUSTOMERS and warehouse.has(entity.raw_table)
    }
    return cast_decimals_to_double(
        enrich_staging(warehouse, enrichment_dfs, REPORT_TIME)
    )


def report_refresh(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Stage all tables, build the seven reports and return each one's row count and refresh time, even if skipped."""
    warehouse = _bootstrap_warehouse(spark, path, target)
    raise_on_merge_failure(merge_tables(warehouse, [StagingRun(run_time)]))
    refreshed_reports = refresh_reports(warehouse, run_time)
    status_df = inventory.get_report_status(warehouse)
    skipped_reports = [
        (report.name, 0, None)
        for report in REPORTS
        if report.name not in refreshed_reports
    ]
    return status_df.union(create_local_df(spark, skipped_reports, status_df.schema))


def customer_change_history(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Build the customer version history up to `cutover`, then update it incrementally with the remaining rows."""
    warehouse = _bootstrap_warehouse(spark, path, target, [CUSTOMERS.raw_table])
    update_history(warehouse, CUSTOMERS, cutover)
    return update_history(warehouse, CUSTOMERS)


def table_row_counts(
    spark: SparkSession, path: str, target: str | None = None
) -> DataFrame:
    """Attach the raw tables and the log, run staging, build the customer report and return row counts per table."""
    warehouse = _bootstrap_warehouse(
        spark, path, target, [*Extracts(spark, path).raw_names(), LOG_TABLE]
    )
    _stage_all_tables(warehouse, STAGING_TIME)
    write_report(CUSTOMER_REPORT, warehouse, warehouse, REPORT_TIME)
    return inventory.get_table_row_counts(warehouse)


def raw_archive_old_rows(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Attach the raw tables, archive pre-cutover rows and return archived and retained row counts per table."""
    return archive_old_rows(_bootstrap_warehouse(spark, path, target), cutover)


def etl_log_append(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    staged_at: datetime = STAGING_TIME,
) -> DataFrame:
    """Append the imports and merges derived from the extracts to the ETL log and return the new entries."""
    entries_df = monitoring.derive_log_entries(Extracts(spark, path), staged_at)
    return append_log(
        _bootstrap_warehouse(spark, path, target, [LOG_TABLE]),
        entries_df,
        ["started_at", "table_name", "message"],
    )


def _bootstrap_warehouse(
    spark: SparkSession,
    path: str,
    target: str | None,
    names: Sequence[str] | None = None,
) -> Warehouse:
    """Create a warehouse and attach the named extracts (all raw extracts by default)."""
    extracts = Extracts(spark, path)
    warehouse = create_warehouse(spark, target)
    extracts.attach_to(warehouse, extracts.raw_names() if names is None else names)
    return warehouse


def _stage_all_tables(warehouse: Warehouse, run_time: datetime) -> None:
    """Stage every raw table, creating a staging table even if the raw table is empty."""
    results = merge_tables(warehouse, [StagingRun(run_time)])
    raise_on_merge_failure(results)
    for result in results:
        if result.status == EMPTY:
            create_staging_table(warehouse, result.entity)


def _plan_cutover_runs(cutover: datetime) -> list[StagingRun]:
    return [
        StagingRun(cutover, imported_before=cutover),
        StagingRun(max(STAGING_TIME, cutover + timedelta(days=1))),
    ]


def _run_number(run_time: str, cutover: datetime) -> Column:
    return F.when(F.col(run_time) == time_literal(cutover), 1).otherwise(2).alias("run")


def _stage_in_two_runs(
    warehouse: Warehouse,
    entity: Entity,
    cutover: datetime,
    keys: MergeKeys = DEFAULT_KEYS,
    policy: MergePolicy = MergePolicy.ALL_VERSIONS,
) -> DataFrame:
    raise_on_merge_failure(
        stage_tables(warehouse, _plan_cutover_runs(cutover), keys, policy)
    )
    staged_df = _read_staged_with_load_time(warehouse, entity)
    return cast_decimals_to_double(
        staged_df.select(*entity.columns, _run_number("_stg_loaded_at", cutover))
    )


def _read_staged_with_load_time(warehouse: Warehouse, entity: Entity) -> DataFrame:
    return warehouse.read_or_empty(
        entity.staging_table, {**entity.columns, "_stg_loaded_at": TIME}
    )
