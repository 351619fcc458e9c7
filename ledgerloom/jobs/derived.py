"""On-demand derived tables: SCD Type 2 entity history and monthly account balances."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import ACCOUNTS, PENDING_TRANSACTIONS, Entity
from ledgerloom.functions.casts import time_literal
from ledgerloom.plans import history
from ledgerloom.plans.balances import count_months, compute_monthly_balances
from ledgerloom.session import small_tasks
from ledgerloom.sources.table import Table
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.warehouse import Warehouse

HISTORY_PREFIX = "history"
MONTHLY_BALANCES_TABLE = "rptMonthlyBalances"


def update_history(
    warehouse: Warehouse, entity: Entity, imported_before: datetime = datetime.max
) -> DataFrame:
    """Incrementally update a history table (e.g. historyCustomerProfiles) from raw and return its contents.

    Unlike staging, history tracks every change. Raw is read starting at the earliest unprocessed import,
    so older versions are retained after their raw rows are archived. The update is idempotent.
    """
    raw = warehouse.table(entity.raw_table)
    history_table = warehouse.table(HISTORY_PREFIX + entity.name)
    since = datetime.min
    if history_table.exists:
        watermark = history_table.batches[0].notes
        imported_before = max(
            imported_before, datetime.fromisoformat(watermark["imported_before"])
        )
        since = _find_earliest_unprocessed_import(
            raw,
            watermark["raw_version"],
            datetime.fromisoformat(watermark["imported_before"]),
        )
    if since is not None and since < imported_before:
        imported_at = F.col("_imported_at")
        in_range = (imported_at >= time_literal(since)) & (
            imported_at < time_literal(imported_before)
        )
        snapshots_df = history.build_snapshots(
            warehouse.raw(entity).filter(in_range), entity
        )
        if history_table.exists:
            retained_df = history_table.read().filter(
                F.col("valid_from") < time_literal(since)
            )
            snapshots_df = snapshots_df.unionByName(
                retained_df.select(*snapshots_df.columns)
            )
        metadata = {
            "raw_version": raw.version,
            "imported_before": imported_before.isoformat(),
        }
        history_table.replace(
            history.build_scd2_versions(snapshots_df, entity), notes=metadata
        )
    return history_table.read()


def write_monthly_balances(
    source: Tables, warehouse: Warehouse, first_month: str, last_month: str
) -> DataFrame:
    """Overwrite `first_month` through `last_month` in rptMonthlyBalances and return the written rows."""
    table = warehouse.table(MONTHLY_BALANCES_TABLE)
    balances_df = compute_monthly_balances(
        source.raw(ACCOUNTS),
        source.staged_or_empty(PENDING_TRANSACTIONS),
        first_month,
        last_month,
    )
    in_range = F.col("month").between(first_month, last_month)
    max_account_months = source.most_rows(ACCOUNTS.raw_table) * count_months(
        first_month, last_month
    )
    with small_tasks(
        source.spark,
        max_account_months + source.most_rows(PENDING_TRANSACTIONS.staging_table),
    ):
        table.replace(
            balances_df,
            table.batches_where(in_range) if table.exists else None,
            parts=F.col("month"),
        )
    return table.read().filter(in_range)


def _find_earliest_unprocessed_import(
    raw: Table, version: int, imported_before: datetime
) -> datetime | None:
    new_batches_df = raw.read(
        [batch for batch in raw.batches if batch.version > version]
    )
    after_cutoff_df = raw.read().filter(
        F.col("_imported_at") >= time_literal(imported_before)
    )
    return new_batches_df.union(after_cutoff_df).agg(F.min("_imported_at")).first()[0]
