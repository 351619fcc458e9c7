"""Backfill staging tables from multiple days of raw imports."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import functions as F

from ledgerloom.entities import Entity
from ledgerloom.jobs.staging import StagingRun, raise_on_merge_failure, stage_tables
from ledgerloom.sources.warehouse import Warehouse


def list_import_days(warehouse: Warehouse, entity: Entity) -> list[date]:
    """Return the distinct import dates in an entity's raw table, in ascending order."""
    days = (
        warehouse.read(entity.raw_table)
        .select(F.to_date("_imported_at"))
        .distinct()
        .collect()
    )
    return sorted(day for (day,) in days)


def backfill_staging(
    warehouse: Warehouse, entity: Entity, days: Sequence[date]
) -> None:
    """Commit and log one merge for each of `days`, using the rows imported by the end of that day.

    A single merge is not equivalent: it would stage every version of a key, not just those from the day
    it first appeared. Rerunning for the same days is idempotent.
    """
    day_starts = [datetime.combine(day, time()) for day in days]
    if runs := [
        StagingRun(day_start, day_start + timedelta(days=1)) for day_start in day_starts
    ]:
        raise_on_merge_failure(
            stage_tables(
                warehouse, runs, {entity.name: entity.key}, entities=[entity.name]
            )
        )
