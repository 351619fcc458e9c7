"""Table maintenance: schema evolution, reimporting corrected files, archiving and compaction."""

from datetime import datetime
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from ledgerloom.entities import (
    ARCHIVE_PREFIX,
    RAW_PREFIX,
    REPORT_PREFIX,
    TEXT,
    get_declared_types,
    raw_table,
    staging_table,
)
from ledgerloom.functions.casts import time_literal
from ledgerloom.jobs.importing import IMPORTED, FileResult, import_drops
from ledgerloom.plans.inventory import get_archive_status
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.csv_reader import CsvOptions
from ledgerloom.sources.landing import find_landing_file
from ledgerloom.sources.table import REWRITE, TableNotFoundError, Table
from ledgerloom.sources.warehouse import Warehouse


def add_column(warehouse: Warehouse, entity: str, column: str) -> None:
    """Add `column` to an entity's tables so files containing it are accepted. It is null for existing rows."""
    raw = warehouse.table(raw_table(entity))
    staging = warehouse.table(staging_table(entity))
    if not raw.exists:
        raise TableNotFoundError(f"There is no table {raw.name}")
    # Alter raw last, so downstream tables are ready by the time it accepts files with the new column.
    if staging.exists:
        staging.add_column(
            column,
            DataType.fromDDL(get_declared_types(entity).get(column.lower(), TEXT)),
        )
    for table in (_get_archive_table(warehouse, raw), raw):
        if table.exists:
            table.add_column(column, StringType())


def reimport_file(
    warehouse: Warehouse,
    path: str,
    run_time: datetime,
    replace: bool = False,
    options: CsvOptions = CsvOptions(),
) -> FileResult:
    """Reimport an archived file without moving it. Keys already in staging are unaffected.

    With `replace`, rows from the file's other imports are deleted from raw, but only after the new
    rows are written, so a rejected reimport leaves raw unchanged.
    """
    file = find_landing_file(warehouse.spark, path)
    (result,) = import_drops(warehouse, [file], run_time, options)
    if replace and result.outcome == IMPORTED:
        raw = warehouse.table(file.table_name)
        _remove_archived_rows(raw, _get_archive_table(warehouse, raw))
        is_superseded = (F.col("_source_file") == file.name) & (
            F.col("_imported_at") != time_literal(run_time)
        )
        if affected_batches := raw.batches_where(is_superseded):
            raw.replace(
                raw.read(affected_batches).filter(~is_superseded),
                affected_batches,
                _import_day(),
            )
    return result


def archive_old_rows(warehouse: Warehouse, imported_before: datetime) -> DataFrame:
    """Move old raw rows to archive tables (e.g. archiveLoans) and return the resulting raw and archive status.

    Rows are deleted from raw only after they are written to the archive, and only batches containing
    old rows are rewritten. Rerunning the job, even after an interruption, never loses or duplicates rows.
    """

    def archive_table(name: str) -> None:
        raw = warehouse.table(name)
        archive = _get_archive_table(warehouse, raw)
        _remove_archived_rows(raw, archive)
        if source_batches := raw.batches_where(_is_imported_before(imported_before)):
            metadata = {
                "sources": [batch.location for batch in source_batches],
                "imported_before": imported_before.isoformat(),
            }
            archive.append(
                raw.read(source_batches).filter(_is_imported_before(imported_before)),
                notes=metadata,
            )
            _remove_archived_rows(raw, archive)

    run_in_parallel(warehouse.spark, archive_table, warehouse.raw_names())
    return get_archive_status(warehouse)


def compact_tables(warehouse: Warehouse, row_threshold: int = 1_000_000) -> list[str]:
    """Compact each table's small batches into one and return the compacted table names. Row data is unchanged.

    Without compaction, frequent small loads (e.g. streaming) keep adding directories to list. Run this between
    loads. The latest load is excluded because an interrupted job resumes from its metadata. Raw keeps one batch
    per import day, and report tables are skipped because their batches are the unit of overwrite.
    """

    def compact_table(name: str) -> bool:
        table = warehouse.table(name)
        if is_raw := name.startswith(RAW_PREFIX):
            _remove_archived_rows(table, _get_archive_table(warehouse, table))
        older_batches = [
            batch
            for batch in table.batches
            if batch.version != table.batches[-1].version
        ]
        small_batches = [
            batch
            for batch in older_batches
            if batch.rows < row_threshold and not (is_raw and batch.kind == REWRITE)
        ]
        if len(small_batches) > 1:
            table.replace(
                table.read(small_batches).hint("rebalance"),
                small_batches,
                _import_day() if is_raw else None,
            )
        return len(small_batches) > 1

    table_names = [
        name for name in warehouse.names() if not name.startswith(REPORT_PREFIX)
    ]
    return list(
        compress(
            table_names, run_in_parallel(warehouse.spark, compact_table, table_names)
        )
    )


def _remove_archived_rows(raw: Table, archive: Table) -> None:
    """Delete the latest archive batch's rows from raw, if they are still present."""
    if archive.batches:
        metadata = archive.batches[-1].notes
        if source_batches := [
            batch for batch in raw.batches if batch.location in metadata["sources"]
        ]:
            is_archived = _is_imported_before(
                datetime.fromisoformat(metadata["imported_before"])
            )
            raw.replace(
                raw.read(source_batches).filter(~is_archived),
                source_batches,
                _import_day(),
            )


def _get_archive_table(warehouse: Warehouse, raw: Table) -> Table:
    return warehouse.table(ARCHIVE_PREFIX + raw.name.removeprefix(RAW_PREFIX))


def _import_day() -> Column:
    """Return the import date, which partitions rewritten raw rows so later maintenance touches only affected days."""
    return F.to_date("_imported_at")


def _is_imported_before(imported_before: datetime) -> Column:
    return F.col("_imported_at") < time_literal(imported_before)
