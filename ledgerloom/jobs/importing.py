"""Import CSV landing files into the append-only raw tables.

Raw stores every accepted row as unparsed strings with lineage columns, duplicates included, in one
partition per import and file. Each file is fully validated before any of its rows are written, and a
rejected file doesn't block the others.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import RAW_LINEAGE, TEXT, TIME, business_columns
from ledgerloom.functions.casts import conform_to_schema, time_literal
from ledgerloom.jobs.audit import LogEntry, Period, log_steps
from ledgerloom.plans.monitoring import IMPORT_OPERATION
from ledgerloom.session import run_in_parallel, create_local_df
from ledgerloom.sources.csv_reader import CsvFile, CsvOptions
from ledgerloom.sources.landing import (
    LandingBatch,
    LandingFile,
    archive_landing_files,
    compare_columns,
    list_landing_files,
)
from ledgerloom.sources.table import Batch, Table
from ledgerloom.sources.warehouse import IMPORTED_AT, Warehouse

logger = logging.getLogger(__name__)

IMPORTED = "imported"
NO_HEADER = "no_header"
COLUMN_MISMATCH = "column_mismatch"
MALFORMED = "malformed"
UNDECODABLE = "undecodable"

RESULT_SCHEMA = "file_name string, table_name string, outcome string, rows_imported bigint, message string, encoding string"


class FileResult(NamedTuple):
    """Import result for one landing file."""

    file_name: str
    table_name: str
    outcome: str
    rows_imported: int
    message: str
    encoding: str | None


class ImportTotals(NamedTuple):
    files: int
    successes: int
    failures: int
    rows: int

    @classmethod
    def of(cls, results: Sequence[FileResult]) -> "ImportTotals":
        successes = sum(result.outcome == IMPORTED for result in results)
        return cls(
            len(results),
            successes,
            len(results) - successes,
            sum(result.rows_imported for result in results),
        )


class ImportPlan(NamedTuple):
    """Validation results for an import: rejections by file, and accepted files and columns by table."""

    delivery: LandingBatch
    rejections: dict[LandingFile, FileResult]
    accepted: dict[str, list[LandingFile]]
    columns: dict[str, list[str]]


def import_folder(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    archive: str | None = None,
    options: CsvOptions = CsvOptions(),
    file_ids: Collection[str] | None = None,
) -> list[FileResult]:
    """Import landing files in name order, optionally only those whose identity is in `file_ids`.

    An empty folder is not an error. If any file is imported, all selected files are moved to `archive`
    under the run date. Without `archive` they stay in place, and a later run would append them again.
    """
    files = [
        file
        for file in list_landing_files(warehouse.spark, landing)
        if file_ids is None or file.identity in file_ids
    ]
    results = import_drops(warehouse, files, run_time, options)
    imported_names = {
        result.file_name for result in results if result.outcome == IMPORTED
    }
    if archive and imported_names:
        # Archive rejected files first, so an interrupted run still finds an imported file when resumed.
        archive_landing_files(
            warehouse.spark,
            sorted(files, key=lambda file: file.name in imported_names),
            archive,
            run_time.date(),
        )
    return results


def import_drops(
    warehouse: Warehouse,
    files: Sequence[LandingFile],
    run_time: datetime,
    options: CsvOptions = CsvOptions(),
    run_id: str | None = None,
) -> list[FileResult]:
    """Import landing files in the given order and log each outcome. A table's first import defines its schema.

    The run is identified by `run_id`, falling back to `run_time`. Retrying it skips files already imported.
    """
    run_label = f"import/{run_id or run_time.isoformat()}"
    started_at = warehouse.clock()
    tables = {
        name: warehouse.table(name) for name in {file.table_name for file in files}
    }
    imported_batches = _get_imported_batches(tables.values(), run_label)
    pending_files = [file for file in files if file.identity not in imported_batches]
    landing_batch, rejections, accepted, columns = validate_drops(
        warehouse, pending_files, options
    )
    completed_at = dict.fromkeys(files, warehouse.clock())

    def append_to_raw(name: str) -> None:
        df = landing_batch.rows(accepted[name], columns[name]).withColumn(
            "_imported_at", time_literal(run_time)
        )
        types = tables[name].types or {
            **dict.fromkeys(columns[name], TEXT),
            **RAW_LINEAGE,
        }
        partition_index = (
            F.array_position(
                F.lit([file.name for file in accepted[name]]), F.col("_source_file")
            )
            - 1
        )
        metadata = [
            {"drop": file.identity, "encoding": landing_batch.files(file)[0].encoding}
            for file in accepted[name]
        ]
        if types.get("_imported_at") == TIME:
            metadata = [
                {**entry, IMPORTED_AT: run_time.replace(tzinfo=None).isoformat()}
                for entry in metadata
            ]
        tables[name].append_parts(
            conform_to_schema(df, types), run_label, partition_index, metadata
        )
        completed_at.update(dict.fromkeys(accepted[name], warehouse.clock()))

    run_in_parallel(warehouse.spark, append_to_raw, accepted)
    imported_batches = _get_imported_batches(tables.values(), run_label)
    results = [
        rejections.get(file)
        or _build_imported_result(file, imported_batches[file.identity])
        for file in files
    ]
    log_steps(
        warehouse,
        map(
            _build_log_entry,
            results,
            [(started_at, completed_at[file]) for file in files],
        ),
        run_label,
    )
    logger.info(
        "Import finished: %d files, %d imported, %d rejected, %d rows",
        *ImportTotals.of(results),
    )
    return results


def validate_drops(
    warehouse: Warehouse,
    files: Sequence[LandingFile],
    options: CsvOptions = CsvOptions(),
) -> ImportPlan:
    """Validate landing files in order against their tables' current columns, without modifying the warehouse."""
    tables = map(warehouse.table, {file.table_name for file in files})
    columns = {
        table.name: business_columns(table.schema.names)
        for table in tables
        if table.exists
    }
    plan = ImportPlan(
        LandingBatch(warehouse.spark, files, options), {}, defaultdict(list), columns
    )
    for file in files:
        csv_files = plan.delivery.files(file)
        if rejection := _check_for_rejection(
            file, csv_files, columns.get(file.table_name), options
        ):
            plan.rejections[file] = rejection
        else:
            columns.setdefault(file.table_name, _column_names(csv_files[0]))
            plan.accepted[file.table_name].append(file)
    return plan


def build_import_report(
    spark: SparkSession, results: Sequence[FileResult]
) -> DataFrame:
    return create_local_df(spark, results, RESULT_SCHEMA)


def _check_for_rejection(
    file: LandingFile,
    csv_files: Sequence[CsvFile],
    columns: Sequence[str] | None,
    options: CsvOptions,
) -> FileResult | None:
    """Return a rejection if the file is invalid, otherwise None. `columns` is None if its table doesn't exist yet."""

    def build_rejection(outcome: str, reason: str) -> FileResult:
        encoding = csv_files[0].encoding if csv_files else options.encodings[0]
        return FileResult(
            file.name,
            file.table_name,
            outcome,
            0,
            f"Rejected {file.name}: {reason}",
            encoding,
        )

    if any(csv_file.encoding is None for csv_file in csv_files):
        return build_rejection(
            UNDECODABLE,
            f"it is valid in none of the encodings {', '.join(options.encodings)}",
        )
    if not csv_files:
        return build_rejection(NO_HEADER, "it has no header")
    for csv_file in csv_files:
        if csv_file.oversized:
            return build_rejection(MALFORMED, csv_file.defect)
        missing, extra = compare_columns(
            csv_files[0].header if columns is None else columns, csv_file.header
        )
        if missing or extra:
            return build_rejection(
                COLUMN_MISMATCH,
                f"missing columns [{', '.join(missing)}], extra [{', '.join(extra)}]",
            )
    parse_error = next(
        (csv_file.defect for csv_file in csv_files if csv_file.defect), None
    )
    return build_rejection(MALFORMED, parse_error) if parse_error else None


def _column_names(csv_file: CsvFile) -> list[str]:
    """Return the business columns as spelled in the header, keeping the first of any duplicate names."""
    return business_columns(
        [
            name
            for index, name in enumerate(csv_file.header)
            if csv_file.position_of(name) == index
        ]
    )


def _get_imported_batches(tables: Iterable[Table], run_label: str) -> dict[str, Batch]:
    """Return the batches written by the run, keyed by landing file identity."""
    return {
        batch.notes["drop"]: batch
        for table in tables
        for batch in table.batches_of(run_label)
    }


def _build_imported_result(file: LandingFile, batch: Batch) -> FileResult:
    message = f"Imported from {file.name}"
    return FileResult(
        file.name,
        file.table_name,
        IMPORTED,
        batch.rows,
        message,
        batch.notes["encoding"],
    )


def _build_log_entry(result: FileResult, period: Period) -> LogEntry:
    if result.outcome == IMPORTED:
        return LogEntry.success(
            IMPORT_OPERATION,
            result.table_name,
            result.rows_imported,
            result.message,
            period,
        )
    return LogEntry.failure(IMPORT_OPERATION, result.table_name, result.message, period)
