"""Command-line interface: python -m ledgerloom COMMAND ...

Exits with status 1 if a file or table was rejected or a statement failed, so schedulers can detect the failure.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import (
    DEFAULT_KEYS,
    ENTITIES,
    RAW_PREFIX,
    MergeKeys,
    parse_merge_keys,
    staging_table,
)
from ledgerloom.jobs import (
    audit,
    derived,
    enrichment,
    importing,
    loading,
    maintenance,
    reporting,
    staging,
)
from ledgerloom.jobs.dry_run import WOULD_LOAD, dry_run
from ledgerloom.plans import console, inventory, profiling
from ledgerloom.queries.catalog import QUERIES, BadParameter, parse_arguments
from ledgerloom.queries.common import open_tables
from ledgerloom.session import build_session, create_local_df, create_isolated_session
from ledgerloom.sources import landing
from ledgerloom.sources.csv_export import export_csv
from ledgerloom.sources.csv_reader import CsvOptions
from ledgerloom.sources.table import TableNotFoundError
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.landing import compute_ingest_totals, watch_landing


class Commands:
    """Subcommand handlers. A handler returns True if a file or table was rejected."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.warehouse = Warehouse(spark, args.path)

    def init(self) -> None:
        """Create a warehouse with its load log and metadata."""
        audit.create_audit_tables(self.warehouse, self.args.run_time)

    def check(self) -> None:
        """List a landing folder and check its headers, without loading anything."""
        self._show(landing.build_file_manifest(self.spark, self.args.path))
        tables = (
            Warehouse(self.spark, self.args.warehouse).tables()
            if self.args.warehouse
            else None
        )
        schemas = tables and {
            t.name.removeprefix(RAW_PREFIX): t.types
            for t in tables
            if t.name.startswith(RAW_PREFIX)
        }
        self._show(landing.check_headers(self.spark, self.args.path, schemas))

    def dry_run(self) -> bool:
        """Tell which drops would load and which of their keys are staged already, changing nothing."""
        report_df = dry_run(
            self.warehouse, self.args.landing, self.args.keys, self._csv_options()
        )
        results = report_df.collect()
        self._show(create_local_df(self.spark, results, report_df.schema))
        return any(result.outcome != WOULD_LOAD for result in results)

    def load(self) -> bool:
        """Import a landing folder, stage it and refresh the reports."""
        result = loading.run_load(
            self.warehouse, self._load_settings(), self.args.run_time
        )
        return any([self._show_files(result.files), self._show_merges(result.merges)])

    def import_files(self) -> bool:
        """Import a landing folder into the raw tables."""
        args = self.args
        return self._show_files(
            importing.import_folder(
                self.warehouse,
                args.landing,
                args.run_time,
                args.archive,
                self._csv_options(),
            )
        )

    def stage(self) -> bool:
        """Merge every raw table into staging."""
        runs = [staging.StagingRun(self.args.run_time)]
        return self._show_merges(
            staging.stage_tables(self.warehouse, runs, self.args.keys, self.args.policy)
        )

    def refresh(self) -> None:
        """Rebuild the report tables."""
        reporting.refresh_reports(self.warehouse, self.args.run_time)
        self._show(inventory.get_report_status(self.warehouse))

    def watch(self) -> None:
        """Import and stage each drop once, as it appears."""
        watch_landing(
            self.warehouse, self._load_settings(), self.args.every
        ).awaitTermination()
        self._show(compute_ingest_totals(self.warehouse, self.args.keys))

    def enrich(self) -> None:
        """Append Parquet rows straight to staging, under fresh ids."""
        dfs_by_entity = {
            ENTITIES[self.args.entity]: self.spark.read.parquet(self.args.source)
        }
        self._show(
            enrichment.enrich_staging(self.warehouse, dfs_by_entity, self.args.run_time)
        )

    def history(self) -> None:
        """Bring an entity's table of dated versions up to date."""
        print(
            f"{derived.update_history(self.warehouse, ENTITIES[self.args.entity]).count():,} versions"
        )

    def export(self) -> None:
        """Write a staging table as a dated CSV drop."""
        staging_df = open_tables(self.spark, self.args.path).read(
            staging_table(self.args.entity)
        )
        print(
            export_csv(
                staging_df,
                self.args.folder,
                self.args.entity,
                self.args.run_time.date(),
            )
        )

    def reimport(self) -> bool:
        """Import an archived drop again."""
        args = self.args
        return self._show_files(
            [
                maintenance.reimport_file(
                    self.warehouse,
                    args.file,
                    args.run_time,
                    args.replace,
                    self._csv_options(),
                )
            ]
        )

    def add_column(self) -> None:
        """Widen an entity's tables so that wider drops are accepted."""
        maintenance.add_column(self.warehouse, self.args.entity, self.args.column)

    def archive_rows(self) -> None:
        """Move old raw rows to archive tables."""
        self._show(
            maintenance.archive_old_rows(self.warehouse, self.args.imported_before)
        )

    def compact(self) -> None:
        """Rewrite each table's small batches as one."""
        for name in maintenance.compact_tables(self.warehouse):
            print(f"Compacted {name}")

    def obsolete(self) -> None:
        """Print the folders that no table uses any more. Nothing is deleted."""
        for table in self.warehouse.tables():
            for folder in table.obsolete_folders():
                print(folder)

    def tables(self) -> None:
        """List the tables with their layers and row counts."""
        self._show(inventory.get_table_row_counts(self.warehouse))

    def types(self) -> None:
        """Infer a type for every raw column, and count the values that don't fit the declared one."""
        self._show(profiling.infer_types(self.warehouse))
        self._show(profiling.find_malformed_values(self.warehouse))

    def sql(self) -> None:
        """Run a Spark SQL statement, or a preset by name."""
        statement = console.PRESETS.get(self.args.statement, self.args.statement)
        with console.reporting_errors():
            self._deliver(
                console.run_sql(
                    open_tables(create_isolated_session(self.spark), self.args.path),
                    statement,
                )
            )

    def query(self) -> None:
        """Run a ready-made query."""
        query = QUERIES[self.args.name]
        raw_params = dict(param.partition("=")[::2] for param in self.args.parameters)
        self._deliver(
            query(
                self.spark,
                self.args.path,
                **parse_arguments(query, raw_params, self.args.run_time),
            )
        )

    def _csv_options(self) -> CsvOptions:
        return CsvOptions(
            trim_headers=not self.args.keep_header_spaces,
            skip_empty_rows=not self.args.keep_empty_rows,
            encodings=self.args.encodings.split(","),
            mixed_line_ends=self.args.mixed_line_ends,
        )

    def _load_settings(self) -> loading.LoadSettings:
        args = self.args
        return loading.LoadSettings(
            args.landing, args.archive, args.keys, args.policy, self._csv_options()
        )

    def _show_files(self, results: Sequence[importing.FileResult]) -> bool:
        self._show(importing.build_import_report(self.spark, results))
        totals = importing.ImportTotals.of(results)
        print(
            f"{totals.files} files: {totals.successes} imported, {totals.failures} rejected, {totals.rows:,} rows"
        )
        return totals.failures > 0

    def _show_merges(self, results: Sequence[staging.MergeResult]) -> bool:
        self._show(
            staging.build_merge_report(self.spark, results).drop(
                "run_time", "stg_table"
            )
        )
        return any(
            result.status not in (staging.SUCCESS, staging.EMPTY) for result in results
        )

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.rows, truncate=100)

    def _show(self, report_df: DataFrame) -> None:
        """Print a report without truncation. Reports are small: one row per file, table or column, never per record."""
        report_df.show(2**31 - 1, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Load and query a retail-bank warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, method, path_metavar: str = "warehouse"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        subparser.add_argument("path", metavar=path_metavar)
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now().replace(microsecond=0),
            help="stamps what is stored; repeat it to resume a stopped run (default: now)",
        )
        return subparser

    add_command("init", Commands.init)
    check = add_command("check", Commands.check, "landing")
    check.add_argument(
        "--warehouse",
        help="check against its tables' columns (default: the declared ones)",
    )
    dry_run_parser = add_command("dry-run", Commands.dry_run)
    dry_run_parser.add_argument("landing")
    add_command("history", Commands.history).add_argument(
        "entity", choices=ENTITIES, metavar="entity"
    )
    load = add_command("load", Commands.load)
    import_files = add_command("import", Commands.import_files)
    stage = add_command("stage", Commands.stage)
    add_command("refresh", Commands.refresh)
    watch = add_command("watch", Commands.watch)
    watch.add_argument(
        "--every", help="such as '1 minute' (default: take what has arrived, then end)"
    )
    enrich = add_command("enrich", Commands.enrich)
    enrich.add_argument(
        "entity",
        choices=[name for name, entity in ENTITIES.items() if entity.id_format],
    )
    enrich.add_argument("source", help="Parquet rows with the entity's columns")
    export = add_command("export", Commands.export)
    export.add_argument("entity")
    export.add_argument("folder")
    reimport = add_command("reimport", Commands.reimport)
    reimport.add_argument("file")
    reimport.add_argument(
        "--replace", action="store_true", help="clear the file's earlier raw rows"
    )
    add_column = add_command("add-column", Commands.add_column)
    add_column.add_argument("entity")
    add_column.add_argument("column")
    add_command("archive-rows", Commands.archive_rows).add_argument(
        "imported_before", type=datetime.fromisoformat
    )
    add_command("compact", Commands.compact)
    add_command("obsolete", Commands.obsolete)
    add_command("tables", Commands.tables)
    add_command("types", Commands.types)
    sql = add_command("sql", Commands.sql, "warehouse-or-extracts")
    sql.add_argument(
        "statement", help=f"SQL text, or one of {', '.join(console.PRESETS)}"
    )
    query = add_command("query", Commands.query, "warehouse-or-extracts")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of {', '.join(QUERIES)}"
    )
    query.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="such as limit=5 or segments=retail,private",
    )

    for landing_parser in (load, import_files, watch):
        landing_parser.add_argument("landing")
        landing_parser.add_argument(
            "--archive", help="move the drops here afterwards (default: leave them)"
        )
    for ingest_parser in (load, import_files, watch, reimport, dry_run_parser):
        ingest_parser.add_argument(
            "--encodings",
            default="utf-8,latin-1",
            help="to try in turn (default: %(default)s)",
        )
        ingest_parser.add_argument(
            "--mixed-line-ends",
            action="store_true",
            help="a lone CR ends a record in any file",
        )
        ingest_parser.add_argument(
            "--keep-empty-rows",
            action="store_true",
            help="store records that are all null",
        )
        ingest_parser.add_argument(
            "--keep-header-spaces", action="store_true", help="don't trim column names"
        )
    for keyed_parser in (load, stage, watch, dry_run_parser):
        keyed_parser.add_argument(
            "--keys",
            type=_read_merge_keys,
            default=DEFAULT_KEYS,
            help="JSON file of key columns by entity",
        )
    for staging_parser in (load, stage, watch):
        staging_parser.add_argument(
            "--policy",
            type=staging.MergePolicy,
            default="all-versions",
            help="all-versions (default) or first-per-key",
        )
    for query_parser in (sql, query):
        query_parser.add_argument(
            "--rows",
            type=int,
            default=100,
            help="how many rows to print (default: 100)",
        )
        query_parser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of printing",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return 1 if args.method(Commands(spark, args)) else 0
    except (
        console.SqlError,
        staging.StagingError,
        TableNotFoundError,
        FileNotFoundError,
        BadParameter,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _read_merge_keys(file: str) -> MergeKeys:
    return parse_merge_keys(Path(file).read_text(encoding="utf-8"))
