"""Rebuild the report tables from staging."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.jobs.audit import REFRESH_KEY, TIME_FORMAT, set_metadata
from ledgerloom.plans.reports import REPORTS, Report
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh_reports(warehouse: Warehouse, run_time: datetime) -> list[str]:
    """Overwrite the report tables, record the refresh time and return the names of the rebuilt reports.

    A report whose staging table is missing is skipped and keeps its existing rows.
    """
    snapshot = warehouse.snapshot()
    buildable_reports = [report for report in REPORTS if report.is_buildable(snapshot)]
    run_in_parallel(
        warehouse.spark,
        lambda report: write_report(report, snapshot, warehouse, run_time),
        buildable_reports,
    )
    set_metadata(warehouse, {REFRESH_KEY: run_time.strftime(TIME_FORMAT)}, run_time)
    logger.info("Rebuilt %d of %d reports", len(buildable_reports), len(REPORTS))
    return [report.name for report in buildable_reports]


def write_report(
    report: Report, source: Tables, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Build a report from `source`, atomically overwrite its table and return the written rows."""
    table = warehouse.table(report.name)
    table.replace(report.build(source, run_time))
    return table.read()
