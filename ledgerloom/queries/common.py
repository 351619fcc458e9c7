"""Table access helpers and default dates and timestamps shared by the queries."""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import Entity
from ledgerloom.plans.reports import REPORTS
from ledgerloom.sources.extracts import Extracts
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.warehouse import Warehouse

# Queries never read the system clock, which keeps their results deterministic.
BUSINESS_DAY = date(2026, 3, 27)
IMPORT_TIME = datetime.combine(BUSINESS_DAY, time(8, 30))
STAGING_TIME = datetime.combine(BUSINESS_DAY, time(9, 0))
REPORT_TIME = datetime.combine(BUSINESS_DAY, time(9, 30))
VALUATION_DATE = date(2026, 3, 22)
# Imports before this time are historical; later ones belong to the current period.
CUTOVER = datetime(2026, 3, 16)


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the warehouse at `path`, falling back to raw extracts with staging and report tables as views."""
    warehouse = Warehouse(spark, path)
    if warehouse.exists:
        return warehouse
    extracts = Extracts(spark, path)
    for report in REPORTS:
        if report.is_buildable(extracts):
            extracts.add_view(report.name, partial(report.build, extracts, REPORT_TIME))
    return extracts


def staged(spark: SparkSession, path: str, *entities: Entity) -> list[DataFrame]:
    tables = open_tables(spark, path)
    return [tables.staged(entity) for entity in entities]


def raw(spark: SparkSession, path: str, *entities: Entity) -> list[DataFrame]:
    tables = open_tables(spark, path)
    return [tables.raw(entity) for entity in entities]


def create_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Create an empty warehouse at `target`, or in the shared scratch directory for a trial run."""
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    if warehouse.exists:
        raise FileExistsError(f"There is a warehouse at {warehouse.path} already")
    return warehouse
