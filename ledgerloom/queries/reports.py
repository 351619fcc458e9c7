"""Rebuild report tables. Each function overwrites the report and returns the stored result.

Reports built from a warehouse are written back to it. Those built from extracts go to a scratch warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.casts import cast_decimals_to_double
from ledgerloom.jobs.derived import write_monthly_balances
from ledgerloom.jobs.reporting import write_report
from ledgerloom.plans import reports
from ledgerloom.queries.common import REPORT_TIME, create_warehouse, open_tables
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.warehouse import Warehouse


def rpt_dashboard_kpis(
    spark: SparkSession, path: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild rptDashboardKPIs: the 18 dashboard KPIs."""
    return _rebuild_report(spark, path, reports.KPI_REPORT, run_time)


def rpt_customer_summary(
    spark: SparkSession, path: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild rptCustomerSummary: customer counts by segment, risk rating and status."""
    return _rebuild_report(spark, path, reports.CUSTOMER_REPORT, run_time)


def rpt_account_summary(
    spark: SparkSession, path: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild rptAccountSummary: balance statistics by type, currency and status."""
    return _rebuild_report(spark, path, reports.ACCOUNT_REPORT, run_time)


def rpt_transaction_summary(
    spark: SparkSession, path: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild rptTransactionSummary: pending and failed transactions by type and status."""
    return _rebuild_report(spark, path, reports.TRANSACTION_REPORT, run_time)


def rpt_loan_summary(
    spark: SparkSession, path: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild rptLoanSummary: principal, rate and outstanding amount by type and status."""
    return _rebuild_report(spark, path, reports.LOAN_REPORT, run_time)


def rpt_branch_summary(
    spark: SparkSession, path: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild rptBranchSummary: accounts and employees per branch."""
    return _rebuild_report(spark, path, reports.BRANCH_REPORT, run_time)


def rpt_daily_metrics(
    spark: SparkSession, path: str, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Rebuild rptDailyMetrics: imported row counts by raw table and day."""
    return _rebuild_report(spark, path, reports.DAILY_METRICS_REPORT, run_time)


def monthly_balances_build(
    spark: SparkSession,
    path: str,
    first_month: str = "2026-01",
    last_month: str = "2026-03",
) -> DataFrame:
    """Rebuild rptMonthlyBalances: mean, min, max and closing balance per account. Other months are preserved."""
    return cast_decimals_to_double(
        write_monthly_balances(
            *_open_source_and_target(spark, path), first_month, last_month
        )
    )


def _rebuild_report(
    spark: SparkSession, path: str, report: reports.Report, run_time: datetime
) -> DataFrame:
    return cast_decimals_to_double(
        write_report(report, *_open_source_and_target(spark, path), run_time)
    )


def _open_source_and_target(spark: SparkSession, path: str) -> tuple[Tables, Warehouse]:
    source = open_tables(spark, path)
    return source, (
        source if isinstance(source, Warehouse) else create_warehouse(spark, None)
    )
