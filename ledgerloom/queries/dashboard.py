"""Queries for the dashboard widgets and the SQL console."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    EMPLOYEES,
    FAILED_TRANSACTIONS,
    LOANS,
    PENDING_TRANSACTIONS,
)
from ledgerloom.functions.casts import cast_decimals_to_double
from ledgerloom.operators.union import union_all
from ledgerloom.plans import dashboard
from ledgerloom.plans.console import PRESETS, run_sql
from ledgerloom.plans.reports import ACCOUNT_REPORT, CUSTOMER_REPORT, LOAN_REPORT
from ledgerloom.queries.common import open_tables, staged
from ledgerloom.session import create_isolated_session

# Traces loans from the ETL log through the raw, staging and report layers.
LOANS_ACROSS_LAYERS_SQL = """
    SELECT 'System' AS layer, count(*) AS row_count, NULL AS principal FROM _etl_log WHERE table_name = 'rawLoans'
    UNION ALL SELECT 'Raw', count(*), double(sum(try_cast(principal AS decimal(18, 2)))) FROM rawLoans
    UNION ALL SELECT 'Staging', count(*), double(sum(principal)) FROM stgLoans
    UNION ALL SELECT 'Report', count(*), double(sum(total_principal)) FROM rptLoanSummary
"""


def dashboard_kpi_cards(spark: SparkSession, path: str) -> DataFrame:
    """Return the value and display text of each KPI card."""
    return dashboard.build_kpi_cards(open_tables(spark, path))


def accounts_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate the account report by type for the account charts."""
    return cast_decimals_to_double(
        dashboard.summarize_accounts_by_type(
            open_tables(spark, path).read(ACCOUNT_REPORT.name)
        )
    )


def customer_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate the customer report for the customer distribution charts."""
    return dashboard.compute_customer_distribution(
        open_tables(spark, path).read(CUSTOMER_REPORT.name)
    )


def loans_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate the loan report by type for the loan charts."""
    return cast_decimals_to_double(
        dashboard.loans_by_type(open_tables(spark, path).read(LOAN_REPORT.name))
    )


def recent_pending_transactions(
    spark: SparkSession, path: str, limit: int = 10
) -> DataFrame:
    """Return the most recent pending transactions."""
    return cast_decimals_to_double(
        dashboard.get_recent_pending(*staged(spark, path, PENDING_TRANSACTIONS), limit)
    )


def recent_failed_transactions(
    spark: SparkSession, path: str, limit: int = 10
) -> DataFrame:
    """Return the most recent failed transactions."""
    return cast_decimals_to_double(
        dashboard.get_recent_failed(*staged(spark, path, FAILED_TRANSACTIONS), limit)
    )


def filter_options(spark: SparkSession, path: str) -> DataFrame:
    """Return the available values for the customer and account filters."""
    return dashboard.get_filter_options(*staged(spark, path, CUSTOMERS, ACCOUNTS))


def customer_search(
    spark: SparkSession,
    path: str,
    segments: Sequence[str] | None = None,
    risk_ratings: Sequence[str] | None = None,
    name_text: str | None = None,
) -> DataFrame:
    """Search customers, ignoring empty filters. If all filters are None, run an example search."""
    if (segments, risk_ratings, name_text) == (None, None, None):
        segments = ("premium", "private")
        risk_ratings = ("medium", "high")
        name_text = "rAn"
    (customers_df,) = staged(spark, path, CUSTOMERS)
    return dashboard.search_customers(
        customers_df, segments or (), risk_ratings or (), name_text or ""
    )


def account_list(
    spark: SparkSession,
    path: str,
    types: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the top matching accounts by balance. If both filters are None, default to open deposit accounts."""
    if (types, statuses) == (None, None):
        types = ("checking", "savings")
        statuses = ("active", "dormant")
    (accounts_df,) = staged(spark, path, ACCOUNTS)
    return cast_decimals_to_double(
        dashboard.get_top_accounts_by_balance(
            accounts_df, limit, types or (), statuses or ()
        )
    )


def largest_loans(spark: SparkSession, path: str, limit: int = 100) -> DataFrame:
    """Return the loans with the largest principal."""
    return cast_decimals_to_double(
        dashboard.largest_loans(*staged(spark, path, LOANS), limit)
    )


def branch_list(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    """Return up to `limit` branches, ordered by name."""
    return dashboard.list_branches(*staged(spark, path, BRANCHES), limit)


def employees_by_role(spark: SparkSession, path: str) -> DataFrame:
    """Count employees by role."""
    return dashboard.count_by(*staged(spark, path, EMPLOYEES), "role", "employee_count")


def failures_by_error_code(spark: SparkSession, path: str) -> DataFrame:
    """Count failed transactions by error code."""
    return dashboard.count_by(
        *staged(spark, path, FAILED_TRANSACTIONS), "error_code", "failure_count"
    )


def adhoc_sql(
    spark: SparkSession,
    path: str,
    statement: str = LOANS_ACROSS_LAYERS_SQL,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL over the raw, staging, report and system tables. Raises SqlError if it is invalid.

    The statement runs in an isolated session, so temp views and config changes don't leak into the caller's.
    """
    return run_sql(open_tables(create_isolated_session(spark), path), statement, args)


def sql_presets(spark: SparkSession, path: str) -> DataFrame:
    """Run the SQL console's segment, balance and loan presets and union the results as (preset, label, metrics...)."""
    tables = open_tables(create_isolated_session(spark), path)
    result_dfs = []
    for preset in ("customer_segments", "account_balances", "loan_totals"):
        preset_df = run_sql(tables, PRESETS[preset])
        label_col, *metric_cols = preset_df.columns
        result_dfs.append(
            preset_df.select(
                F.lit(preset).alias("preset"),
                F.col(label_col).alias("label"),
                *metric_cols
            )
        )
    return cast_decimals_to_double(union_all(result_dfs))
