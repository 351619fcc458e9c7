"""The seven report tables behind the dashboard.

Reports fill nulls after grouping, so a null status and an explicit 'active' produce two rows with the
same label. Totals sum across currencies without conversion and include negative amounts.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import (
    ACCOUNTS,
    ATMS,
    BRANCHES,
    CARDS,
    CUSTOMERS,
    EMPLOYEES,
    FAILED_TRANSACTIONS,
    INVESTMENTS,
    LOANS,
    PENDING_TRANSACTIONS,
    Entity,
)
from ledgerloom.functions.casts import time_literal
from ledgerloom.functions.money import mean, total
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.union import union_all, union_with_schema
from ledgerloom.session import create_local_df
from ledgerloom.sources.tables import Tables

UNKNOWN = "Unknown"
KPI_SCHEMA = "kpi_name string, kpi_value double, kpi_format string, kpi_category string"


class Kpi(NamedTuple):
    """A KPI definition: `aggregate` applied to the SQL expression `of` over an entity's staged rows."""

    name: str
    entity: Entity
    aggregate: Callable[[Column], Column]
    of: str
    format: str
    category: str


_ALL_ROWS = "1"
_ACTIVE_ROWS = "if(coalesce(status, 'active') = 'active', 1, NULL)"

KPIS = (
    Kpi("total_customers", CUSTOMERS, F.count, _ALL_ROWS, "number", "customer"),
    Kpi("active_customers", CUSTOMERS, F.count, _ACTIVE_ROWS, "number", "customer"),
    Kpi("total_accounts", ACCOUNTS, F.count, _ALL_ROWS, "number", "account"),
    Kpi("total_balance", ACCOUNTS, F.sum, "balance", "currency", "account"),
    Kpi("avg_account_balance", ACCOUNTS, mean, "balance", "currency", "account"),
    Kpi("total_loans", LOANS, F.count, _ALL_ROWS, "number", "loan"),
    Kpi("total_loan_amount", LOANS, F.sum, "principal", "currency", "loan"),
    Kpi("active_loans", LOANS, F.count, _ACTIVE_ROWS, "number", "loan"),
    Kpi(
        "pending_transactions",
        PENDING_TRANSACTIONS,
        F.count,
        _ALL_ROWS,
        "number",
        "transaction",
    ),
    Kpi(
        "pending_amount",
        PENDING_TRANSACTIONS,
        F.sum,
        "amount",
        "currency",
        "transaction",
    ),
    Kpi(
        "failed_transactions",
        FAILED_TRANSACTIONS,
        F.count,
        _ALL_ROWS,
        "number",
        "transaction",
    ),
    Kpi("total_branches", BRANCHES, F.count, _ALL_ROWS, "number", "operations"),
    Kpi("total_employees", EMPLOYEES, F.count, _ALL_ROWS, "number", "operations"),
    Kpi("total_atms", ATMS, F.count, _ALL_ROWS, "number", "operations"),
    Kpi("total_credit_cards", CARDS, F.count, _ALL_ROWS, "number", "products"),
    Kpi("total_credit_limit", CARDS, F.sum, "credit_limit", "currency", "products"),
    Kpi("total_investments", INVESTMENTS, F.count, _ALL_ROWS, "number", "products"),
    Kpi(
        "total_investment_value",
        INVESTMENTS,
        F.sum,
        "current_value",
        "currency",
        "products",
    ),
)


def dashboard_kpis(tables: Tables, kpis: Sequence[Kpi] = KPIS) -> DataFrame:
    """Compute the KPIs with at most one scan per table. Missing tables are skipped; empty tables yield 0."""
    staged_entities = [
        entity
        for entity in dict.fromkeys(kpi.entity for kpi in kpis)
        if tables.has(entity.staging_table)
    ]
    kpi_dfs = [
        _compute_kpis(tables, entity, [kpi for kpi in kpis if kpi.entity == entity])
        for entity in staged_entities
    ]
    return union_with_schema(tables.spark, kpi_dfs, KPI_SCHEMA)


def customer_summary(tables: Tables) -> DataFrame:
    """Count customers by segment, risk rating and status."""
    return (
        tables.staged(CUSTOMERS)
        .groupBy("segment", "risk_rating", "status")
        .agg(F.count("*").alias("customer_count"))
        .fillna({"segment": UNKNOWN, "risk_rating": UNKNOWN, "status": "active"})
        .select("segment", "risk_rating", "customer_count", "status")
    )


def account_summary(tables: Tables) -> DataFrame:
    """Return account counts and balance statistics by account type, currency and status."""
    return (
        tables.staged(ACCOUNTS)
        .groupBy("account_type", "currency", "status")
        .agg(
            F.count("*").alias("account_count"),
            total("balance").alias("total_balance"),
            F.zeroifnull(mean("balance")).alias("avg_balance"),
            F.zeroifnull(F.min("balance")).alias("min_balance"),
            F.zeroifnull(F.max("balance")).alias("max_balance"),
        )
        .fillna({"account_type": UNKNOWN, "currency": "USD", "status": "active"})
    )


def transaction_summary(tables: Tables) -> DataFrame:
    """Summarize pending and failed transaction counts and amounts by type and status. Either table may be missing."""
    pending_df = tables.staged_or_empty(PENDING_TRANSACTIONS).withColumn(
        "source_table", F.lit(PENDING_TRANSACTIONS.staging_table)
    )
    failed_df = tables.staged_or_empty(FAILED_TRANSACTIONS).withColumns(
        {
            "status": F.lit("failed"),
            "source_table": F.lit(FAILED_TRANSACTIONS.staging_table),
        }
    )
    return (
        union_all([pending_df, failed_df])
        .groupBy("transaction_type", "status", "source_table")
        .agg(*transaction_aggregates())
        .fillna({"transaction_type": UNKNOWN, "status": "pending"})
        .select(
            "transaction_type",
            "status",
            "transaction_count",
            "total_amount",
            "avg_amount",
            "source_table",
        )
    )


def transaction_aggregates() -> list[Column]:
    """Return the aggregate expressions shared by the batch and streaming transaction summaries."""
    return [
        F.count("*").alias("transaction_count"),
        total("amount").alias("total_amount"),
        F.zeroifnull(mean("amount")).alias("avg_amount"),
    ]


def loan_summary(tables: Tables) -> DataFrame:
    """Return the count, principal, unweighted mean interest rate and outstanding amount by loan type and status."""
    return (
        tables.staged(LOANS)
        .groupBy("loan_type", "status")
        .agg(
            F.count("*").alias("loan_count"),
            total("principal").alias("total_principal"),
            F.zeroifnull(mean("principal")).alias("avg_principal"),
            F.zeroifnull(mean("interest_rate")).alias("avg_interest_rate"),
            total("outstanding").alias("total_outstanding"),
        )
        .fillna({"loan_type": UNKNOWN, "status": "active"})
    )


def branch_summary(tables: Tables) -> DataFrame:
    """Count staged account and employee rows per staged branch row. customer_count is a placeholder, always 0."""
    branches_df = tables.staged(BRANCHES).selectExpr(
        "branch_id", "branch_name", "city", "state", "0L AS customer_count"
    )
    for child, count_column in (
        (ACCOUNTS, "account_count"),
        (EMPLOYEES, "employee_count"),
    ):
        counts_df = (
            tables.staged_or_empty(child)
            .groupBy("branch_id")
            .agg(F.count("*").alias(count_column))
        )
        branches_df = skew_join(branches_df, counts_df, "branch_id")
    return branches_df.fillna({"state": "", "account_count": 0, "employee_count": 0})


def daily_metrics(tables: Tables) -> DataFrame:
    """Count imported rows per raw table and day. Late-arriving files are counted on their import date."""
    return aggregate_daily_imports(tables.import_sizes(), "_rows")


def aggregate_daily_imports(
    lineage_df: DataFrame, row_count_sql: str = "1"
) -> DataFrame:
    """Aggregate a batch or stream of (_table, _imported_at) into daily metrics, weighting rows by `row_count_sql`."""
    return (
        lineage_df.filter("_imported_at IS NOT NULL")
        .selectExpr(
            "date(_imported_at) AS metric_date",
            "concat('imported_', _table) AS metric_name",
            f"{row_count_sql} AS n",
        )
        .groupBy("metric_date", "metric_name")
        .agg(F.sum("n").cast("double").alias("metric_value"))
    )


def _compute_kpis(tables: Tables, entity: Entity, kpis: list[Kpi]) -> DataFrame:
    row_count = tables.recorded_rows(entity.staging_table)
    if row_count is not None and all(
        (kpi.aggregate, kpi.of) == (F.count, _ALL_ROWS) for kpi in kpis
    ):
        return create_local_df(
            tables.spark,
            [(kpi.name, row_count, kpi.format, kpi.category) for kpi in kpis],
            KPI_SCHEMA,
        )
    aggregated_df = tables.staged(entity).agg(
        *(kpi.aggregate(F.expr(kpi.of)).alias(kpi.name) for kpi in kpis)
    )
    stack_args = ", ".join(
        f"'{kpi.name}', double(zeroifnull({kpi.name})), '{kpi.format}', '{kpi.category}'"
        for kpi in kpis
    )
    return aggregated_df.selectExpr(
        f"stack({len(kpis)}, {stack_args}) AS (kpi_name, kpi_value, kpi_format, kpi_category)"
    )


class Report(NamedTuple):
    """A report table definition. If `needs` is set, that entity must be staged before the report can be built."""

    name: str
    plan: Callable[[Tables], DataFrame]
    needs: Entity | None = None

    def is_buildable(self, tables: Tables) -> bool:
        return self.needs is None or tables.has(self.needs.staging_table)

    def build(self, tables: Tables, run_time: datetime) -> DataFrame:
        return self.plan(tables).withColumn("updated_at", time_literal(run_time))


KPI_REPORT = Report("rptDashboardKPIs", dashboard_kpis)
CUSTOMER_REPORT = Report("rptCustomerSummary", customer_summary, CUSTOMERS)
ACCOUNT_REPORT = Report("rptAccountSummary", account_summary, ACCOUNTS)
TRANSACTION_REPORT = Report("rptTransactionSummary", transaction_summary)
LOAN_REPORT = Report("rptLoanSummary", loan_summary, LOANS)
BRANCH_REPORT = Report("rptBranchSummary", branch_summary, BRANCHES)
DAILY_METRICS_REPORT = Report("rptDailyMetrics", daily_metrics)
REPORTS = (
    KPI_REPORT,
    CUSTOMER_REPORT,
    ACCOUNT_REPORT,
    TRANSACTION_REPORT,
    LOAN_REPORT,
    BRANCH_REPORT,
    DAILY_METRICS_REPORT,
)
