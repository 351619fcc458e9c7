"""Queries for the dashboard's KPI cards, charts, lists and filters.

Charts aggregate report tables and inherit their 'Unknown' labels. Lists read from staging and preserve nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import ATMS, CUSTOMERS, LOANS
from ledgerloom.functions.money import mean
from ledgerloom.functions.text import contains_pattern, format_kpi_value
from ledgerloom.operators.ranking import get_top_rows
from ledgerloom.operators.union import union_all
from ledgerloom.plans.reports import (
    CUSTOMER_REPORT,
    KPI_REPORT,
    KPIS,
    Kpi,
    dashboard_kpis,
)
from ledgerloom.session import create_local_df
from ledgerloom.sources.tables import Tables

CARD_FORMATS = {
    "total_customers": "number",
    "active_customers": "number",
    "segments": "number",
    "high_risk_customers": "number",
    "total_accounts": "number",
    "total_balance": "currency",
    "avg_account_balance": "currency",
    "total_credit_cards": "number",
    "total_loans": "number",
    "active_loans": "number",
    "total_loan_amount": "currency",
    "avg_interest_rate": "percent",
    "pending_transactions": "number",
    "total_disputes": "number",
    "total_branches": "number",
    "total_employees": "number",
    "total_atms": "number",
    "atms_online": "number",
}
_PAGE_KPIS = (
    Kpi("segments", CUSTOMERS, F.countDistinct, "segment", "number", "customer"),
    Kpi("avg_interest_rate", LOANS, mean, "interest_rate", "percent", "loan"),
    Kpi(
        "atms_online",
        ATMS,
        F.count_if,
        "status = 'operational'",
        "number",
        "operations",
    ),
)
_HIGH_RISK_KPI = Kpi(
    "high_risk_customers",
    CUSTOMERS,
    F.count_if,
    "risk_rating = 'high'",
    "number",
    "customer",
)


def build_kpi_cards(
    tables: Tables, formats: Mapping[str, str] = CARD_FORMATS, default: float = 0.0
) -> DataFrame:
    """Look up and format each card's report or page KPI, filling missing values with `default`.

    Values are read from materialized reports where available. The rest are computed in one pass per table.
    """
    kpis_to_compute = (
        _PAGE_KPIS if tables.stores_reports else (*_PAGE_KPIS, _HIGH_RISK_KPI, *KPIS)
    )
    kpi_dfs = [
        dashboard_kpis(tables, [kpi for kpi in kpis_to_compute if kpi.name in formats])
    ]
    if tables.stores_reports and tables.has(CUSTOMER_REPORT.name):
        high_risk = tables.read(CUSTOMER_REPORT.name).filter("risk_rating = 'high'")
        kpi_dfs.append(
            high_risk.selectExpr(
                f"'{_HIGH_RISK_KPI.name}' AS kpi_name",
                "sum(customer_count) AS kpi_value",
            )
        )
    if tables.stores_reports and tables.has(KPI_REPORT.name):
        kpi_dfs.append(tables.read(KPI_REPORT.name))
    kpi_values = union_all(kpi_dfs).selectExpr("kpi_name AS card", "kpi_value")
    cards = create_local_df(
        tables.spark, formats.items(), "card string, kpi_format string"
    )
    card_values = cards.join(kpi_values, "card", "left").fillna({"kpi_value": default})
    return with_display(card_values.select("card", "kpi_value", "kpi_format"))


def with_display(kpis: DataFrame) -> DataFrame:
    """Add a `display` column containing kpi_value formatted according to kpi_format."""
    return kpis.withColumn(
        "display", format_kpi_value(F.col("kpi_value"), F.col("kpi_format"))
    )


def summarize_accounts_by_type(account_report: DataFrame) -> DataFrame:
    """Sum account counts and balances by type. positive_balance sums positive report rows, not individual accounts."""
    return account_report.groupBy("account_type").agg(
        F.sum("account_count").alias("account_count"),
        F.sum("total_balance").alias("balance"),
        F.expr("sum(if(total_balance > 0, total_balance, NULL)) AS positive_balance"),
    )


def compute_customer_distribution(customer_report: DataFrame) -> DataFrame:
    """Count customers by segment and by risk rating, in descending order within each dimension."""
    return (
        customer_report.unpivot(
            "customer_count", ["segment", "risk_rating"], "dimension", "label"
        )
        .groupBy("dimension", "label")
        .agg(F.sum("customer_count").alias("customer_count"))
        .orderBy("dimension", F.desc("customer_count"), "label")
    )


def loans_by_type(loan_report: DataFrame) -> DataFrame:
    """Sum loan counts and principal by loan type."""
    return loan_report.groupBy("loan_type").agg(
        F.sum("loan_count").alias("loan_count"),
        F.sum("total_principal").alias("principal"),
    )


def count_by(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Count rows per value of `column` as `alias`, most frequent first."""
    return (
        df.groupBy(column).agg(F.count("*").alias(alias)).orderBy(F.desc(alias), column)
    )


def get_recent_pending(pending: DataFrame, limit: int) -> DataFrame:
    return get_top_rows(
        pending,
        "created_date",
        ["transaction_id", "amount", "status", "created_date"],
        limit,
    )


def get_recent_failed(failed: DataFrame, limit: int) -> DataFrame:
    return get_top_rows(
        failed,
        "attempted_date",
        ["transaction_id", "amount", "error_code", "error_message"],
        limit,
    )


def largest_loans(loans: DataFrame, limit: int) -> DataFrame:
    columns = [
        "loan_id",
        "loan_type",
        "principal",
        "interest_rate",
        "term_months",
        "outstanding",
        "status",
    ]
    return get_top_rows(loans, "principal", columns, limit)


def list_branches(branches: DataFrame, limit: int) -> DataFrame:
    columns = ["branch_id", "branch_name", "city", "state", "phone"]
    return branches.select(*columns).orderBy("branch_name", *columns).limit(limit)


def get_filter_options(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct values for each filter, including null."""
    filter_dfs = [
        customers.select("segment", "risk_rating"),
        accounts.selectExpr("account_type", "status AS account_status"),
    ]
    option_dfs = (
        df.distinct().unpivot([], df.columns, "filter_name", "filter_value")
        for df in filter_dfs
    )
    return union_all(option_dfs).distinct()


def search_customers(
    customers: DataFrame,
    segments: Sequence[str] = (),
    risk_ratings: Sequence[str] = (),
    name_pattern: str = "",
) -> DataFrame:
    """Return customers matching all non-empty filters. In `name_pattern`, % and _ are wildcards."""
    matches = _apply_filters(customers, segment=segments, risk_rating=risk_ratings)
    if name_pattern:
        matches = matches.filter(contains_pattern("name", name_pattern))
    return matches.select(
        "customer_id", "name", "email", "city", "segment", "risk_rating", "status"
    )


def get_top_accounts_by_balance(
    accounts: DataFrame,
    limit: int,
    types: Sequence[str] = (),
    statuses: Sequence[str] = (),
) -> DataFrame:
    """Return the top `limit` accounts by balance among those matching all non-empty filters."""
    columns = [
        "account_id",
        "customer_id",
        "account_type",
        "balance",
        "currency",
        "status",
    ]
    return get_top_rows(
        _apply_filters(accounts, account_type=types, status=statuses),
        "balance",
        columns,
        limit,
    )


def _apply_filters(df: DataFrame, **allowed_values: Sequence[str]) -> DataFrame:
    for column, values in allowed_values.items():
        if values:
            df = df.filter(F.col(column).isin(list(values)))
    return df
