"""Queries that derive values from stored data using the bank's business rules."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import (
    ACCOUNTS,
    ATMS,
    BRANCHES,
    CARDS,
    CORE_ENTITIES,
    CUSTOMERS,
    EMPLOYEES,
    FAILED_TRANSACTIONS,
    INVESTMENTS,
    LOANS,
    PENDING_TRANSACTIONS,
)
from ledgerloom.functions.casts import cast_decimals_to_double, time_literal
from ledgerloom.plans import accounts, branches, identifiers, loans, transactions
from ledgerloom.queries.common import CUTOVER, VALUATION_DATE, open_tables, raw, staged


def id_high_water_marks(spark: SparkSession, path: str) -> DataFrame:
    """Return the highest id number in use and the next available id for each table."""
    tables = open_tables(spark, path)
    return identifiers.get_high_water_marks(
        {entity: tables.staged_or_empty(entity) for entity in CORE_ENTITIES}
    )


def assign_sequential_ids(
    spark: SparkSession, path: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Renumber transactions imported at or after `cutover` chronologically, continuing from the highest earlier id."""
    (pending_df,) = raw(spark, path, PENDING_TRANSACTIONS)
    is_new = F.col("_imported_at") >= time_literal(cutover)
    new_df = pending_df.filter(is_new).select(*PENDING_TRANSACTIONS.columns).distinct()
    renumbered_df = identifiers.assign_ids(
        new_df,
        pending_df.filter(~is_new),
        PENDING_TRANSACTIONS,
        ["created_date", *PENDING_TRANSACTIONS.columns],
    )
    return cast_decimals_to_double(
        renumbered_df.withColumnRenamed("transaction_id", "old_id")
    )


def loan_terms(
    spark: SparkSession, path: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute each loan's level payment, straight-line outstanding amount and end date."""
    return cast_decimals_to_double(
        loans.compute_terms(*staged(spark, path, LOANS), as_of)
    )


def loan_amortization(spark: SparkSession, path: str) -> DataFrame:
    """Compute each loan's total interest and final payment from an amortization schedule rounded to the cent."""
    return cast_decimals_to_double(
        loans.compute_amortization(*staged(spark, path, LOANS))
    )


def card_credit_usage(spark: SparkSession, path: str) -> DataFrame:
    """Split each card's limit into used and available credit."""
    return cast_decimals_to_double(
        accounts.compute_credit_usage(*staged(spark, path, CARDS))
    )


def investment_valuation(spark: SparkSession, path: str) -> DataFrame:
    """Compare each holding's current market value with its last reported value."""
    return cast_decimals_to_double(
        accounts.compute_investment_valuation(*staged(spark, path, INVESTMENTS))
    )


def transaction_settlement(
    spark: SparkSession, path: str, lag_days: int = 2
) -> DataFrame:
    """Net pending credits and debits by account, currency and clearing date."""
    return cast_decimals_to_double(
        transactions.compute_settlement(
            *staged(spark, path, PENDING_TRANSACTIONS), lag_days
        )
    )


def failed_error_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Enrich each failed transaction with the standard message for its error code."""
    return transactions.standardize_errors(*staged(spark, path, FAILED_TRANSACTIONS))


def atm_state_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Infer each ATM's state by looking up its city in the branches table."""
    return branches.infer_atm_states(*staged(spark, path, ATMS, BRANCHES))


def derive_display_fields(
    spark: SparkSession, path: str, mail_domain: str = "bank.example"
) -> DataFrame:
    """Derive employee names and email addresses, branch labels, and masked account and card numbers."""
    return identifiers.build_display_fields(
        *staged(spark, path, EMPLOYEES, BRANCHES, ACCOUNTS, CARDS), mail_domain
    )


def distinct_value_pool(spark: SparkSession, path: str) -> DataFrame:
    """Build indexed pools of customer names, active account ids and branch ids for sampling."""
    return identifiers.build_value_pools(
        *staged(spark, path, CUSTOMERS, ACCOUNTS, BRANCHES)
    )
