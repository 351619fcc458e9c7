"""Analyses of customers, accounts, loans, branches and risk."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import (
    ACCOUNTS,
    BRANCHES,
    CARDS,
    CUSTOMERS,
    EMPLOYEES,
    FAILED_TRANSACTIONS,
    INVESTMENTS,
    LOANS,
    PENDING_TRANSACTIONS,
)
from ledgerloom.functions.casts import cast_decimals_to_double
from ledgerloom.plans import (
    accounts,
    branches,
    customers,
    loans,
    risk_models,
    transactions,
)
from ledgerloom.queries.common import open_tables, raw, staged


def segment_share(spark: SparkSession, path: str) -> DataFrame:
    """Return each segment's customer count and percentage of all customers."""
    return cast_decimals_to_double(
        customers.compute_segment_share(*staged(spark, path, CUSTOMERS))
    )


def top_customers_by_balance(
    spark: SparkSession, path: str, limit: int = 10
) -> DataFrame:
    """Return the customers with the largest total account balance."""
    return cast_decimals_to_double(
        customers.get_top_by_balance(*staged(spark, path, CUSTOMERS, ACCOUNTS), limit)
    )


def customers_above_avg_balance(
    spark: SparkSession, path: str, limit: int = 20
) -> DataFrame:
    """Return the top customers whose total balance exceeds the mean balance per account."""
    return cast_decimals_to_double(
        customers.filter_above_average_balance(
            *staged(spark, path, CUSTOMERS, ACCOUNTS), limit
        )
    )


def top_customers_per_segment(
    spark: SparkSession, path: str, ranks: int = 5
) -> DataFrame:
    """Return the top customers in each segment by total balance, including ties."""
    return cast_decimals_to_double(
        customers.get_top_per_segment(*staged(spark, path, CUSTOMERS, ACCOUNTS), ranks)
    )


def segment_balance_profile(spark: SparkSession, path: str) -> DataFrame:
    """Summarize customers, mean balance per customer and accounts by segment."""
    return cast_decimals_to_double(
        customers.summarize_segment_balances(*staged(spark, path, CUSTOMERS, ACCOUNTS))
    )


def premium_customer_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Return every premium customer with their accounts and those accounts' loans."""
    return cast_decimals_to_double(
        customers.get_segment_holdings(
            *staged(spark, path, CUSTOMERS, ACCOUNTS, LOANS), "premium"
        )
    )


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """Return customer lifetime value metrics by segment: mean deposits, loans and product count."""
    return cast_decimals_to_double(
        customers.compute_lifetime_value(
            *staged(spark, path, CUSTOMERS, ACCOUNTS, LOANS)
        )
    )


def customer_holdings_overview(spark: SparkSession, path: str) -> DataFrame:
    """Summarize all products and transactions in one row per customer, without double counting."""
    staged_dfs = staged(
        spark,
        path,
        CUSTOMERS,
        ACCOUNTS,
        LOANS,
        CARDS,
        INVESTMENTS,
        PENDING_TRANSACTIONS,
        FAILED_TRANSACTIONS,
    )
    return cast_decimals_to_double(customers.summarize_holdings(*staged_dfs))


def risk_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Return loan exposure and mean interest rate per customer risk rating."""
    return cast_decimals_to_double(
        customers.risk_exposure(*staged(spark, path, CUSTOMERS, ACCOUNTS, LOANS))
    )


def account_stats_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Return balance statistics per account type."""
    return cast_decimals_to_double(
        accounts.summarize_by_type(*staged(spark, path, ACCOUNTS))
    )


def accounts_above_type_avg(spark: SparkSession, path: str) -> DataFrame:
    """Return all accounts whose balance exceeds the mean for their account type."""
    return cast_decimals_to_double(
        accounts.filter_above_type_average(*staged(spark, path, ACCOUNTS))
    )


def approx_balance_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Return approximate balance quantiles per account type and currency, showing spread beyond mean, min and max."""
    return accounts.compute_balance_quantiles(*staged(spark, path, ACCOUNTS))


def account_running_balance(spark: SparkSession, path: str) -> DataFrame:
    """Return each account's projected running balance over its pending transactions."""
    tables = open_tables(spark, path)
    return cast_decimals_to_double(
        transactions.compute_running_balance(
            tables.staged(PENDING_TRANSACTIONS), tables.raw(ACCOUNTS)
        )
    )


def approx_busy_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Return the heavy-hitter accounts in each day's transaction feed."""
    return transactions.find_heavy_hitter_accounts(
        *raw(spark, path, PENDING_TRANSACTIONS)
    )


def loan_portfolio(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the loan portfolio by type and status."""
    return cast_decimals_to_double(
        loans.summarize_portfolio(*staged(spark, path, LOANS))
    )


def loan_running_total(spark: SparkSession, path: str) -> DataFrame:
    """Return every loan with the cumulative principal for its loan type, in id order."""
    return cast_decimals_to_double(
        loans.compute_cumulative_principal(*staged(spark, path, LOANS))
    )


def branch_performance(spark: SparkSession, path: str) -> DataFrame:
    """Count distinct employees and accounts per branch."""
    return branches.summarize_performance(
        *staged(spark, path, BRANCHES, EMPLOYEES, ACCOUNTS)
    )


def loan_default_model(spark: SparkSession, path: str) -> DataFrame:
    """Predict each loan's probability of default with a model trained on closed loans."""
    return risk_models.score_loan_defaults(
        *raw(spark, path, LOANS, ACCOUNTS, CUSTOMERS)
    )


def customer_risk_model(spark: SparkSession, path: str) -> DataFrame:
    """Predict each customer's probability of being high risk with a model trained on rated customers' holdings."""
    return risk_models.score_customer_risk(
        *raw(spark, path, CUSTOMERS, ACCOUNTS, LOANS, FAILED_TRANSACTIONS)
    )
