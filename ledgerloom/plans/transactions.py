"""Analyses of pending and failed transactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import total
from ledgerloom.operators.running_total import add_running_totals
from ledgerloom.operators.union import union_all
from ledgerloom.plans.balances import get_latest_balances

# The standard message for each decline code.
ERROR_MESSAGES = {
    "E001": "Insufficient funds",
    "E002": "Card declined",
    "E003": "Invalid PIN",
    "E004": "Expired card",
    "E005": "Fraud suspected",
}

# This many counters keep the frequent-items sketch error below 0.03% of a day's rows.
_TRACKED_ACCOUNTS = 10_000
_HEAVY_HITTER_SHARE = 0.0015
# Exceeds the number of accounts that can reach the heavy-hitter threshold at once, allowing for sketch error.
_REPORTED_ACCOUNTS = 1_000


def compute_running_balance(
    pending_df: DataFrame, raw_accounts_df: DataFrame
) -> DataFrame:
    """Compute running balances by applying pending transactions in time order to each account's latest balance.

    Transactions with the same timestamp share a running total. projected_balance is null if no balance is known.
    """
    transactions_df = pending_df.select(
        "transaction_id", "account_id", "created_date", "amount"
    ).dropna(subset=["account_id", "created_date"])
    # Union opening balances as rows with a null date, which sort first. This avoids a skewed join on hot accounts.
    entries_df = union_all([transactions_df, get_latest_balances(raw_accounts_df)])
    totals_df = add_running_totals(
        entries_df,
        ["account_id"],
        ["created_date"],
        {"moved": "amount", "opening": "balance"},
    )
    return totals_df.filter("created_date IS NOT NULL").selectExpr(
        *transactions_df.columns,
        "zeroifnull(moved) AS running_amount",
        "opening + zeroifnull(moved) AS projected_balance",
    )


def compute_settlement(pending_df: DataFrame, lag_days: int) -> DataFrame:
    """Compute net pending amounts per account, currency and clearing date (`lag_days` after creation).

    Source signs are sometimes wrong, so the sign comes from the transaction type: any non-credit is a debit.
    """
    is_credit = F.col("transaction_type").eqNullSafe("credit")
    return (
        pending_df.groupBy(
            "account_id",
            "currency",
            F.date_add(F.to_date("created_date"), lag_days).alias("clear_date"),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            total(F.when(is_credit, F.abs("amount"))).alias("credits"),
            total(F.when(~is_credit, -F.abs("amount"))).alias("debits"),
        )
        .withColumn("net_amount", F.expr("credits + debits"))
    )


def standardize_errors(
    failed_df: DataFrame, messages: Mapping[str, str] = ERROR_MESSAGES
) -> DataFrame:
    """Map each failed transaction's error code to its standard message, ignoring the terminal's own message."""
    message_map = F.map_from_arrays(
        F.lit(list(messages)), F.lit(list(messages.values()))
    )
    return failed_df.select(
        "transaction_id",
        "account_id",
        "error_code",
        F.try_element_at(message_map, "error_code").alias("standard_message"),
    )


def find_heavy_hitter_accounts(raw_pending_df: DataFrame) -> DataFrame:
    """Find each import day's heavy hitters: every account with at least 0.2% of its rows, and none below 0.1%.

    Each task emits one sketch per day, so the long tail of accounts is never shuffled.
    """
    return (
        raw_pending_df.filter("account_id IS NOT NULL")
        .groupBy(F.to_date("_imported_at").alias("import_date"))
        .agg(
            F.count("*").alias("day_rows"),
            F.expr(
                f"approx_top_k(account_id, {_REPORTED_ACCOUNTS}, {_TRACKED_ACCOUNTS}) AS leaders"
            ),
        )
        .selectExpr(
            "import_date", "day_rows", "inline(leaders) AS (account_id, estimated_rows)"
        )
        .filter(F.col("estimated_rows") >= F.col("day_rows") * _HEAVY_HITTER_SHARE)
        .select("import_date", "account_id", "day_rows", "estimated_rows")
    )
