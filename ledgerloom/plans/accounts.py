"""Account, card and investment analyses over staged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import rounded_mean
from ledgerloom.operators.joins import broadcast_if_small, skew_join

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def summarize_by_type(accounts: DataFrame) -> DataFrame:
    """Return balance statistics per account type, sorted by total balance descending."""
    return (
        accounts.groupBy("account_type")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("balance").alias("total_balance"),
            rounded_mean("balance").alias("avg_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
        .orderBy(F.desc("total_balance"), "account_type")
    )


def filter_above_type_average(accounts: DataFrame) -> DataFrame:
    """Return accounts whose balance exceeds the unrounded mean for their type. Null account types are excluded."""
    valid_accounts = accounts.filter("account_type IS NOT NULL AND balance IS NOT NULL")
    type_stats = valid_accounts.groupBy("account_type").agg(
        F.sum("balance").alias("type_total"),
        F.count("*").alias("type_size"),
        rounded_mean("balance").alias("type_avg"),
    )
    n_types = accounts.select("account_type").distinct().count()
    return (
        skew_join(
            valid_accounts,
            broadcast_if_small(type_stats, n_types),
            "account_type",
            "inner",
        )
        .filter("balance * type_size > type_total")
        .select("account_id", "account_type", "balance", "type_avg")
    )


def compute_balance_quantiles(
    accounts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate balance percentiles per account type and currency, using sketches to avoid a sort."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        accounts.filter("balance IS NOT NULL")
        .groupBy("account_type", "currency")
        .agg(
            F.count("*").alias("account_count"),
            F.percentile_approx(
                F.col("balance").cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("balance"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "account_type",
            "currency",
            "account_count",
            F.inline(F.arrays_zip("percentile", "balance")),
        )
        .select("account_type", "currency", "percentile", "account_count", "balance")
    )


def compute_credit_usage(cards: DataFrame) -> DataFrame:
    """Compute each card's used credit and utilisation ratio. Used credit may be negative or exceed the limit."""
    return cards.withColumn(
        "used_credit", F.expr("credit_limit - available_credit")
    ).selectExpr(
        "card_id",
        "credit_limit",
        "available_credit",
        "used_credit",
        "if(credit_limit > 0, double(used_credit) / double(credit_limit), NULL) AS utilisation",
    )


def compute_investment_valuation(investments: DataFrame) -> DataFrame:
    """Compute each holding's market value at the current price and its difference from the last reported value."""
    return investments.withColumn(
        "market_value", F.expr("round(quantity * current_price, 2)")
    ).selectExpr(
        "investment_id",
        "symbol",
        "market_value",
        "market_value - current_value AS restatement",
    )
