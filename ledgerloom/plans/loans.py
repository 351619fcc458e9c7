"""Loan portfolio analytics and repayment schedules on staging tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.loans import (
    DAYS_PER_PERIOD,
    MAX_TERM_MONTHS,
    from_cents,
    to_hundredths,
    level_payment_cents,
    amortize_loan,
)
from ledgerloom.functions.money import rounded_mean, rounded_ratio
from ledgerloom.operators.running_total import add_running_totals


def summarize_portfolio(loans: DataFrame) -> DataFrame:
    """Aggregate loans by type and status. The average interest rate is not weighted by principal."""
    return (
        loans.groupBy("loan_type", "status")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("principal").alias("total_principal"),
            rounded_mean("interest_rate").alias("avg_interest_rate"),
            F.sum("outstanding").alias("total_outstanding"),
        )
        .orderBy("loan_type", "status")
    )


def compute_cumulative_principal(loans: DataFrame) -> DataFrame:
    """Compute a running total of principal per loan type, ordered by loan ID. Rows with the same ID share a total."""
    amounts = loans.select("loan_id", "loan_type", "principal")
    totals = add_running_totals(
        amounts, ["loan_type"], ["loan_id"], {"running_total": "principal"}
    )
    return totals.orderBy("loan_type", "loan_id", "principal")


def compute_terms(loans: DataFrame, as_of: date) -> DataFrame:
    """Compute each loan's level payment and straight-line outstanding balance on `as_of`, using 30-day periods.

    All computed columns are null if the term is outside 1 to 1200 months.
    """
    months = F.col("months")
    principal = F.col("principal")
    periods = F.floor(F.datediff(F.lit(as_of), "start_date") / DAYS_PER_PERIOD)
    paid_months = F.when(
        periods.isNotNull() & months.isNotNull(),
        F.greatest(F.lit(0), F.least(periods, months)),
    )
    return (
        _with_level_payment(loans)
        .withColumn("paid_months", paid_months.cast("int"))
        .select(
            "loan_id",
            from_cents(F.col("payment")).alias("level_payment"),
            "paid_months",
            rounded_ratio(principal * (months - F.col("paid_months")), months).alias(
                "scheduled_outstanding"
            ),
            F.date_add("start_date", months * DAYS_PER_PERIOD).alias("scheduled_end"),
        )
    )


def compute_amortization(loans: DataFrame) -> DataFrame:
    """Compute the level payment, months to payoff, final payment and total interest for each valid loan."""
    valid_loans = loans.filter(
        f"principal > 0 AND interest_rate >= 0 AND term_months BETWEEN 1 AND {MAX_TERM_MONTHS}"
    )
    principal_cents = to_hundredths(F.col("principal"))
    rate_bps = to_hundredths(F.col("interest_rate"))
    return (
        _with_level_payment(valid_loans)
        .withColumn(
            "outcome",
            amortize_loan(principal_cents, rate_bps, F.col("months"), F.col("payment")),
        )
        .select(
            "loan_id", from_cents(F.col("payment")).alias("level_payment"), "outcome.*"
        )
    )


def _with_level_payment(loans: DataFrame) -> DataFrame:
    """Add `months` (the term, or null if out of range) and `payment` (in cents)."""
    months = F.expr(
        f"if(term_months BETWEEN 1 AND {MAX_TERM_MONTHS}, int(term_months), NULL)"
    )
    payment = level_payment_cents(
        F.col("principal"), F.col("interest_rate"), F.col("months")
    )
    return loans.withColumn("months", months).withColumn("payment", payment)
