"""Loan formulas. Rates are annual percentages; amounts are integer cents, rounded half away from zero."""

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TERM_MONTHS = 1200
DAYS_PER_PERIOD = 30
# Divisor that converts an annual rate in basis points to a monthly rate.
_RATE_UNITS_PER_MONTH = 120_000
# Conservative bound on the relative error of the payment formula in double precision.
_FORMULA_ERROR = 1e-13
# Wide enough for the payment on any principal at any rate.
_CENTS = "decimal(33,0)"


def to_hundredths(value: Column) -> Column:
    """Convert a decimal with scale 2 to an integer number of hundredths."""
    return (value * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents.cast(_CENTS) * F.lit(Decimal("0.01"))


def level_payment_cents(principal: Column, rate: Column, months: Column) -> Column:
    """Compute the monthly payment P*r / (1 - (1+r)^-n), or P/n at zero interest, correctly rounded to cents.

    Returns null for a negative rate or a null input. Double precision is sufficient for nearly every loan;
    estimates too close to a half-cent rounding boundary fall back to exact rational arithmetic.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    def compute_exact_payment(cents: int, rate_bps: int, term: int) -> int:
        monthly_rate = Fraction(rate_bps, _RATE_UNITS_PER_MONTH)
        payment = abs(cents) * (
            monthly_rate / (1 - (1 + monthly_rate) ** -term)
            if monthly_rate
            else Fraction(1, term)
        )
        return int(payment + Fraction(1, 2)) * (-1 if cents < 0 else 1)

    @F.arrow_udf(_CENTS)
    def compute_payments(
        principals: pa.Array, rates: pa.Array, terms: pa.Array
    ) -> pa.Array:
        cents, rate_bps, term = (
            np.asarray(values) for values in (principals, rates, terms)
        )
        monthly_rate = rate_bps / _RATE_UNITS_PER_MONTH
        payment_factor = np.divide(
            monthly_rate,
            -np.expm1(-term * np.log1p(monthly_rate)),
            out=1 / term,
            where=monthly_rate > 0,
        )
        estimate = np.abs(cents) * payment_factor
        needs_exact = np.abs(estimate % 1 - 0.5) <= estimate * _FORMULA_ERROR
        rounded = pa.array(
            np.where(needs_exact, 0, np.rint(estimate)).astype(np.int64)
            * np.sign(cents)
        )
        exact_payments = map(
            compute_exact_payment,
            cents[needs_exact].tolist(),
            rate_bps[needs_exact].tolist(),
            term[needs_exact].tolist(),
        )
        decimal_type = pa.decimal128(33, 0)
        return pc.replace_with_mask(
            rounded.cast(decimal_type),
            needs_exact,
            pa.array(exact_payments, decimal_type),
        )

    is_valid = principal.isNotNull() & (rate >= 0) & months.isNotNull()
    inputs = (
        F.when(is_valid, value).otherwise(1)
        for value in (to_hundredths(principal), to_hundredths(rate), months)
    )
    return F.when(is_valid, compute_payments(*inputs))


def amortize_loan(
    principal_cents: Column, rate_bps: Column, months: Column, payment_cents: Column
) -> Column:
    """Amortize a loan and return struct(months_paid, last_payment, total_interest). Inputs must be non-null.

    Each month accrues interest rounded to the cent, then deducts the lesser of the level payment and the
    amount owed; the final month pays off the balance. Monthly rounding rules out a closed-form solution.
    Spark's `aggregate` could express the loop, but it is interpreted and far slower than vectorizing over
    an Arrow batch.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    @F.arrow_udf("months_paid int, last_payment double, total_interest double")
    def amortize_batch(
        principals: pa.Array, rates: pa.Array, terms: pa.Array, payments: pa.Array
    ) -> pa.Array:
        may_overflow = np.any(
            np.asarray(principals, float) * np.asarray(rates, float) >= 2.0**62
        )
        int_dtype = object if may_overflow else np.int64
        payments = (
            list(map(int, payments.to_pylist()))
            if may_overflow
            else payments.cast(pa.int64())
        )
        balance, rate, payment = (
            np.array(values, int_dtype) for values in (principals, rates, payments)
        )
        term = np.asarray(terms)
        months_paid = np.zeros(len(terms), np.int32)
        last_payment = np.zeros_like(balance)
        total_interest = np.zeros_like(balance)
        active_idx = np.flatnonzero(balance)
        while len(active_idx):
            interest = (
                balance[active_idx] * rate[active_idx] + _RATE_UNITS_PER_MONTH // 2
            ) // _RATE_UNITS_PER_MONTH
            owed = balance[active_idx] + interest
            months_paid[active_idx] += 1
            total_interest[active_idx] += interest
            paid = np.where(
                months_paid[active_idx] >= term[active_idx],
                owed,
                np.minimum(owed, payment[active_idx]),
            )
            balance[active_idx], last_payment[active_idx] = owed - paid, paid
            active_idx = active_idx[owed > paid]
        columns = [
            months_paid,
            last_payment.astype(float) / 100,
            total_interest.astype(float) / 100,
        ]
        return pa.StructArray.from_arrays(
            columns, ["months_paid", "last_payment", "total_interest"]
        )

    return amortize_batch(principal_cents, rate_bps, months, payment_cents)
