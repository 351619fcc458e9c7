"""Tests for loan terms and amortization, verified with exact rational arithmetic."""

import itertools
import math
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerloom.entities import LOANS
from ledgerloom.functions.loans import from_cents, level_payment_cents
from ledgerloom.queries.common import staged
from ledgerloom.queries.derivations import loan_amortization, loan_terms
from ledgerloom.session import create_local_df
from tests.helpers import assert_same_rows
from tests.sample_data import write_extracts


def round_to_cents(value: Fraction) -> Fraction:
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Fraction(cents if value >= 0 else -cents, 100)


def calculate_level_payment(loan) -> Fraction | None:
    if loan.principal is None or loan.interest_rate is None or loan.interest_rate < 0:
        return None
    principal = Fraction(loan.principal)
    rate = Fraction(loan.interest_rate) / 1200
    return round_to_cents(
        principal * rate / (1 - (1 + rate) ** -loan.term_months)
        if rate
        else principal / loan.term_months
    )


@pytest.fixture(params=["realistic", "awkward", "empty", "ties"])
def folder(request, extracts, tmp_path):
    """Return an extract folder. The "ties" dataset has many payments and interest amounts at or near half-cent boundaries."""
    principals = [
        "0.01",
        "0.05",
        "0.5",
        "1",
        "100",
        "100.5",
        "401",
        "1201",
        "60300.5",
        "99999999999.99",
    ]
    principals += [
        "5000000000000",
        "9999999999999999.99",
        "240000000005.99",
        "1000000009.99",
    ]
    rates = ["0", "0.06", "6", "12", "18", "99.99", "600"]
    loans = [
        {
            "loan_id": f"{amount}/{rate}/{months}",
            "principal": amount,
            "interest_rate": rate,
            "term_months": months,
        }
        for amount, rate, months in itertools.product(
            principals, rates, [1, 2, 3, 8, 360, 1200]
        )
    ]
    return extracts.get(request.param) or write_extracts(tmp_path, {LOANS: loans})


def test_loan_terms_match_exact_calculation(spark, folder):
    expected = []
    for loan in staged(spark, folder, LOANS)[0].collect():
        months = loan.term_months
        start_date = loan.start_date
        if months is None or not 1 <= months <= 1200:
            expected.append((loan.loan_id, None, None, None, None))
            continue
        months_paid = start_date and min(
            max((date(2026, 3, 22) - start_date).days // 30, 0), months
        )
        balance = (
            None
            if None in (months_paid, loan.principal)
            else round_to_cents(
                Fraction(loan.principal) * (months - months_paid) / months
            )
        )
        expected.append(
            (
                loan.loan_id,
                calculate_level_payment(loan),
                months_paid,
                balance,
                start_date and start_date + timedelta(30 * months),
            )
        )
    assert_same_rows(loan_terms(spark, folder).collect(), expected)


def test_payments_are_exact_to_the_cent_for_extreme_values(spark):
    principals = [
        "5000000000000",
        "-0.05",
        "9999999999999999.99",
        "2400000000005.99",
        "1200000000599.99",
    ]
    rates = ["0", "0.01", "7.25", "9999999999999999.99"]
    cases = [
        (Decimal(amount), Decimal(rate), months)
        for amount, rate, months in itertools.product(principals, rates, [1, 1200])
    ]
    loans_df = create_local_df(
        spark,
        cases,
        "principal decimal(18,2), interest_rate decimal(18,2), term_months int",
    )
    payments_df = loans_df.withColumn(
        "payment",
        from_cents(level_payment_cents(*map(loans_df.__getitem__, loans_df.columns))),
    )
    assert all(
        loan.payment == calculate_level_payment(loan) for loan in payments_df.collect()
    )


def test_loan_amortization_matches_exact_calculation(spark, folder):
    expected = []
    for loan in (
        staged(spark, folder, LOANS)[0]
        .dropna(subset=["principal", "interest_rate", "term_months"])
        .collect()
    ):
        if (
            loan.principal > 0
            and loan.interest_rate >= 0
            and 1 <= loan.term_months <= 1200
        ):
            payment = calculate_level_payment(loan)
            balance = Fraction(loan.principal)
            month = 0
            total_interest = 0
            while balance:
                interest = round_to_cents(balance * Fraction(loan.interest_rate) / 1200)
                month = month + 1
                total_interest = total_interest + interest
                balance = balance + interest
                last_payment = (
                    balance if month == loan.term_months else min(payment, balance)
                )
                balance -= last_payment
            expected.append(
                (loan.loan_id, payment, month, last_payment, total_interest)
            )
    assert_same_rows(loan_amortization(spark, folder).collect(), expected)
