"""Tests for error-prone business rules, each using a few synthetic rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.entities import ACCOUNTS, BRANCHES, CUSTOMERS, EMPLOYEES, LOANS
from ledgerloom.functions.money import rounded_ratio
from ledgerloom.plans.dashboard import build_kpi_cards, with_display
from ledgerloom.queries import analytics, dashboard, derivations, reports
from ledgerloom.session import create_local_df
from tests.helpers import collect_sorted_rows
from tests.sample_data import write_extracts


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, tables, *args, **options: query(
        spark, write_extracts(tmp_path, tables), *args, **options
    )


def test_top_customers_include_ties_at_rank_five(run):
    balances = dict(enumerate([9, 8, 7, 6, 5, 5, 4]))
    tables = {
        CUSTOMERS: [
            {"customer_id": str(customer_id), "segment": "retail"}
            for customer_id in balances
        ],
        ACCOUNTS: [
            {"customer_id": str(customer_id), "balance": balance}
            for customer_id, balance in balances.items()
        ],
    }
    ranked_rows = run(analytics.top_customers_per_segment, tables).collect()
    assert [row.rank_in_segment for row in ranked_rows] == [1, 2, 3, 4, 5, 5]


def test_reports_fill_nulls_only_after_grouping(run):
    tables = {CUSTOMERS: [{"status": "active"}, {"status": None}, {"status": "Active"}]}
    assert collect_sorted_rows(
        run(reports.rpt_customer_summary, tables), "status", "customer_count"
    ) == [
        ("Active", 1),
        ("active", 1),
        ("active", 1),
    ]
    assert ("active_customers", 2) in collect_sorted_rows(
        run(reports.rpt_dashboard_kpis, tables), "kpi_name", "kpi_value"
    )


def test_lifetime_value_counts_balance_once_per_loan_and_excludes_overdrawn_accounts(
    run,
):
    tables = {
        CUSTOMERS: [{"customer_id": "C"}],
        ACCOUNTS: [
            {"customer_id": "C", "account_id": "A", "balance": 100},
            {"customer_id": "C", "account_id": "B", "balance": -50},
        ],
        LOANS: [
            {"account_id": account_id, "principal": amount}
            for account_id, amount in (("A", 1), ("A", 2), ("B", 40))
        ],
    }
    assert run(analytics.customer_lifetime_value, tables).collect() == [
        (None, 1, 200, 3, 1)
    ]


def test_branch_summary_counts_rows_and_branch_performance_counts_distinct_ids(run):
    employee_versions = [
        {"employee_id": "E", "branch_id": "B", "role": role}
        for role in ("Teller", "Manager")
    ]
    tables = {BRANCHES: [{"branch_id": "B"}], EMPLOYEES: employee_versions}
    assert collect_sorted_rows(
        run(reports.rpt_branch_summary, tables), "employee_count", "account_count"
    ) == [(2, 0)]
    assert collect_sorted_rows(
        run(analytics.branch_performance, tables), "employee_count", "account_count"
    ) == [(1, 0)]


def test_positive_balance_filter_applies_after_aggregation(run):
    balances = [("USD", 100), ("USD", -30), ("EUR", -10)]
    accounts = [
        {"currency": currency, "balance": amount} for currency, amount in balances
    ]
    assert run(dashboard.accounts_by_type, {ACCOUNTS: accounts}).collect() == [
        ("Unknown", 3, 60, 70)
    ]


def test_id_high_water_marks_compare_numerically_and_can_exceed_padding_width(run):
    branches = [
        {"branch_id": branch_id}
        for branch_id in (
            "BR007",
            "BR12x",
            "br1000",
            "BR999",
            "BRx",
            "BR" + "1" * 19,
            None,
        )
    ]
    high_water_marks = collect_sorted_rows(
        run(derivations.id_high_water_marks, {BRANCHES: branches})
    )
    assert ("Branches", 1000, "BR1001") in high_water_marks and (
        "Loans",
        0,
        "LOAN000001",
    ) in high_water_marks


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("ann", {"Ann", "JOANNA"}),
        ("O'N", {"O'Neil"}),
        ("j_a%A", {"JOANNA"}),
        ("é", set()),
        ("\\", {"É\\\nÖ"}),
        ("\\_Ö", {"É\\\nÖ"}),
        ("%", {"Ann", "JOANNA", "O'Neil", "É\\\nÖ"}),
        ("", {"Ann", "JOANNA", "O'Neil", "É\\\nÖ", None}),
    ],
)
def test_name_search(run, text, found):
    tables = {
        CUSTOMERS: [
            {"name": name} for name in ("Ann", "JOANNA", "O'Neil", "É\\\nÖ", None)
        ]
    }
    assert {
        row.name
        for row in run(dashboard.customer_search, tables, [], [], text).collect()
    } == found


def test_empty_account_filters_are_ignored(run):
    tables = {
        ACCOUNTS: [
            {"account_type": "credit", "balance": 2},
            {"status": "closed", "balance": 1},
        ]
    }
    assert run(dashboard.account_list, tables, types=[], statuses=[]).count() == 2
    assert collect_sorted_rows(
        run(dashboard.account_list, tables, types=[], statuses=["closed"]), "balance"
    ) == [(1,)]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("2.01", 2, "1.01"),
        ("-2.01", 2, "-1.01"),
        ("49999999.99", 10**10, "0"),
        ("1", 0, None),
    ]
    df = create_local_df(
        spark,
        [(Decimal(numerator), denominator) for numerator, denominator, _ in cases],
        "a decimal(28,2), b bigint",
    )
    assert [
        value for (value,) in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()
    ] == [expected and Decimal(expected) for *_, expected in cases]


def test_kpi_display_formatting(spark):
    cases = {
        (1234.5, "currency"): "$1,234.50",
        (-1234.125, "currency"): "$-1,234.13",
        (1.005, "currency"): "$1.01",
        (8.25, "percent"): "8.3%",
        (1234.5, "number"): "1,235",
    }
    formatted_df = with_display(
        create_local_df(spark, cases, "kpi_value double, kpi_format string")
    )
    assert [row.display for row in formatted_df.collect()] == list(cases.values())


def test_kpi_cards_use_default_when_report_is_missing(warehouse):
    assert build_kpi_cards(
        warehouse, {"total_balance": "currency"}, default=-1
    ).collect() == [("total_balance", -1, "currency", "$-1.00")]
