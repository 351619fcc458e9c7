"""Tests against hand-calculated results for a small synthetic bank dataset."""

from datetime import date, datetime

import pytest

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
from ledgerloom.jobs.derived import (
    MONTHLY_BALANCES_TABLE,
    write_monthly_balances,
    update_history,
)
from ledgerloom.jobs.importing import import_folder
from ledgerloom.jobs.maintenance import archive_old_rows
from ledgerloom.plans.balances import compute_limit_usage, reconcile_statements
from ledgerloom.queries import analytics, derivations, quality
from ledgerloom.queries.common import open_tables
from tests.helpers import (
    assert_same_rows,
    day,
    write_landing_files,
    collect_sorted_rows,
)
from tests.sample_data import write_extracts


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# C1 has two versions and two accounts, A1 has two versions and two loans, C2 has no accounts, and A9 is orphaned.
BANK_TABLES = {
    CUSTOMERS: table(
        "customer_id name segment risk_rating city",
        ("C1", "Ann", "retail", "high", "Ashby"),
        ("C1", "Ann", "retail", "high", "Brook"),
        ("C2", "Bo", "retail", "low", None),
        (None, "Cy", None, "low", None),
    ),
    ACCOUNTS: table(
        "account_id customer_id balance _imported_at",
        ("A1", "C1", 100, day(2)),
        ("A1", "C1", 100, day(3)),
        ("A1", "C1", 50, day(4)),
        ("A1", "C1", 50, day(5)),
        ("A2", "C1", -30, day(2)),
        ("A9", "C9", 40, day(2)),
        ("A0", None, 40, day(2)),
    ),
    LOANS: table(
        "loan_id account_id principal interest_rate",
        ("L1", "A1", 1000, 2),
        ("L2", "A1", 10, None),
        ("L3", "A2", 1, 9),
        ("L4", "A0", 7, 7),
    ),
    CARDS: table("card_id account_id credit_limit", ("K1", "A2", 500)),
    INVESTMENTS: table(
        "investment_id account_id current_value",
        ("I1", "A1", 70),
        ("I2", "a1", 5),
        ("I3", "a1", 6),
    ),
    PENDING_TRANSACTIONS: table(
        "transaction_id account_id amount transaction_type created_date",
        ("T1", "A1", -31, "credit", datetime(2026, 1, 30, 23, 59, 59)),
        ("T2", "A1", 4, None, datetime(2026, 1, 30)),
        ("T3", "A1", None, "debit", None),
    ),
    FAILED_TRANSACTIONS: table("transaction_id account_id", ("F1", "A2")),
}
LOG_ROWS = table(
    "id operation table_name status started_at completed_at",
    (1, "csv_import_failed", "rawLoans", "failed", day(1, 8), day(1, 10)),
    (2, "csv_import", "rawLoans", "success", day(2, 8), day(2, 9)),
    (3, "raw_to_stg_failed", "stgLoans", None, day(3), None),
)


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("bank"), BANK_TABLES, LOG_ROWS)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        # Join fan-out: 2 customer versions * (2 account versions * 1010 + 1); the rates are 2, 2, 2, 2, 9, 9.
        (
            analytics.risk_exposure,
            [("high", 1, 3, 4042, 4.33), ("low", 1, 0, None, None)],
        ),
        (
            analytics.customer_holdings_overview,
            [
                ("C1", 2, 120, 3, 0, 1, 500, 70, 3, -27, 1),
                ("C2", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            ],
        ),
        # Both C1 versions fall in the same group, so its three account rows are counted twice: (240 + 0) / 2.
        (analytics.segment_balance_profile, [(None, 1, 0, 0), ("retail", 2, 120, 6)]),
        # The average account balance is 200 / 5.
        (analytics.customers_above_avg_balance, [("C1", "Ann", "retail", 120)] * 2),
        (
            derivations.transaction_settlement,
            [
                ("A1", None, None, 1, 0, 0, 0),
                ("A1", None, date(2026, 2, 1), 2, 31, -4, 27),
            ],
        ),
        (
            quality.stg_ignored_updates,
            [
                (
                    "A1",
                    "C1",
                    None,
                    None,
                    None,
                    50,
                    None,
                    None,
                    None,
                    date(2026, 3, 2),
                    date(2026, 3, 4),
                    2,
                )
            ],
        ),
        (
            quality.load_health,
            [
                ("rawLoans", 2, 1, day(1, 8), 7200, False),
                ("stgLoans", 1, 1, day(3), None, True),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_returns_expected_rows(spark, bank, query, expected):
    assert_same_rows(query(spark, bank).collect(), expected)


def test_counts_orphan_references_and_key_conflicts(spark, bank):
    orphan_counts = collect_sorted_rows(quality.orphan_references(spark, bank))
    assert (
        "stgAccountProducts",
        "customer_id",
        "stgCustomerProfiles",
        5,
        1,
        1,
        1,
    ) in orphan_counts
    assert (
        "stgInvestments",
        "account_id",
        "stgAccountProducts",
        3,
        0,
        2,
        1,
    ) in orphan_counts
    assert ("stgEmployees", "branch_id", "stgBranches", 0, 0, 0, 0) in orphan_counts
    assert ("stgCustomerProfiles", 4, 1, 2, 1, 2) in collect_sorted_rows(
        quality.staging_key_conflicts(spark, bank)
    )


def test_derives_display_fields(spark, tmp_path):
    tables = {
        EMPLOYEES: table("employee_id name", ("E1", " Éva  de\tO'Neil ")),
        BRANCHES: table("branch_id city", ("BR007x9", "Ashby")),
        ACCOUNTS: table("account_id account_number", ("A1", "12-3 45"), ("A2", "x123")),
        CARDS: table("card_id card_number", ("K1", "0000-0042")),
    }
    assert collect_sorted_rows(
        derivations.derive_display_fields(spark, write_extracts(tmp_path, tables))
    ) == [
        ("account_mask", "A1", "****2345"),
        ("account_mask", "A2", None),
        ("branch_label", "BR007x9", "Ashby Branch 7"),
        ("card_mask", "K1", "****-****-****-0042"),
        ("employee_email", "E1", "éva.o'neil@bank.example"),
        ("employee_name", "E1", "Éva de O'Neil"),
    ]


def test_monthly_balances_are_day_weighted_and_rerun_overwrites_only_its_months(
    spark, bank, warehouse
):
    for month_range in (("2025-12", "2026-01"), ("2026-01", "2026-02")):
        write_monthly_balances(open_tables(spark, bank), warehouse, *month_range)
    assert_same_rows(
        warehouse.read(MONTHLY_BALANCES_TABLE)
        .filter("account_id = 'A1'")
        .drop("account_id")
        .collect(),
        [
            ("2025-12", 50, 50, 50, 50),
            ("2026-01", (29 * 50 + 2 * 23) / 31, 23, 50, 23),
            ("2026-02", 23, 23, 23, 23),
        ],
    )


def test_history_includes_backdated_imports_and_persists_after_archiving(
    warehouse, landing
):
    for day_number, city in ((1, "Ashby"), (3, "Ashby"), (2, "Brook"), (5, "Cole")):
        if day_number == 5:
            archive_old_rows(warehouse, day(4))
        write_landing_files(
            landing, {"customer_profiles.csv": f"customer_id,city\nC1,{city}"}
        )
        import_folder(warehouse, str(landing), day(day_number))
        update_history(warehouse, CUSTOMERS)
    assert collect_sorted_rows(
        update_history(warehouse, CUSTOMERS), "version", "city", "valid_to"
    ) == [
        (1, "Ashby", day(2)),
        (2, "Brook", day(3)),
        (3, "Ashby", day(5)),
        (4, "Cole", None),
    ]


def test_statements_are_reconciled_three_ways(spark):
    columns = "statement_id, account_id, statement_date, opening_balance, closing_balance, total_credits, total_debits"
    rows = "('S1', 'A', DATE '2026-01-31', 0, 10, 15, 5), ('S2', 'A', DATE '2026-02-28', 12, 20, 9, 0)"
    end_balances_df = spark.sql(
        "VALUES ('A', '2026-02', 17), ('A', '2026-02', 3) AS t(account_id, month, end_balance)"
    )
    discrepancies_df = reconcile_statements(
        spark.sql(f"VALUES {rows} AS t({columns})"), end_balances_df
    )
    assert [row[3:] for row in collect_sorted_rows(discrepancies_df)] == [
        (None, 0, None, None),
        (date(2026, 1, 31), -1, 2, 3),
    ]


def test_latest_limit_applies_with_lowest_as_tiebreaker(spark):
    pending_df = spark.range(1, 4).selectExpr(
        "'A' AS account_id",
        "make_date(2026, 3, id) AS created_date",
        "-50 AS amount",
        "'debit' AS transaction_type",
    )
    limits_df = spark.sql(
        "VALUES (2, 40), (2, 90), (3, 50), (3, NULL) AS t(day, daily_transfer)"
    ).selectExpr(
        "'A' AS account_id",
        "make_date(2026, 3, day) AS effective_date",
        "daily_transfer",
    )
    assert [
        row[-2:]
        for row in collect_sorted_rows(compute_limit_usage(pending_df, limits_df))
    ] == [(None, None), (40, True), (50, False)]
