"""End-to-end CLI tests, from warehouse initialization to queries. All file contents are synthetic."""

import pytest

from ledgerloom.cli import main
from tests.helpers import write_landing_files, collect_sorted_rows


@pytest.fixture
def cli(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_cli


def test_daily_pipeline_steps_run_individually(cli, warehouse, landing, tmp_path):
    write_landing_files(
        landing,
        {
            "loans_20260301.csv": "loan_id,principal\nLOAN000001,10",
            "alerts.csv": "id,v\n1,b\n1,a",
        },
    )
    (tmp_path / "keys.json").write_text('{"Alerts": ["id"]}')
    cli("init", warehouse.path)
    assert "rawAlerts" in cli("check", landing)
    assert "2 files: 2 imported, 0 rejected, 3 rows" in cli(
        "import", warehouse.path, landing
    )
    cli(
        "stage",
        warehouse.path,
        "--keys",
        tmp_path / "keys.json",
        "--policy",
        "first-per-key",
    )
    assert collect_sorted_rows(warehouse.read("stgAlerts"), "v") == [("a",)]
    assert "rptLoanSummary" in cli("refresh", warehouse.path)
    assert "_etl_metadata" in cli("tables", warehouse.path)
    assert "integer" in cli("types", warehouse.path)
    assert "_etl_metadata/00000001" in cli("obsolete", warehouse.path)
    assert "Imported from alerts.csv" in cli("sql", warehouse.path, "load_log")
    cli("query", warehouse.path, "loans_by_type", "--output", tmp_path / "answer")
    assert collect_sorted_rows(
        warehouse.spark.read.parquet(str(tmp_path / "answer"))
    ) == [("Unknown", 1, 10)]


def test_load_and_maintenance_commands(cli, warehouse, landing, tmp_path):
    write_landing_files(
        landing,
        {
            "loans_20260301.csv": "loan_id\nLOAN000001",
            "loans_20260302.csv": "loan_id,note\nLOAN000002,x",
        },
    )
    load_args = ("--archive", tmp_path / "archive", "--run-time", "2026-03-02T08:30")
    assert "column_mismatch" in cli(
        "load", warehouse.path, landing, *load_args, status=1
    )
    cli("add-column", warehouse.path, "Loans", "note")
    cli(
        "reimport",
        warehouse.path,
        tmp_path / "archive/2026-03-02/loans_20260302.csv",
        "--run-time",
        "2026-03-04",
    )
    cli("export", warehouse.path, "Loans", landing)
    assert "Loans" in cli("watch", warehouse.path, landing)
    warehouse.spark.range(1).selectExpr("'supplied' AS note").write.parquet(
        str(tmp_path / "supplied")
    )
    assert "LOAN000003" in cli("enrich", warehouse.path, "Loans", tmp_path / "supplied")
    cli("archive-rows", warehouse.path, "2026-03-03")
    assert "Compacted _etl_log" in cli("compact", warehouse.path)
    assert [
        warehouse.table(name).row_count
        for name in ("archiveLoans", "rawLoans", "stgLoans")
    ] == [1, 2, 3]


def test_query_parameters_run_times_encodings_and_untruncated_reports(
    cli, warehouse, landing
):
    customers_csv = "customer_id,name,segment\rC1,Cœur,retail\rC2,Bo,retail\r".encode(
        "cp1252"
    )
    write_landing_files(
        landing,
        {
            "customer_profiles.csv": customers_csv,
            **{f"empty{number}.csv": "" for number in range(101)},
        },
    )
    import_report = cli(
        "import", warehouse.path, landing, "--encodings", "utf-8,cp1252", status=1
    )
    assert import_report.count("it has no header") == 101
    cli("stage", warehouse.path)
    search_output = cli(
        "query",
        warehouse.path,
        "customer_search",
        "name_text=œ",
        "segments=retail,private",
    )
    assert "Cœur" in search_output and "Bo" not in search_output
    assert "2030-01-02" in cli(
        "query", warehouse.path, "rpt_customer_summary", "--run-time", "2030-01-02"
    )
    assert "it takes limit" in cli(
        "query", warehouse.path, "largest_loans", "size=3", status=1
    )
    assert "risk_rating" in cli("check", landing)
    assert "risk_rating" not in cli("check", landing, "--warehouse", warehouse.path)
    assert "would_load" in cli("dry-run", warehouse.path, landing, status=1)
    assert "2 versions" in cli("history", warehouse.path, "CustomerProfiles")


def test_user_errors_are_reported_in_one_line(cli, warehouse, landing):
    cli("init", warehouse.path)
    assert "error: There is no folder" in cli(
        "import", warehouse.path, landing / "absent", status=1
    )
    assert "error: [TABLE_OR_VIEW_NOT_FOUND]" in cli(
        "sql", warehouse.path, "SELECT * FROM stgLoans", status=1
    )
    assert "error: There is no table stgLoans" in cli(
        "query", warehouse.path, "loan_portfolio", status=1
    )
