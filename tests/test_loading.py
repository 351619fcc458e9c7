"""Tests for end-to-end loads, crash recovery and maintenance. All file contents are synthetic."""

import itertools
import random
from contextlib import nullcontext, suppress
from datetime import timedelta, timezone

import pytest

from ledgerloom.entities import BRANCHES, LOANS, LOG_TABLE, METADATA_TABLE
from ledgerloom.jobs.audit import LogEntry, log_steps, set_metadata, create_audit_tables
from ledgerloom.jobs.enrichment import enrich_staging
from ledgerloom.jobs.importing import import_folder
from ledgerloom.jobs.loading import LoadSettings, import_and_stage, run_load
from ledgerloom.jobs.maintenance import (
    add_column,
    archive_old_rows,
    compact_tables,
    reimport_file,
)
from ledgerloom.jobs.reporting import refresh_reports
from ledgerloom.jobs.staging import StagingError
from ledgerloom.plans import inventory, monitoring, reports
from ledgerloom.session import run_in_parallel, create_local_df
from ledgerloom.sources.warehouse import Warehouse
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    day,
    write_landing_files,
    collect_sorted_rows,
    count_rows_read,
    stopping_at,
)
from tests.load_model import LoadModel, read_captured_files, values

LOAN_CSV = "loan_id,principal\nLOAN000001,10\nLOAN000001,10.0\n,5\n"


@pytest.fixture
def settings(landing, tmp_path):
    return LoadSettings(str(landing), str(tmp_path / "archive"))


def snapshot_warehouse(warehouse):
    tables = {name: warehouse.read(name) for name in warehouse.names()}
    tables[METADATA_TABLE] = tables[METADATA_TABLE].drop("id")
    return {name: collect_sorted_rows(df) for name, df in tables.items()}


def test_daily_loads_match_reference_model(warehouse, landing, settings, test_data):
    model = LoadModel()
    for arrival_date, files in read_captured_files(test_data / "sf0.001").items():
        write_landing_files(landing, files)
        result = run_load(warehouse, settings, day(arrival_date.day))
        assert [file[:4] for file in result.files] == model.import_files(files)
        assert [
            (m.entity, m.status, m.raw_rows, m.rows_inserted) for m in result.merges
        ] == [merge[:4] for merge in model.merge_all()]
    for entity, staged_rows in model.staged.items():
        if staged_rows:
            columns = model.columns[entity]
            assert_same_rows(
                warehouse.read(f"stg{entity}").select(*columns).collect(),
                values(staged_rows, columns),
            )
    assert not list(landing.glob("*.csv"))
    assert dict(
        collect_sorted_rows(warehouse.read("rptDashboardKPIs"), "kpi_name", "kpi_value")
    )["total_loans"] == len(model.staged["Loans"])


def test_load_recovers_to_same_state_after_crash_at_any_step(spark, tmp_path):
    def set_up_load(name):
        (tmp_path / name / "landing").mkdir(parents=True)
        write_landing_files(
            tmp_path / name / "landing",
            {"loans_20260301.csv": LOAN_CSV, "loans_20260302.csv": ""},
        )
        settings = LoadSettings(
            str(tmp_path / name / "landing"), str(tmp_path / name / "archive")
        )
        return (
            Warehouse(spark, str(tmp_path / name / "warehouse"), lambda: day(9)),
            settings,
        )

    warehouse, settings = set_up_load("uninterrupted")
    expected_merges = run_load(warehouse, settings, day(2)).merges
    expected_state = snapshot_warehouse(warehouse)
    for step in itertools.count():
        warehouse, settings = set_up_load(f"stopped-{step}")
        try:
            with stopping_at(step):
                run_load(warehouse, settings, day(2))
            break
        except SimulatedCrash:
            assert run_load(warehouse, settings, day(2)).merges == expected_merges
            assert snapshot_warehouse(warehouse) == expected_state
            assert not list((tmp_path / f"stopped-{step}" / "landing").iterdir())
    assert step > 10


def test_resumed_load_leaves_new_files_for_next_load(spark, tmp_path):
    def run_two_daily_loads(crash_step: int | None) -> tuple:
        base_dir = tmp_path / f"stop-{crash_step}"
        (base_dir / "landing").mkdir(parents=True)
        warehouse = Warehouse(spark, str(base_dir / "warehouse"), lambda: day(9))
        settings = LoadSettings(str(base_dir / "landing"), str(base_dir / "archive"))
        write_landing_files(base_dir / "landing", {"loans.csv": LOAN_CSV})
        with suppress(SimulatedCrash), (
            stopping_at(crash_step) if crash_step else nullcontext()
        ):
            run_load(warehouse, settings, day(1))
        # A file name can only be reused after the previous file with that name has been archived.
        file_name = (
            "loans_20260302.csv"
            if (base_dir / "landing/loans.csv").exists()
            else "loans.csv"
        )
        write_landing_files(
            base_dir / "landing",
            {file_name: "loan_id,principal\nLOAN000001,11\nLOAN000002,12"},
        )
        run_load(warehouse, settings, day(2))
        archived_files = {
            file.parent.name: file.read_text()
            for file in (base_dir / "archive").rglob("*.csv")
        }
        state = repr([snapshot_warehouse(warehouse), sorted(archived_files.items())])
        return file_name, state.replace("loans_20260302.csv", "loans.csv").replace(
            "'20260302'", "None"
        )

    file_names, states = zip(*map(run_two_daily_loads, [None, *range(1, 10)]))
    assert set(states) == {states[0]} and set(file_names[1:]) == {
        "loans.csv",
        "loans_20260302.csv",
    }


def test_log_timestamps_use_warehouse_clock(spark, landing, settings, tmp_path):
    ticks = itertools.count()
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        lambda: day(5) + timedelta(seconds=next(ticks)),
    )
    write_landing_files(landing, {"loans.csv": LOAN_CSV, "bad.csv": ""})
    import_and_stage(warehouse, settings, day(1))
    steps = monitoring.build_audit_trail(warehouse.read(LOG_TABLE)).collect()
    assert [
        (step.source, step.started_at.second, step.completed_at.second)
        for step in steps
    ] == [
        ("bad.csv", 0, 1),
        ("loans.csv", 0, 2),
        ("rawLoans", 3, 4),
    ]
    assert collect_sorted_rows(
        monitoring.summarize_load_health(warehouse.read(LOG_TABLE)), "longest_seconds"
    ) == [(1,), (1,), (2,)]


def test_concurrent_logging_keeps_all_entries_with_unique_ids(spark, warehouse):
    def write_log_entries(job_id: int) -> None:
        log_steps(
            warehouse,
            [LogEntry.success("csv_import", "rawT", job_id, "", (day(1), day(1)))] * 2,
            f"job {job_id}",
        )

    run_in_parallel(spark, write_log_entries, range(6))
    log_ids, job_ids = zip(
        *collect_sorted_rows(warehouse.read(LOG_TABLE), "id", "rows_affected")
    )
    assert (list(log_ids), sorted(job_ids)) == (
        list(range(1, 13)),
        sorted([*range(6)] * 2),
    )


def test_replacing_and_archiving_leave_other_partitions_untouched(
    spark, warehouse, landing, tmp_path
):
    schema = (
        "a string, _imported_at timestamp_ntz, _source_file string, _file_date string"
    )
    history_df = create_local_df(
        spark, [("x", day(day_num), "old.csv", None) for day_num in (1, 2, 3)], schema
    )
    history_df.write.parquet(str(tmp_path / "history"))
    warehouse.table("rawT").attach(str(tmp_path / "history"), history_df.schema)
    write_landing_files(landing, {"t.csv": "a\n1", "t_20260304.csv": "a\n2"})
    import_folder(warehouse, str(landing), day(4))
    archive_old_rows(warehouse, day(2))

    def get_row_locations() -> set:
        return set(
            warehouse.read("rawT")
            .selectExpr("a", "day(_imported_at)", "input_file_name()")
            .collect()
        )

    locations_before = get_row_locations()
    archive_old_rows(warehouse, day(3))
    reimport_file(warehouse, str(landing / "t.csv"), day(5), replace=True)
    assert {row[:2] for row in get_row_locations() & locations_before} == {
        ("x", 3),
        ("2", 4),
    }
    assert {row[:2] for row in get_row_locations() - locations_before} == {("1", 5)}


def test_incremental_merges_match_full_rescans_after_maintenance(
    warehouse, landing, tmp_path
):
    rng, model = random.Random(11), LoadModel()
    operations = [
        "nothing",
        "compact",
        "archive",
        "replace",
        "change key",
        "compact",
        "change key",
        "nothing",
    ]
    for day_num, operation in enumerate(
        ["nothing", "nothing", *rng.sample(operations, len(operations)), "nothing"], 1
    ):
        file_name = f"loans_202603{day_num:02d}.csv"
        lines = [
            f"{key},{rng.choice(['', '1', '1.0', day_num, 'tbd'])}"
            for key in rng.choices(["", *"ABCDEFG"], k=5)
        ]
        files = {
            file_name: "\n".join(["loan_id,principal", *lines, f",{day_num}"]).encode()
        }
        write_landing_files(landing, files)
        import_and_stage(
            warehouse,
            LoadSettings(str(landing), str(tmp_path / "archive"), model.keys),
            day(day_num),
        )
        model.import_files(files)
        model.merge_all()

        raw_rows = model.raw["Loans"]
        if operation == "compact":
            assert "stgLoans" in compact_tables(warehouse)
        elif operation == "archive":
            archive_old_rows(warehouse, day(day_num))
            raw_rows[:] = [row for row in raw_rows if row["_source_file"] == file_name]
        elif operation == "replace":
            write_landing_files(tmp_path, {file_name: "loan_id,principal\nZ,1\n,99"})
            reimport_file(
                warehouse, str(tmp_path / file_name), day(day_num, 9), replace=True
            )
            raw_rows[:] = [row for row in raw_rows if row["_source_file"] != file_name]
            model.import_files({file_name: (tmp_path / file_name).read_bytes()})
        elif operation == "change key":
            model.keys = {} if model.keys else {"Loans": ["loan_id"]}
    columns = ["loan_id", "principal"]
    assert_same_rows(
        collect_sorted_rows(warehouse.read("stgLoans"), *columns),
        values(model.staged["Loans"], columns),
    )
    assert_same_rows(
        collect_sorted_rows(warehouse.read("rawLoans"), *columns),
        values(model.raw["Loans"], columns),
    )
    log_ids = collect_sorted_rows(warehouse.read(LOG_TABLE), "id")
    assert log_ids == [(i,) for i in range(1, len(log_ids) + 1)]


def test_next_load_resumes_interrupted_load_first(warehouse, landing, settings):
    create_audit_tables(warehouse, day(1))
    write_landing_files(landing, {"loans_20260301.csv": LOAN_CSV})
    with pytest.raises(SimulatedCrash), stopping_at(2):
        run_load(warehouse, settings, day(1))
    assert warehouse.table("rawLoans").row_count == 3
    run_load(warehouse, settings, day(2))
    assert warehouse.table("rawLoans").row_count == 3


def test_load_fails_when_no_table_can_be_staged(spark, warehouse, landing, settings):
    warehouse.table("stgLoans").append(create_local_df(spark, [], "other string"))
    write_landing_files(landing, {"loans.csv": LOAN_CSV})
    with pytest.raises(StagingError):
        run_load(warehouse, settings, day(1))
    assert not warehouse.has("rptDashboardKPIs")


def test_reports_cover_only_staged_tables(spark, warehouse, landing, settings):
    warehouse.table("rptCustomerSummary").replace(
        create_local_df(spark, [(day(1),)], "updated_at timestamp_ntz")
    )
    write_landing_files(
        landing, {"loans.csv": LOAN_CSV, "branches.csv": "branch_id\nBR001"}
    )
    run_load(warehouse, settings, day(2))
    refresh_reports(warehouse, day(3))
    assert collect_sorted_rows(
        warehouse.read("rptDashboardKPIs"), "kpi_name", "kpi_value"
    ) == [
        ("active_loans", 2),
        ("total_branches", 1),
        ("total_loan_amount", 15),
        ("total_loans", 2),
    ]
    assert collect_sorted_rows(warehouse.read("rptBranchSummary")) == [
        ("BR001", None, None, "", 0, 0, 0, day(3))
    ]
    assert collect_sorted_rows(inventory.get_report_status(warehouse)) == [
        ("rptBranchSummary", 1, day(3)),
        ("rptCustomerSummary", 1, day(1)),
        ("rptDailyMetrics", 2, day(3)),
        ("rptDashboardKPIs", 4, day(3)),
        ("rptLoanSummary", 1, day(3)),
        ("rptTransactionSummary", 0, None),
    ]
    assert collect_sorted_rows(warehouse.read(METADATA_TABLE), "key", "value") == [
        ("database_created", "2026-03-02 08:30:00"),
        ("database_version", "1.0"),
        ("last_report_refresh", "2026-03-03 08:30:00"),
    ]


def test_report_refresh_does_not_recount_stored_rows(
    spark, warehouse, landing, settings
):
    write_landing_files(
        landing,
        {"atm_locations.csv": "atm_id\n" + "".join(f"ATM{i}\n" for i in range(500))},
    )
    import_and_stage(warehouse, settings, day(1))
    assert count_rows_read(spark, lambda: refresh_reports(warehouse, day(1))) == 0
    assert collect_sorted_rows(warehouse.read("rptDailyMetrics")) == [
        (day(1).date(), "imported_rawAtmLocations", 500, day(1))
    ]
    assert collect_sorted_rows(
        warehouse.read("rptDashboardKPIs"), "kpi_name", "kpi_value"
    ) == [("total_atms", 500)]


def test_recorded_counts_match_scan_with_nulls_duplicates_empty_tables_and_rewrites(
    spark, warehouse, landing
):
    def assert_counts_match_scan() -> None:
        for build_report in (reports.daily_metrics, reports.dashboard_kpis):
            recorded_df = build_report(warehouse.snapshot())
            scanned_df = build_report(warehouse)
            assert (recorded_df.dtypes, collect_sorted_rows(recorded_df)) == (
                scanned_df.dtypes,
                collect_sorted_rows(scanned_df),
            )

    history_rows = [
        ("x", day(1), "old.csv"),
        ("x", day(3), "old.csv"),
        (None, None, None),
    ]
    schema = "a string, _imported_at timestamp_ntz, _source_file string"
    warehouse.table("rawT").append(create_local_df(spark, history_rows, schema))
    files = {"t.csv": "a\n1\n1\nNA", "employees.csv": "employee_id\n"}
    write_landing_files(
        landing, {**files, "branches.csv": "branch_id,city\nB1,x\nB1,x\nB1,y\n,z"}
    )
    import_and_stage(warehouse, LoadSettings(str(landing)), day(3))
    import_folder(
        warehouse,
        str(landing),
        day(4, 23).replace(tzinfo=timezone(timedelta(hours=-8))),
    )
    assert_counts_match_scan()
    archive_old_rows(warehouse, day(2))
    reimport_file(warehouse, str(landing / "t.csv"), day(5), replace=True)
    compact_tables(warehouse)
    warehouse.table("rawUntimed").append(
        create_local_df(spark, [], "a string, _source_file string")
    )
    write_landing_files(landing, {"untimed.csv": "a\n1"})
    import_and_stage(warehouse, LoadSettings(str(landing)), day(6))
    assert_counts_match_scan()


def test_metadata_upsert_replaces_entire_row_even_with_older_timestamp(warehouse):
    set_metadata(warehouse, {"a": "1", "b": "2"}, day(5))
    set_metadata(warehouse, {"a": "3"}, day(4))
    assert collect_sorted_rows(warehouse.read(METADATA_TABLE)) == [
        (2, "b", "2", day(5), day(5)),
        (3, "a", "3", day(4), day(4)),
    ]


def test_add_column_allows_importing_file_with_extra_columns(
    warehouse, landing, settings
):
    extended_csv = (
        "loan_id,principal,note,term_months\nLOAN000001,1,late,6\nLOAN000002,2,new,12"
    )
    write_landing_files(
        landing, {"loans_20260301.csv": LOAN_CSV, "loans_20260302.csv": extended_csv}
    )
    assert (
        "extra [note, term_months]"
        in import_and_stage(warehouse, settings, day(2)).files[1].message
    )
    for column in ("note", "term_months", "NOTE"):
        add_column(warehouse, "Loans", column)
    write_landing_files(landing, {"loans_20260302.csv": extended_csv})
    import_and_stage(warehouse, settings, day(3))
    assert collect_sorted_rows(
        warehouse.read("stgLoans"), "loan_id", "note", "term_months"
    ) == [
        (None, None, None),
        (None, None, None),
        ("LOAN000001", None, None),
        ("LOAN000002", "new", 12),
    ]


def test_reimport_appends_or_replaces_rows(warehouse, landing, settings, tmp_path):
    write_landing_files(
        landing,
        {
            "loans_20260301.csv": LOAN_CSV,
            "loans.csv": "loan_id,principal\nLOAN000009,9",
        },
    )
    import_and_stage(warehouse, settings, day(1))
    archived_path = tmp_path / "archive/2026-03-01/loans_20260301.csv"

    def reimport_and_count_rows(day_num, content, replace):
        archived_path.write_text(content)
        reimport_file(warehouse, str(archived_path), day(day_num), replace)
        import_and_stage(warehouse, settings, day(day_num))
        return tuple(
            inventory.get_file_row_counts(warehouse, LOANS, archived_path.name).first()
        )[1:]

    assert reimport_and_count_rows(2, LOAN_CSV, replace=False) == (7, 6, 2, 2)
    assert reimport_and_count_rows(3, "wrong\n1", replace=True) == (7, 6, 2, 3)
    assert reimport_and_count_rows(
        4, "loan_id,principal\nLOAN000001,11", replace=True
    ) == (2, 1, 2, 3)
    assert ("LOAN000001", 10) in collect_sorted_rows(
        warehouse.read("stgLoans"), "loan_id", "principal"
    )


@pytest.mark.parametrize("step", [0, 1])
def test_archiving_recovers_after_crash_and_new_imports(warehouse, landing, step):
    write_landing_files(landing, {"loans.csv": LOAN_CSV})
    for day_num in (1, 2, 3):
        import_folder(warehouse, str(landing), day(day_num))
    with pytest.raises(SimulatedCrash), stopping_at(step):
        archive_old_rows(warehouse, day(2))
    import_folder(warehouse, str(landing), day(4))
    all_rows = collect_sorted_rows(warehouse.read("rawLoans"))
    for _ in range(2):
        assert archive_old_rows(warehouse, day(3)).collect() == [
            ("rawLoans", 6, 6, day(2), day(3))
        ]
    assert (
        collect_sorted_rows(
            warehouse.read("rawLoans").union(warehouse.read("archiveLoans"))
        )
        == all_rows
    )
    assert ("archiveLoans", "Other", 6) in collect_sorted_rows(
        inventory.get_table_row_counts(warehouse), "table_name", "layer", "row_count"
    )


def test_enrichment_assigns_sequential_ids_and_bypasses_raw_and_log_tables(
    spark, warehouse, landing, settings
):
    write_landing_files(
        landing, {"branches.csv": "branch_id,city\nBR007,a\nBR998x,b\nBRx,c"}
    )
    import_and_stage(warehouse, settings, day(1))
    rows_before = [
        collect_sorted_rows(warehouse.read(name)) for name in ("rawBranches", LOG_TABLE)
    ]
    enrichment_dfs = {BRANCHES: create_local_df(spark, [("same",)] * 3, "city string")}
    assert ("stgBranches", 3, 6, 3, "BR1001") in collect_sorted_rows(
        enrich_staging(warehouse, enrichment_dfs, day(2))
    )
    enrich_staging(warehouse, enrichment_dfs, day(2))
    inserted_df = warehouse.read("stgBranches").filter(
        "_stg_source_table = 'enrichment'"
    )
    assert collect_sorted_rows(inserted_df, "branch_id", "city") == [
        ("BR1000", "same"),
        ("BR1001", "same"),
        ("BR999", "same"),
    ]
    assert [
        collect_sorted_rows(warehouse.read(name)) for name in ("rawBranches", LOG_TABLE)
    ] == rows_before
    assert warehouse.table("rptBranchSummary").row_count == 6
