"""Tests for importing landing folders. All file contents, including malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.entities import ATMS, LOG_TABLE
from ledgerloom.jobs.dry_run import dry_run
from ledgerloom.jobs.importing import ImportTotals, import_folder
from ledgerloom.jobs.staging import StagingRun, stage_tables
from ledgerloom.plans.profiling import infer_types, find_malformed_values
from ledgerloom.queries.common import open_tables
from ledgerloom.session import create_local_df
from ledgerloom.sources.csv_export import export_csv, read_export
from ledgerloom.sources.csv_reader import CsvOptions
from ledgerloom.sources.landing import (
    LandingFile,
    check_headers,
    build_file_manifest,
    probe_headers,
    route_files,
)
from tests.helpers import (
    assert_same_rows,
    day,
    write_landing_files,
    collect_sorted_rows,
)
from tests.load_model import LoadModel, read_captured_files, values


def get_import_outcomes(results):
    return [(result.outcome, result.rows_imported) for result in results]


def test_realistic_folder_import_matches_reference_model(warehouse, landing, test_data):
    files = dict(
        file
        for daily_files in read_captured_files(test_data / "sf0.01").values()
        for file in daily_files.items()
    )
    write_landing_files(landing, files)
    model = LoadModel()
    results = import_folder(
        warehouse, str(landing), day(27), options=CsvOptions(split_bytes=4096)
    )
    assert [result[:4] for result in results] == model.import_files(files)
    for entity, columns in model.columns.items():
        raw_df = warehouse.read(f"raw{entity}").drop("_imported_at")
        assert raw_df.columns == [*columns, "_source_file", "_file_date"]
        assert_same_rows(raw_df.collect(), values(model.raw[entity], raw_df.columns))


def test_routes_files_to_tables_by_name(spark, landing):
    names = [
        "ATM_locations_20260202.csv",
        "loans.csv",
        "loans_2026.csv",
        "_20260202.csv",
        "b c_d_20269999.csv",
    ]
    write_landing_files(
        landing, {**dict.fromkeys(names, ""), "loans.CSV": "a", "loans.csv.tmp": "a"}
    )
    (landing / "folder.csv").mkdir()
    assert build_file_manifest(spark, str(landing)).collect() == [
        (
            "ATM_locations_20260202.csv",
            1,
            0,
            "ATM_locations",
            "20260202",
            "rawAtmLocations",
        ),
        ("_20260202.csv", 2, 0, "_20260202", None, "raw20260202"),
        ("b c_d_20269999.csv", 3, 0, "b c_d", "20269999", "rawB cD"),
        ("loans.csv", 4, 0, "loans", None, "rawLoans"),
        ("loans_2026.csv", 5, 0, "loans_2026", None, "rawLoans2026"),
    ]


def test_route_files_matches_landing_file_properties(spark):
    stems = [
        "",
        "_",
        "a__b",
        "ßtraße_ΟΔΟΣ",
        "İ_ǆx",
        "🙂_é",
        "a_20260101",
        "a_٢٠٢٦٠١٠١",
        "two\nlines",
        "x.csv",
    ]
    names = [
        f"{stem}{suffix}.csv"
        for stem in stems
        for suffix in ("", "_20260202", "_202602021", "_20260202\n")
    ]
    landing_files = [LandingFile("landing", name, 0, day(1)) for name in names]
    files_df = create_local_df(
        spark, zip([*names, None, "loans.CSV", "loans.csv.tmp"]), "file_name string"
    )
    assert_same_rows(
        route_files(files_df).collect(),
        [(f.name, f.base_name, f.file_date, f.table_name) for f in landing_files],
    )


def test_empty_folder_succeeds_and_missing_folder_raises(spark, warehouse, landing):
    assert import_folder(warehouse, str(landing), day(1)) == []
    assert (
        build_file_manifest(spark, str(landing)).count()
        == probe_headers(spark, str(landing)).count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        import_folder(warehouse, str(landing / "absent"), day(1))


def test_matches_columns_by_name_and_rejects_column_mismatches(
    spark, warehouse, landing
):
    contents = ["a,b\n1,2", "B, a ,_note\n4,3,x", "a\n5", "a,b,c\n6,7,8,9"]
    write_landing_files(
        landing,
        {
            f"t_2026030{day_num}.csv": content
            for day_num, content in enumerate(contents, 1)
        },
    )
    assert collect_sorted_rows(
        check_headers(spark, str(landing)),
        "file_name",
        "missing_columns",
        "extra_columns",
    )[1:] == [
        ("t_20260302.csv", "", ""),
        ("t_20260303.csv", "b", ""),
        ("t_20260304.csv", "", "c"),
    ]
    results = import_folder(warehouse, str(landing), day(5))
    assert get_import_outcomes(results) == [
        ("imported", 1),
        ("imported", 1),
        ("column_mismatch", 0),
        ("column_mismatch", 0),
    ]
    assert "extra [c]" in results[3].message
    assert ImportTotals.of(results) == (4, 2, 2, 2)
    assert collect_sorted_rows(warehouse.read("rawT")) == [
        ("1", "2", day(5), "t_20260301.csv", "20260301"),
        ("3", "4", day(5), "t_20260302.csv", "20260302"),
    ]
    assert collect_sorted_rows(
        warehouse.read(LOG_TABLE), "id", "operation", "rows_affected"
    ) == [
        (1, "csv_import", 1),
        (2, "csv_import", 1),
        (3, "csv_import_failed", 0),
        (4, "csv_import_failed", 0),
    ]


def test_first_successful_import_defines_schema(warehouse, landing):
    contents = ["", "\n\r\n", "x,y\n1,2,", 'x\n"open', "A,b", "a,B\n1,2"]
    write_landing_files(
        landing,
        {
            f"t_2026030{day_num}.csv": content
            for day_num, content in enumerate(contents, 1)
        },
    )
    assert get_import_outcomes(import_folder(warehouse, str(landing), day(7))) == [
        ("no_header", 0),
        ("no_header", 0),
        ("malformed", 0),
        ("malformed", 0),
        ("imported", 0),
        ("imported", 1),
    ]
    assert warehouse.read("rawT").columns[:2] == ["A", "b"]


def test_import_and_staging_support_special_characters_in_names(warehouse, landing):
    write_landing_files(
        landing,
        {
            "o'dd [1]{x}*+%20é.csv": 'a.b,`c`,,A.B,"e,""f"\n1,2,3,4,5',
            "_hidden.csv": "a\n1",
        },
    )
    assert get_import_outcomes(import_folder(warehouse, str(landing), day(1))) == [
        ("imported", 1),
        ("imported", 1),
    ]
    stage_tables(warehouse, [StagingRun(day(1))])
    staged_df = warehouse.read("stgO'dd [1]{x}*+%20é")
    assert staged_df.columns[:4] == ["a.b", "`c`", "", 'e,"f']
    assert staged_df.first()[:4] == ("1", "2", "3", "5")


@pytest.mark.parametrize("name", ["_x.csv", ".x y%é.csv", "x 08:30.csv"])
def test_imports_and_archives_files_spark_would_skip(
    warehouse, landing, tmp_path, name
):
    write_landing_files(landing, {name: 'a\n"two\nlines"', "plain.csv": "a\n1"})
    assert (
        get_import_outcomes(
            import_folder(warehouse, str(landing), day(1), str(tmp_path / "archive"))
        )
        == [("imported", 1)] * 2
    )
    assert collect_sorted_rows(warehouse.lineage(), "_source_file") == sorted(
        [(name,), ("plain.csv",)]
    )
    assert not list(landing.iterdir())


def test_dry_run_previews_import_without_side_effects(warehouse, landing, tmp_path):
    write_landing_files(
        landing, {"account_limits.csv": "account_id,effective_date\nA,2026-03-01"}
    )
    import_folder(warehouse, str(landing), day(1))
    stage_tables(warehouse, [StagingRun(day(1))])
    limits_csv = (
        "account_id,effective_date\nA,2026-03-01\nA,2026-03-01\nA,tbd\na,2026-03-01"
    )
    other_files = {
        "account_limits_20260302.csv": "account_id,note",
        "loans.csv": "LOAN_ID\nL1",
        "t.csv": "a\n1",
    }
    write_landing_files(landing, {"account_limits.csv": limits_csv, **other_files})
    paths_before = sorted(tmp_path.rglob("*"))
    preview = dry_run(warehouse, str(landing)).collect()
    assert [row[2:7] for row in preview] == [
        ("would_load", 4, 1, 2, 1),
        ("column_mismatch", 0, 0, 0, 0),
        *[("would_load", 1, None, None, None)] * 2,
    ]
    assert "missing columns [effective_date], extra [note]" in preview[1].message
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_import_is_idempotent_only_within_same_run(warehouse, landing):
    write_landing_files(landing, {"t.csv": "a\n1\n1"})
    for run_time, expected_count in ((day(1), 2), (day(1), 2), (day(2), 4)):
        assert get_import_outcomes(
            import_folder(warehouse, str(landing), run_time)
        ) == [("imported", 2)]
        assert warehouse.read("rawT").count() == expected_count
    assert warehouse.read(LOG_TABLE).count() == 2


def test_archiving_requires_a_successful_import_and_never_overwrites(
    warehouse, landing, tmp_path
):
    archive_dir = tmp_path / "archive"
    write_landing_files(landing, {"bad.csv": ""})
    import_folder(warehouse, str(landing), day(1, 7), str(archive_dir))
    assert not archive_dir.exists()
    for hour in (8, 9):
        write_landing_files(landing, {"t.csv": f"a\n{hour}", "notes.txt": ""})
        import_folder(warehouse, str(landing), day(1, hour), str(archive_dir))
    assert [file.name for file in landing.iterdir()] == ["notes.txt"]
    archived_files = {
        str(file.relative_to(archive_dir)): file.read_text()
        for file in archive_dir.rglob("*.csv")
    }
    assert archived_files == {
        "2026-03-01/bad.csv": "",
        "2026-03-01/t.csv": "a\n8",
        "2026-03-01/2/t.csv": "a\n9",
    }


def test_casts_values_to_existing_raw_table_schema(spark, warehouse, landing):
    schema = "a decimal(18,2), _imported_at timestamp_ntz, _source_file string, _file_date string"
    warehouse.table("rawT").append(create_local_df(spark, [], schema))
    write_landing_files(landing, {"t.csv": "A\n1.005\ntbd"})
    import_folder(warehouse, str(landing), day(1))
    assert collect_sorted_rows(warehouse.read("rawT"), "a") == [
        (None,),
        (Decimal("1.01"),),
    ]


def test_infers_types_from_all_values(warehouse, landing):
    lines = [
        "Zip,big,real,flag,stray,day,none",
        f" 007,{2**63},1e3,TRUE,1,2026-03-01,",
        "-5,1,.5, false ,x,,",
    ]
    write_landing_files(landing, {"t.csv": "\n".join(lines), "u.csv": "only"})
    import_folder(warehouse, str(landing), day(1))
    assert collect_sorted_rows(infer_types(warehouse)) == [
        ("rawT", "big", "real", 2, 0),
        ("rawT", "day", "text", 1, 1),
        ("rawT", "flag", "boolean", 2, 2),
        ("rawT", "none", "text", 0, 0),
        ("rawT", "real", "real", 2, 0),
        ("rawT", "stray", "text", 2, 1),
        ("rawT", "zip", "integer", 2, 0),
        ("rawU", "only", "text", 0, 0),
    ]


def test_reports_malformed_values_by_file_and_column(warehouse, landing):
    write_landing_files(
        landing,
        {
            "loans.csv": "loan_id,PRINCIPAL,start_date\nx,tbd,\ny,$5,2026-03-01\nz,7,",
            "other.csv": "a\n1",
        },
    )
    import_folder(warehouse, str(landing), day(1))
    assert collect_sorted_rows(find_malformed_values(warehouse)) == [
        ("rawLoans", "loans.csv", "principal", "decimal(18,2)", 2, "$5")
    ]


def test_export_round_trips_and_overwrites_previous_export(
    spark, warehouse, landing, extracts
):
    atms_df = (
        open_tables(spark, extracts["awkward"])
        .staged(ATMS)
        .drop("address")
        .dropna(subset=["atm_id"])
        .distinct()
    )
    export_csv(atms_df.limit(1), str(landing), ATMS.name, date(2026, 3, 27))
    path = export_csv(
        atms_df.repartition(3), str(landing), ATMS.name, date(2026, 3, 27)
    )
    assert path.endswith("/atm_locations_20260327.csv")
    assert get_import_outcomes(import_folder(warehouse, str(landing), day(27))) == [
        ("imported", atms_df.count())
    ]
    stage_tables(warehouse, [StagingRun(day(27))])
    assert collect_sorted_rows(
        warehouse.staged(ATMS), *atms_df.columns
    ) == collect_sorted_rows(atms_df)


def test_single_column_export_preserves_null_and_blank_rows(spark, landing):
    path = export_csv(
        create_local_df(spark, [(None,), (" ",), ("x",)], "a string"),
        str(landing),
        "T",
        date(2026, 3, 1),
    )
    assert collect_sorted_rows(read_export(spark, path, {"a": "string"})) == [
        (None,),
        (" ",),
        ("x",),
    ]
