"""Tests for the staging merge rules, using datasets small enough to verify by hand."""

import logging
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom.entities import LOANS, LOG_TABLE, parse_merge_keys
from ledgerloom.jobs.backfill import list_import_days, backfill_staging
from ledgerloom.jobs.staging import (
    MergePolicy,
    StagingRun,
    merge_tables,
    raise_on_merge_failure,
    stage_tables,
    conform_to_staging,
)
from ledgerloom.operators import joins
from ledgerloom.operators.merge import get_known_keys
from ledgerloom.session import create_local_df, create_isolated_session
from ledgerloom.sources.scratch import CountedRows
from ledgerloom.sources.warehouse import Warehouse
from tests.helpers import day, get_final_plan, collect_sorted_rows, count_rows_read

ENTITY_KEYS = {"Things": ["k"]}
LINEAGE_SCHEMA = "_imported_at timestamp_ntz, _source_file string, _file_date string"


def append_raw_rows(
    warehouse,
    day_number,
    rows,
    entity="Things",
    schema="k string, v string",
    file_date=None,
):
    rows_with_lineage = [
        (*row, day(day_number), "things.csv", file_date) for row in rows
    ]
    warehouse.table(f"raw{entity}").append(
        create_local_df(
            warehouse.spark, rows_with_lineage, f"{schema}, {LINEAGE_SCHEMA}"
        )
    )


def load(
    warehouse, day_number, rows, keys=ENTITY_KEYS, policy=MergePolicy.ALL_VERSIONS
):
    if rows:
        append_raw_rows(warehouse, day_number, rows)
    (result,) = stage_tables(warehouse, [StagingRun(day(day_number))], keys, policy)
    return result


def collect_staged_rows(warehouse):
    return collect_sorted_rows(warehouse.read("stgThings"), "k", "v")


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 10, 0], ids=["small staging", "small load", "both large"]
)
def test_inserts_all_versions_of_new_keys_and_skips_existing_keys(
    warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    filler_rows = [(f"x{i:02d}", "") for i in range(40)]
    load(warehouse, 1, [("1", "a"), ("1", "a"), ("1", "b"), *filler_rows])
    result = load(warehouse, 2, [("1", "c"), ("2", "d"), ("1 ", "e")])
    assert collect_staged_rows(warehouse) == [
        ("1", "a"),
        ("1", "b"),
        ("1 ", "e"),
        ("2", "d"),
        *filler_rows,
    ]
    assert (result.raw_rows, result.rows_before, result.rows_inserted) == (46, 42, 2)


def test_null_key_rows_are_reinserted_on_every_run(warehouse):
    load(warehouse, 1, [(None, "a"), (None, "a")])
    assert load(warehouse, 2, []).null_key_rows == 1
    assert load(warehouse, 3, [(None, "a"), (None, "b")]).null_key_rows == 2
    assert collect_staged_rows(warehouse) == [(None, "a")] * 3 + [(None, "b")]


def test_staging_run_is_idempotent(warehouse):
    first_result = load(warehouse, 1, [(None, "a"), ("1", "b")])
    assert load(warehouse, 1, []) == first_result
    assert (
        len(collect_staged_rows(warehouse)) == 2
        and warehouse.read(LOG_TABLE).count() == 1
    )


def test_first_per_key_keeps_keys_unique(warehouse):
    append_raw_rows(warehouse, 1, [("1", "a")], file_date="20260302")
    append_raw_rows(
        warehouse, 1, [("1", "c"), ("1", "b"), (None, "x")], file_date="20260301"
    )
    load(warehouse, 1, [], policy=MergePolicy.FIRST_PER_KEY)
    load(
        warehouse,
        2,
        [("1", None), (None, None), ("2", "d")],
        policy=MergePolicy.FIRST_PER_KEY,
    )
    assert load(warehouse, 3, [], policy=MergePolicy.FIRST_PER_KEY).rows_inserted == 0
    assert collect_staged_rows(warehouse) == [(None, "x"), ("1", "b"), ("2", "d")]


def test_unconfigured_key_warns_and_deduplicates_on_all_columns(warehouse, caplog):
    with caplog.at_level(logging.WARNING):
        load(warehouse, 1, [("1", None), ("1", None), ("1", "x")], keys={})
    load(warehouse, 2, [("1", None), ("1", ""), ("1", "X")], keys={})
    assert collect_staged_rows(warehouse) == [
        ("1", None),
        ("1", ""),
        ("1", "X"),
        ("1", "x"),
    ]
    assert "No key is configured for Things" in caplog.text


def test_merge_key_change_reprocesses_all_raw_rows(warehouse):
    load(warehouse, 1, [("1", "a")])
    load(warehouse, 2, [("1", "b")])
    load(warehouse, 3, [], keys={"Things": ["k", "v"]})
    assert collect_staged_rows(warehouse) == [("1", "a"), ("1", "b")]


def test_daily_merge_does_not_read_older_imports(warehouse, tmp_path):
    load(warehouse, 1, [("1", "a"), (None, "n")])
    for part_file in (tmp_path / "warehouse/tables/rawThings").rglob("*.parquet"):
        part_file.write_bytes(b"made-up damage, to show that this file is not read")
    load(warehouse, 2, [("2", "b")])
    assert collect_staged_rows(warehouse) == [
        (None, "n"),
        (None, "n"),
        ("1", "a"),
        ("2", "b"),
    ]


def test_backfill_matches_daily_merges(spark, warehouse, tmp_path):
    daily_warehouse = Warehouse(spark, str(tmp_path / "daily"))
    rng = random.Random(3)
    for day_number in (1, 2, 4, 5, 9):
        rows = [
            (
                rng.choice([None, *"abcdefgh"]),
                rng.choice([None, "1", "1.0", "2", "tbd"]),
            )
            for _ in range(6)
        ]
        for target in (warehouse, daily_warehouse):
            append_raw_rows(
                target, day_number, rows, "Loans", "loan_id string, principal string"
            )
        stage_tables(daily_warehouse, [StagingRun(datetime(2026, 3, day_number))])
    days = list_import_days(warehouse, LOANS)
    for period in (days[:2], days[2:], days[2:]):
        backfill_staging(warehouse, LOANS, period)
    columns = ("loan_id", "principal", "_failed_casts", "_stg_loaded_at")
    assert collect_sorted_rows(
        warehouse.read("stgLoans"), *columns
    ) == collect_sorted_rows(daily_warehouse.read("stgLoans"), *columns)
    logs = [
        collect_sorted_rows(target.read(LOG_TABLE), "id", "rows_affected")
        for target in (warehouse, daily_warehouse)
    ]
    assert logs[0] == logs[1]


def test_multi_day_backfill_scans_raw_table_once(spark, warehouse):
    rows = [
        ("1", "a", day(day_number), "things.csv", None) for day_number in range(1, 6)
    ] * 200
    warehouse.table("rawThings").append(
        create_local_df(spark, rows, f"k string, v string, {LINEAGE_SCHEMA}")
    )
    runs = [
        StagingRun(day(day_number), day(day_number, 23)) for day_number in range(1, 6)
    ]
    assert (
        len(rows)
        <= count_rows_read(spark, lambda: stage_tables(warehouse, runs, ENTITY_KEYS))
        < 3 * len(rows)
    )
    assert collect_staged_rows(warehouse) == [("1", "a")]


@pytest.mark.parametrize(
    ("keys", "policy"),
    [
        (ENTITY_KEYS, MergePolicy.ALL_VERSIONS),
        (ENTITY_KEYS, MergePolicy.FIRST_PER_KEY),
        ({}, MergePolicy.ALL_VERSIONS),
    ],
    ids=["all versions", "first per key", "whole rows"],
)
def test_batched_runs_match_sequential_runs_with_nulls_duplicates_and_late_rows(
    spark, warehouse, tmp_path, keys, policy
):
    sequential_warehouse = Warehouse(spark, str(tmp_path / "single"))
    early_rows = [
        (None, "a", day(2)),
        (None, "a", day(2)),
        ("1", None, day(2)),
        ("1", "b", day(3)),
        ("2", "", day(7)),
    ]
    late_rows = [
        ("3", "late", day(1)),
        (None, None, day(4)),
        ("2", "c", day(6)),
        ("4", "d", day(20)),
        ("5", "e", None),
    ]
    # The first run sees no rows, every import falls exactly on a cutoff, and the last two batches of runs overlap.
    for rows, day_numbers in (
        (early_rows, (2, 3, 4)),
        (late_rows, (5, 6, 7)),
        ([], (7, 8, 9, 10)),
    ):
        raw_df = create_local_df(
            spark,
            [(*row, "things.csv", None) for row in rows],
            f"k string, v string, {LINEAGE_SCHEMA}",
        )
        for target in (warehouse, sequential_warehouse):
            target.table("rawThings").append(raw_df)
        runs = [
            StagingRun(day(day_number), day(day_number)) for day_number in day_numbers
        ]
        expected = [
            merge_tables(sequential_warehouse, [run], keys, policy)[0] for run in runs
        ]
        raise_on_merge_failure(expected)
        assert merge_tables(warehouse, runs, keys, policy) == expected
    assert collect_sorted_rows(warehouse.read("stgThings")) == collect_sorted_rows(
        sequential_warehouse.read("stgThings")
    )


@pytest.mark.parametrize("keys", [ENTITY_KEYS, {}], ids=["by key", "by whole rows"])
@pytest.mark.parametrize("broadcast_rows", [10, 0], ids=["small load", "large load"])
def test_merge_does_not_shuffle_all_staged_keys(
    spark, tmp_path, monkeypatch, broadcast_rows, keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    warehouse = Warehouse(
        create_isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        str(tmp_path / "large"),
    )
    load(warehouse, 1, [(str(i), None) for i in range(40)], keys)
    assert load(warehouse, 2, [("1", None), ("new", None)], keys).rows_inserted == 1
    assert (
        load(
            warehouse, 3, [("new", None), ("2", None), ("newer", "")], keys
        ).rows_inserted
        == 1
    )

    incoming = CountedRows(
        create_local_df(
            warehouse.spark, [("newer", ""), ("x", "")], "k string, v string"
        ),
        2,
    )
    known_keys_df = get_known_keys(
        warehouse.table("stgThings"), incoming, keys.get("Things", ["k", "v"])
    )
    plan_above_scan = (
        get_final_plan(known_keys_df).partition("FileScan")[0].rpartition("Join")[2]
    )
    assert "Exchange" not in plan_above_scan and collect_sorted_rows(
        known_keys_df, "k"
    ) == [("newer",)]


def test_empty_load_does_not_scan_staged_keys(warehouse):
    load(warehouse, 1, [("1", "a"), (None, "b")])
    empty_batch = CountedRows(
        create_local_df(warehouse.spark, [], "k string, v string"), 0
    )
    assert "FileScan" not in get_final_plan(
        get_known_keys(warehouse.table("stgThings"), empty_batch, ["k"])
    )


def test_composite_keys_compare_typed_values(warehouse):
    schema = "account_id string, statement_date string, closing_balance string"
    batches = [
        [
            ("A", "2026-01-31", "12.5"),
            ("A", "2026-01-31", "12.50"),
            ("A", "31/01/2026", "1"),
        ],
        [("A", "2026-01-31", "99"), ("A", "2026-02-28", "7")],
    ]
    for day_number, rows in enumerate(batches, 1):
        append_raw_rows(warehouse, day_number, rows, "AccountStatements", schema)
        (result,) = stage_tables(warehouse, [StagingRun(day(day_number))])
    assert (result.rows_inserted, result.null_key_rows, result.failed_casts) == (
        2,
        1,
        1,
    )
    assert collect_sorted_rows(
        warehouse.read("stgAccountStatements"), "statement_date", "closing_balance"
    ) == [
        (None, 1),
        (None, 1),
        (date(2026, 1, 31), 12.5),
        (date(2026, 2, 28), 7),
    ]


def test_empty_keyless_and_failing_tables_do_not_block_other_tables(warehouse):
    for entity, rows in {
        "Broken": [("1", "a")],
        "Empty": [],
        "Keyless": [("1", "a")],
        "Things": [("1", "a")],
    }.items():
        append_raw_rows(warehouse, 1, rows, entity)
    warehouse.table("stgBroken").append(
        create_local_df(warehouse.spark, [], "other string")
    )
    results = stage_tables(
        warehouse, [StagingRun(day(1))], {**ENTITY_KEYS, "Keyless": ["K"]}
    )
    assert [result.status for result in results] == [
        "failed",
        "empty",
        "missing_key",
        "success",
    ]
    assert not warehouse.has("stgEmpty") and not warehouse.has("stgKeyless")
    assert collect_sorted_rows(
        warehouse.read(LOG_TABLE), "table_name", "operation"
    ) == [
        ("stgBroken", "raw_to_stg_failed"),
        ("stgKeyless", "raw_to_stg_failed"),
        ("stgThings", "raw_to_stg"),
    ]
    assert collect_sorted_rows(
        warehouse.read("stgThings"), "_stg_loaded_at", "_stg_source_table"
    ) == [(day(1), "rawThings")]


@pytest.mark.parametrize(
    ("entity", "column", "well_formed", "malformed"),
    [
        (
            "Loans",
            "principal",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "+.5": Decimal("0.5"),
                "7.": 7,
            },
            ["1,204.50", "$88.10", "1e3", " 7", "7\n", "9" * 17],
        ),
        ("Loans", "TERM_MONTHS", {"007": 7, "-3": -3}, ["12.5", "12L", "9" * 19]),
        (
            "Loans",
            "start_date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-30", "23/03/2026", "2026", "2026-3-1"],
        ),
        ("AtmLocations", "latitude", {"-0.25": -0.25}, ["NaN ", "inf", "1d"]),
        (
            "AuditLog",
            "timestamp",
            {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)},
            [
                "2026-03-08",
                "2026-03-08T02:30:00",
                "2026-03-08 24:00:00",
                "2026-03-08 23:59:60",
            ],
        ),
        ("Branches", "postal_code", {"01234": "01234"}, []),
    ],
)
def test_malformed_values_become_null_and_are_counted(
    spark, entity, column, well_formed, malformed
):
    raw_df = create_local_df(
        spark,
        [(text,) for text in [*well_formed, *malformed, None]],
        f"{column} string",
    )
    assert conform_to_staging(raw_df, entity, day(1)).select(
        column, "failed_casts"
    ).collect() == [
        *((value, 0) for value in well_formed.values()),
        *[(None, 1)] * len(malformed),
        (None, 0),
    ]


def test_merge_key_config_extends_defaults():
    keys = parse_merge_keys(
        '{"_about": "made up", "FraudAlerts": ["alert_id"], "Loans": []}'
    )
    assert (keys["FraudAlerts"], keys["Loans"], keys["Branches"]) == (
        ["alert_id"],
        [],
        ("branch_id",),
    )
    with pytest.raises(ValueError, match="list of column names"):
        parse_merge_keys('{"Loans": "loan_id"}')
