"""Tests that streaming results are consistent across batch sizes, restarts and replayed batches."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.entities import LOG_TABLE
from ledgerloom.jobs.importing import import_folder
from ledgerloom.jobs.loading import LoadSettings
from ledgerloom.jobs.maintenance import archive_old_rows, reimport_file
from ledgerloom.jobs.staging import StagingRun, stage_tables
from ledgerloom.sources.extracts import Extracts
from ledgerloom.streaming.landing import compute_ingest_totals, watch_landing
from ledgerloom.streaming.metrics import track_daily_metrics
from ledgerloom.streaming.transactions import (
    SUMMARY_TABLE,
    count_rows_without_key,
    stage_earliest_records,
    summarise_transactions,
)
from tests.helpers import day, write_landing_files, collect_sorted_rows, stopping_at

# Synthetic landing files: (name, arrival day, hour, content). Day 1 files arrive in reverse name order.
ARRIVALS = [
    ("loans_20260303.csv", 1, 8, "loan_id,other\nL9,x"),
    ("loans_20260302.csv", 1, 9, "loan_id,principal\nL1,1\nL1,2\n,3"),
    ("odd name+%.csv", 2, 7, "a\n1\n1"),
    ("loans_20260301.csv", 2, 8, "principal,loan_id\n4,L1\n5,L2"),
    ("branches.csv", 3, 8, ""),
]
EXPECTED_TOTALS = [
    ("Branches", 0, 1, 0, 0),
    ("Loans", 2, 1, 5, 2),
    ("Odd name+%", 1, 0, 2, 1),
]
PENDING_HEADER = "transaction_id,amount,transaction_type,status,created_date\n"


def write_timestamped_files(landing, arrivals):
    for name, day_number, hour, content in arrivals:
        write_landing_files(landing, {name: content})
        os.utime(landing / name, (day(day_number, hour).timestamp(),) * 2)


@pytest.fixture
def receive(warehouse, landing, tmp_path):
    def import_files(day_number, files):
        write_landing_files(landing, files)
        import_folder(
            warehouse, str(landing), day(day_number), str(tmp_path / "archive")
        )

    return import_files


def crash_and_replay(start_query, crash_step):
    with pytest.raises(StreamingQueryException), stopping_at(crash_step):
        start_query().awaitTermination()
    start_query().awaitTermination()


def delete_last_checkpoint_commit(tmp_path):
    """Force a replay of the last batch, simulating a crash between the sink write and the checkpoint commit."""
    (commits_dir,) = (tmp_path / "warehouse/checkpoints").glob("*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        file.unlink()


@pytest.mark.parametrize(
    ("files_per_batch", "archived"), [(None, False), (1, False), (2, True)]
)
def test_landing_files_load_exactly_once_for_any_batch_size(
    warehouse, landing, tmp_path, files_per_batch, archived
):
    write_timestamped_files(landing, ARRIVALS)
    settings = LoadSettings(
        str(landing), str(tmp_path / "archive") if archived else None
    )
    watch_landing(
        warehouse, settings, files_per_batch=files_per_batch
    ).awaitTermination()
    delete_last_checkpoint_commit(tmp_path)
    watch_landing(
        warehouse, settings, files_per_batch=files_per_batch
    ).awaitTermination()
    assert collect_sorted_rows(compute_ingest_totals(warehouse)) == EXPECTED_TOTALS
    assert len(list(landing.iterdir())) == (0 if archived else len(ARRIVALS))


@pytest.mark.parametrize("step", [1, 2, 4])
def test_landing_stream_resumes_after_crash(warehouse, landing, step):
    def start_query():
        return watch_landing(warehouse, LoadSettings(str(landing)))

    start_query().awaitTermination()
    write_timestamped_files(landing, ARRIVALS[:2])
    crash_and_replay(start_query, step)
    for arrivals in (ARRIVALS[2:4], ARRIVALS[4:]):
        write_timestamped_files(landing, arrivals)
        start_query().awaitTermination()
    assert collect_sorted_rows(compute_ingest_totals(warehouse)) == EXPECTED_TOTALS
    assert warehouse.table("rawLoans").row_count == 5
    assert warehouse.read(LOG_TABLE).filter(
        "operation LIKE 'csv_import%'"
    ).count() == len(ARRIVALS)


def test_running_landing_stream_picks_up_new_files(warehouse, landing):
    query = watch_landing(warehouse, LoadSettings(str(landing)), every="1 second")
    try:
        write_landing_files(landing, {"loans.tmp": "loan_id\nL1"})
        (landing / "loans.tmp").rename(landing / "loans.csv")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read("stgLoans"), "loan_id") == [("L1",)]


def test_each_transaction_id_is_staged_once(warehouse, receive, tmp_path):
    receive(1, {"pending_transactions.csv": PENDING_HEADER + "T0,9"})
    stage_tables(warehouse, [StagingRun(day(1))])
    receive(2, {"pending_transactions.csv": PENDING_HEADER + "T1,5\nT1,4\n,1\nT0,1"})
    crash_and_replay(lambda: stage_earliest_records(warehouse), 1)
    receive(
        30,
        {
            "pending_transactions.csv": PENDING_HEADER
            + "T1,0\nT2,7,,,2001-01-01 00:00:00\n,1"
        },
    )
    stage_earliest_records(warehouse).awaitTermination()
    delete_last_checkpoint_commit(tmp_path)
    stage_earliest_records(warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("stgPendingTransactions"),
        "transaction_id",
        "amount",
        "_imported_at",
    ) == [
        ("T0", 9, None),
        ("T1", 4, day(2)),
        ("T2", 7, day(30)),
    ]
    assert count_rows_without_key(warehouse) == 2
    assert (
        warehouse.read(LOG_TABLE).filter("message LIKE '%1 rows had no id'").count()
        == 2
    )


def test_transaction_summary_ignores_duplicates_and_includes_late_rows(
    warehouse, receive, tmp_path
):
    early_row = "T1,10,debit,pending,2026-03-01 10:00:00\n"
    failed_csv = "transaction_id,amount,attempted_date\nT1,,2026-03-01"
    receive(
        1,
        {
            "pending_transactions.csv": PENDING_HEADER + early_row * 2,
            "failed_transactions.csv": failed_csv,
        },
    )
    crash_and_replay(lambda: summarise_transactions(warehouse), 0)
    receive(
        30,
        {
            "pending_transactions.csv": PENDING_HEADER
            + early_row
            + early_row.replace(",10,", ",5,")
            + "T2,1"
        },
    )
    summarise_transactions(warehouse).awaitTermination()
    delete_last_checkpoint_commit(tmp_path)
    summarise_transactions(warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read(SUMMARY_TABLE)) == [
        ("failed", date(2026, 3, 1), None, "failed", 1, 0, 0),
        ("pending", None, None, None, 1, 1, 1),
        ("pending", date(2026, 3, 1), "debit", "pending", 2, 15, 7.5),
    ]


def test_daily_metrics_handle_new_tables_late_rows_and_archiving(
    warehouse, receive, tmp_path
):
    receive(1, {"loans.csv": "a\n1\n1"})
    receive(3, {"loans.csv": "a\n1"})
    track_daily_metrics(warehouse).awaitTermination()
    archive_old_rows(warehouse, day(2))
    receive(1, {"loans_20260301.csv": "a\n2", "odd name+%.csv": "a\n1"})
    track_daily_metrics(warehouse).awaitTermination()
    delete_last_checkpoint_commit(tmp_path)
    track_daily_metrics(warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("rptDailyMetrics").drop("updated_at")
    ) == [
        (date(2026, 3, 1), "imported_rawLoans", 3),
        (date(2026, 3, 1), "imported_rawOdd name+%", 1),
        (date(2026, 3, 3), "imported_rawLoans", 1),
    ]


def test_daily_metric_totals_handle_attached_tables_and_replaced_rows(
    spark, warehouse, receive, extracts, tmp_path
):
    Extracts(spark, extracts["awkward"]).attach_to(warehouse, ["rawLoans"])
    receive(1, {"t.csv": "a\n1\n2"})
    track_daily_metrics(warehouse).awaitTermination()
    reimport_file(
        warehouse, str(tmp_path / "archive/2026-03-01/t.csv"), day(2), replace=True
    )
    track_daily_metrics(warehouse, loads_per_batch=1).awaitTermination()
    metrics_df = warehouse.read("rptDailyMetrics")
    assert collect_sorted_rows(metrics_df.groupBy("metric_name").sum()) == [
        ("imported_rawLoans", 120),
        ("imported_rawT", 2),
    ]
    assert collect_sorted_rows(
        metrics_df.filter("metric_name = 'imported_rawT'"), "metric_date"
    ) == [(date(2026, 3, 2),)]


def test_backlog_is_processed_one_complete_load_per_batch(warehouse, receive):
    for day_number in (1, 2, 3):
        files = {
            "pending_transactions.csv": f"T{day_number},5\nT1,6",
            "pending_transactions_20260301.csv": f"T{day_number},4",
        }
        receive(
            day_number, {name: PENDING_HEADER + rows for name, rows in files.items()}
        )
    stage_earliest_records(warehouse, loads_per_batch=1).awaitTermination()
    assert [
        batch.rows for batch in warehouse.table("stgPendingTransactions").batches
    ] == [1, 1, 1]
    assert (
        collect_sorted_rows(warehouse.read("stgPendingTransactions"), "amount")
        == [(4,)] * 3
    )


def test_hidden_file_loads_with_next_batch(warehouse, landing):
    write_timestamped_files(
        landing,
        [("loans.csv", 1, 8, "loan_id\nL1"), ("_loans.csv", 2, 8, "loan_id\nL2")],
    )
    watch_landing(warehouse, LoadSettings(str(landing))).awaitTermination()
    assert collect_sorted_rows(warehouse.read("stgLoans"), "loan_id") == [
        ("L1",),
        ("L2",),
    ]
