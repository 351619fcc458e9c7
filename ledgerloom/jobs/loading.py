"""Daily load job: import landing files into raw, merge into staging and refresh the reports."""

import json
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from ledgerloom.entities import DEFAULT_KEYS, MergeKeys
from ledgerloom.jobs.audit import create_audit_tables
from ledgerloom.jobs.importing import FileResult, import_folder
from ledgerloom.jobs.reporting import refresh_reports
from ledgerloom.jobs.staging import (
    SUCCESS,
    MergePolicy,
    MergeResult,
    StagingRun,
    raise_on_merge_failure,
    stage_tables,
)
from ledgerloom.sources.csv_reader import CsvOptions
from ledgerloom.sources.filesystem import Folder
from ledgerloom.sources.landing import list_landing_files
from ledgerloom.sources.table import new_pending_name
from ledgerloom.sources.warehouse import Warehouse

_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class LoadSettings:
    """Landing and archive paths, merge settings and CSV options for a load."""

    landing: str
    archive: str | None = None
    keys: MergeKeys = field(default_factory=lambda: DEFAULT_KEYS)
    policy: MergePolicy = MergePolicy.ALL_VERSIONS
    csv: CsvOptions = CsvOptions()


class LoadResult(NamedTuple):
    files: list[FileResult]
    merges: list[MergeResult]


def run_load(
    warehouse: Warehouse, settings: LoadSettings, run_time: datetime
) -> LoadResult:
    """Initialise the warehouse if needed, import, archive and stage the landing files, and refresh the reports.

    Rejected files and tables are logged and skipped, but the failure of an entire step raises.
    To resume an interrupted load, rerun it with the same `run_time`; a load with a different time
    completes the interrupted one first. In both cases nothing is written twice, and the resumed load
    processes only the files present when it first started. Later arrivals are left for the next load.
    """
    checkpoint_dir = warehouse.folder.subfolder("runs")
    result = LoadResult([], [])
    for load_time in dict.fromkeys([*_find_unfinished_runs(checkpoint_dir), run_time]):
        current_file_ids = [
            file.identity
            for file in list_landing_files(warehouse.spark, settings.landing)
        ]
        run_file_ids = set(
            json.loads(
                _record_run_state(
                    checkpoint_dir, load_time, "started", json.dumps(current_file_ids)
                )
            )
        )
        create_audit_tables(warehouse, load_time)
        file_results, merge_results = import_and_stage(
            warehouse, settings, load_time, run_file_ids
        )
        refresh_reports(warehouse, load_time)
        _record_run_state(checkpoint_dir, load_time, "finished")
        result = LoadResult(result.files + file_results, result.merges + merge_results)
    return result


def import_and_stage(
    warehouse: Warehouse,
    settings: LoadSettings,
    run_time: datetime,
    file_ids: Collection[str] | None = None,
) -> LoadResult:
    """Run only the import and staging steps, for when reports are refreshed on a separate schedule."""
    file_results = import_folder(
        warehouse, settings.landing, run_time, settings.archive, settings.csv, file_ids
    )
    merge_results = stage_tables(
        warehouse, [StagingRun(run_time)], settings.keys, settings.policy
    )
    if not any(result.status == SUCCESS for result in merge_results):
        raise_on_merge_failure(merge_results)
    return LoadResult(file_results, merge_results)


def _find_unfinished_runs(checkpoint_dir: Folder) -> list[datetime]:
    markers = (
        {entry.name for entry in checkpoint_dir.entries()}
        if checkpoint_dir.exists()
        else set()
    )
    started_runs = sorted(
        marker.removesuffix(".started")
        for marker in markers
        if marker.endswith(".started")
    )
    return [
        datetime.strptime(name, _RUN_NAME_FORMAT)
        for name in started_runs
        if f"{name}.finished" not in markers
    ]


def _record_run_state(
    checkpoint_dir: Folder, run_time: datetime, state: str, content: str = ""
) -> str:
    """Write the run's marker file for `state` unless it already exists, and return the stored content."""
    marker_name = f"{run_time.strftime(_RUN_NAME_FORMAT)}.{state}"
    temp_name = new_pending_name()
    if not checkpoint_dir.exists(marker_name):
        checkpoint_dir.write_text(temp_name, content)
        checkpoint_dir.move(temp_name, checkpoint_dir.child(marker_name))
    return checkpoint_dir.read_text(marker_name)
