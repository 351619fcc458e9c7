"""Merge raw tables into the insert-only staging tables.

Staged rows are never updated or deleted. Merges are incremental: they read only the raw rows that the
previous merge didn't process, but give the same result as comparing all of raw against staging.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from enum import Enum
from functools import cached_property
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import (
    DEFAULT_KEYS,
    RAW_PREFIX,
    STAGING_PREFIX,
    TEXT,
    MergeKeys,
    business_columns,
    get_declared_types,
    raw_table,
    staging_table,
)
from ledgerloom.functions.casts import conform_to_schema, time_literal
from ledgerloom.jobs.audit import LogEntry, Period, log_steps
from ledgerloom.operators import merge
from ledgerloom.plans.monitoring import MERGE_OPERATION
from ledgerloom.session import run_in_parallel, create_local_df
from ledgerloom.sources.backlog import create_backlog_session, split_by_import_time
from ledgerloom.sources.scratch import CountedRows
from ledgerloom.sources.table import REWRITE, Batch, Table
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCESS = "success"
EMPTY = "empty"
MISSING_KEY = "missing_key"
FAILED = "failed"

RESULT_SCHEMA = (
    "run_time timestamp_ntz, entity string, status string, raw_rows bigint, rows_before bigint, "
    "rows_inserted bigint, null_key_rows bigint, failed_casts bigint, message string"
)
# Staging system column: the number of source values in the row that failed to cast and were set to null.
FAILED_CASTS = "_failed_casts"
_DELIVERY_ORDER = ("_file_date", "_source_file")
# Materialising the backlog costs a scan, a write and a read, which isn't worthwhile for one or two runs.
_MIN_BACKLOG_RUNS = 3

# Merge progress as (raw table version, import time cutoff). None before the first merge.
_Watermark = tuple[int, datetime] | None


class StagingError(RuntimeError):
    """Raised for a staging failure that downstream steps can't recover from."""


class MergePolicy(Enum):
    """Deduplication policy for rows with a new key. Tables without a key are always deduplicated on all columns."""

    # Keep every distinct version from the run where the key first appears. Null-key rows are reinserted on every run.
    ALL_VERSIONS = "all-versions"
    # Keep the first row delivered per key, treating null as a key value. Keys stay unique and reruns are idempotent.
    FIRST_PER_KEY = "first-per-key"


class StagingRun(NamedTuple):
    """A merge run's timestamp, its import cutoff and the ID used to resume it."""

    time: datetime
    imported_before: datetime = datetime.max
    id: str | None = None

    @property
    def label(self) -> str:
        return f"staging/{self.id or self.time.isoformat()}"


class MergeResult(NamedTuple):
    """Result of merging one table. `null_key_rows` and `failed_casts` cover only the inserted rows."""

    run_time: datetime
    entity: str
    status: str
    raw_rows: int
    rows_before: int
    rows_inserted: int = 0
    null_key_rows: int = 0
    failed_casts: int = 0
    message: str = ""


def stage_tables(
    warehouse: Warehouse,
    runs: Sequence[StagingRun],
    keys: MergeKeys = DEFAULT_KEYS,
    policy: MergePolicy = MergePolicy.ALL_VERSIONS,
    entities: Iterable[str] | None = None,
) -> list[MergeResult]:
    """Merge all raw tables, or only those for `entities`, and log the results. A failed table doesn't block the others.

    A daily load passes a single run. Pass multiple runs, oldest first, to replay the raw history.
    """
    periods = _run_timed_merges(warehouse, runs, keys, policy, entities)
    log_steps(
        warehouse,
        [
            _build_log_entry(*step)
            for step in periods.items()
            if step[0].status != EMPTY
        ],
        runs[-1].label,
    )
    return list(periods)


def merge_tables(
    warehouse: Warehouse,
    runs: Sequence[StagingRun],
    keys: MergeKeys = DEFAULT_KEYS,
    policy: MergePolicy = MergePolicy.ALL_VERSIONS,
    entities: Iterable[str] | None = None,
) -> list[MergeResult]:
    """Run the same merges as `stage_tables` without writing to the load log."""
    return list(_run_timed_merges(warehouse, runs, keys, policy, entities))


def _run_timed_merges(
    warehouse: Warehouse,
    runs: Sequence[StagingRun],
    keys: MergeKeys,
    policy: MergePolicy,
    entities: Iterable[str] | None,
) -> dict[MergeResult, Period]:
    if entities is None:
        entities = [name.removeprefix(RAW_PREFIX) for name in warehouse.raw_names()]

    def merge_entity(entity: str) -> list[tuple[MergeResult, Period]]:
        table_merge = TableMerge(warehouse, entity, keys.get(entity, ()), policy, runs)
        steps = []
        for run in runs:
            started_at = warehouse.clock()
            steps.append((table_merge.attempt(run), (started_at, warehouse.clock())))
        return steps

    return dict(
        sorted(
            step
            for steps in run_in_parallel(warehouse.spark, merge_entity, entities)
            for step in steps
        )
    )


def raise_on_merge_failure(results: Sequence[MergeResult]) -> None:
    """Raise StagingError if any merge ended in an error, for callers that require every table."""
    if errors := [
        f"{result.entity}: {result.message}"
        for result in results
        if result.status == FAILED
    ]:
        raise StagingError("; ".join(errors))


def build_merge_report(
    spark: SparkSession, results: Sequence[MergeResult]
) -> DataFrame:
    """Return the merge results as a DataFrame, adding `stg_table` and `rows_after` columns."""
    return create_local_df(spark, results, RESULT_SCHEMA).selectExpr(
        "*",
        f"concat('{STAGING_PREFIX}', entity) AS stg_table",
        "rows_before + rows_inserted AS rows_after",
    )


def resolve_staging_types(raw_types: Mapping[str, str], entity: str) -> dict[str, str]:
    """Map each raw business column to its declared type, falling back to its raw type."""
    declared_types = get_declared_types(entity)
    return {
        name: declared_types.get(name.lower(), raw_types[name])
        for name in business_columns(raw_types)
    }


def conform_to_staging(
    raw_df: DataFrame, entity: str, loaded_at: datetime
) -> DataFrame:
    """Cast all raw rows to the staging schema. Malformed values become null and are counted in `failed_casts`."""
    typed_df = conform_to_schema(
        raw_df,
        resolve_staging_types(dict(raw_df.dtypes), entity),
        count_failures_as="failed_casts",
    )
    return with_staging_lineage(typed_df, raw_table(entity), loaded_at)


def create_staging_table(warehouse: Warehouse, entity: str) -> None:
    """Create an empty staging table so that reports show zeros for it instead of omitting it."""
    template_df = conform_to_staging(
        warehouse.read(raw_table(entity)), entity, datetime.min
    )
    warehouse.table(staging_table(entity)).create(
        template_df.withColumnRenamed("failed_casts", FAILED_CASTS).schema
    )


def with_staging_lineage(df: DataFrame, source: str, loaded_at: datetime) -> DataFrame:
    return df.withColumns(
        {"_stg_loaded_at": time_literal(loaded_at), "_stg_source_table": F.lit(source)}
    )


class TableMerge:
    """Merges one raw table into its staging table. The `planned_runs` share a single scan of raw."""

    def __init__(
        self,
        warehouse: Warehouse,
        entity: str,
        key: Sequence[str],
        policy: MergePolicy,
        planned_runs: Sequence[StagingRun] = (),
    ):
        self.entity = entity
        self.key = list(key)
        self.policy = policy
        self.raw: Table = warehouse.table(raw_table(entity))
        self.staging: Table = warehouse.table(staging_table(entity))
        self._types = resolve_staging_types(self.raw.types, entity)
        self._rule = [policy.value, *key]
        self._planned = planned_runs

    def attempt(self, run: StagingRun) -> MergeResult:
        """Run the merge, returning a failed result on error. A failed merge leaves staging unchanged."""
        try:
            return self._merge(run)
        except (PySparkException, Py4JJavaError, ValueError) as error:
            logger.exception("Could not merge %s", self.raw.name)
            reason = str(error).strip().partition("\n")[0]
            counts = self.raw.row_count, self.staging.row_count
            return MergeResult(run.time, self.entity, FAILED, *counts, message=reason)

    def _merge(self, run: StagingRun) -> MergeResult:
        last_merge = self._previous_merge(run.imported_before)
        raw_count = self._count_imports(run.imported_before, last_merge)
        result = MergeResult(
            run.time, self.entity, SUCCESS, raw_count, self.staging.row_count
        )
        if not raw_count:
            return result._replace(status=EMPTY, message=f"{self.raw.name} has no rows")
        if missing_columns := [name for name in self.key if name not in self._types]:
            return result._replace(
                status=MISSING_KEY,
                message=f"{self.raw.name} lacks the key {', '.join(missing_columns)}",
            )
        if not self.key:
            logger.warning(
                "No key is configured for %s, so whole rows are compared", self.entity
            )

        checkpoint = {
            "raw_version": self.raw.version,
            "imported_before": run.imported_before.isoformat(),
        }
        checkpoint["rule"] = self._rule
        is_up_to_date = (
            last_merge is not None and checkpoint.items() <= last_merge.notes.items()
        )
        if committed := [
            batch
            for batch in self.staging.batches_of(run.label)
            if checkpoint.items() <= batch.notes.items()
        ]:
            batch = committed[-1]
        elif is_up_to_date and not self._relands_null_keys(last_merge):
            return result
        else:
            batch = self.staging.append(
                with_staging_lineage(
                    self._new_rows(run, last_merge, raw_count), self.raw.name, run.time
                ),
                run.label,
                {
                    **checkpoint,
                    "raw_rows": raw_count,
                    "rows_before": result.rows_before,
                },
                [
                    F.count_if(merge.has_null_key(self.key)).alias("null_key_rows"),
                    F.expr(f"zeroifnull(sum({FAILED_CASTS})) AS failed_casts"),
                ],
            )
        counts = {
            name: batch.notes[name]
            for name in ("rows_before", "null_key_rows", "failed_casts")
        }
        return result._replace(rows_inserted=batch.rows, **counts)

    def _previous_merge(self, until: datetime) -> Batch | None:
        """Return the last merge's batch if it used the same policy and key and a run up to `until` covers all its input."""
        last_merge = next(
            (
                batch
                for batch in reversed(self.staging.batches)
                if "rule" in batch.notes
            ),
            None,
        )
        if (
            last_merge is None
            or last_merge.notes["rule"] != self._rule
            or _get_import_cutoff(last_merge) > until
        ):
            return None
        new_batches = [
            batch
            for batch in self.raw.batches
            if batch.version > last_merge.notes["raw_version"]
        ]
        return (
            None if any(batch.kind == REWRITE for batch in new_batches) else last_merge
        )

    def _relands_null_keys(self, last_merge: Batch) -> bool:
        return (
            self.policy is MergePolicy.ALL_VERSIONS
            and last_merge.notes["null_key_rows"] > 0
        )

    def _new_rows(
        self, run: StagingRun, last_merge: Batch | None, raw_count: int
    ) -> DataFrame:
        keep_first = bool(self.key) and self.policy is MergePolicy.FIRST_PER_KEY
        types = {
            **self._types,
            **dict.fromkeys(_DELIVERY_ORDER if keep_first else (), TEXT),
        }
        backlog_entry = self._backlog.get(
            (_get_watermark(last_merge), run.imported_before)
        )
        unprocessed_df = (
            backlog_entry.rows
            if backlog_entry
            else self._unseen_imports(self.raw, run.imported_before, last_merge)
        )
        incoming_df = conform_to_schema(
            unprocessed_df, types, count_failures_as=FAILED_CASTS
        )
        incoming_count = raw_count - (last_merge.notes["raw_rows"] if last_merge else 0)
        staged_keys = merge.get_known_keys(
            self.staging,
            CountedRows(incoming_df, incoming_count),
            self.key or list(self._types),
        )
        if not self.key:
            return merge.get_new_rows(incoming_df, staged_keys)
        if keep_first:
            return merge.first_per_new_key(
                incoming_df, staged_keys, self.key, _DELIVERY_ORDER
            ).drop(*_DELIVERY_ORDER)
        if last_merge and self._relands_null_keys(last_merge):
            # The last merge inserted every null-key row from older imports, so reuse those instead of rescanning raw.
            null_key_df = self.staging.read([last_merge]).filter(
                merge.has_null_key(self.key)
            )
            incoming_df = incoming_df.unionByName(
                conform_to_schema(null_key_df, dict(incoming_df.dtypes))
            )
        return merge.get_new_key_versions(incoming_df, staged_keys, self.key)

    def _count_imports(self, until: datetime, last_merge: Batch | None) -> int:
        if until == datetime.max:
            return self.raw.row_count
        if backlog_entry := self._backlog.get((_get_watermark(last_merge), until)):
            return backlog_entry.size + (
                last_merge.notes["raw_rows"] if last_merge else 0
            )
        return self._imports(self.raw, until=until).count()

    @cached_property
    def _backlog(self) -> dict[tuple[_Watermark, datetime], CountedRows]:
        """Unprocessed raw rows for each uncommitted planned run, keyed by (start watermark, cutoff).

        A run that starts from another watermark, e.g. after a failed run, has no entry and reads raw directly.
        """
        pending_cutoffs = {
            run.imported_before
            for run in self._planned
            if not self.staging.batches_of(run.label)
        }
        cutoffs = sorted(pending_cutoffs - {datetime.max})
        if len(cutoffs) < _MIN_BACKLOG_RUNS:
            return {}
        spark = self.raw.spark
        last_merge = self._previous_merge(cutoffs[0])
        unprocessed_df = self._unseen_imports(
            self.raw.in_session(create_backlog_session(spark)), cutoffs[-1], last_merge
        )
        if self.policy is not MergePolicy.FIRST_PER_KEY:
            unprocessed_df = unprocessed_df.drop(*_DELIVERY_ORDER)
        start_watermarks = [
            _get_watermark(last_merge),
            *((self.raw.version, cutoff) for cutoff in cutoffs[:-1]),
        ]
        return dict(
            zip(
                zip(start_watermarks, cutoffs),
                split_by_import_time(spark, unprocessed_df, cutoffs),
            )
        )

    def _unseen_imports(
        self, raw: Table, until: datetime, last_merge: Batch | None
    ) -> DataFrame:
        if last_merge is None:
            return self._imports(raw, until=until)
        version = last_merge.notes["raw_version"]
        new_batches_df = self._imports(
            raw, [batch for batch in raw.batches if batch.version > version], until
        )
        if _get_import_cutoff(last_merge) == until:
            return new_batches_df
        old_batches_df = self._imports(
            raw, [batch for batch in raw.batches if batch.version <= version], until
        )
        return new_batches_df.unionByName(
            old_batches_df.filter(
                F.col("_imported_at") >= time_literal(_get_import_cutoff(last_merge))
            )
        )

    @staticmethod
    def _imports(
        raw: Table,
        batches: Sequence[Batch] | None = None,
        until: datetime = datetime.max,
    ) -> DataFrame:
        df = raw.read(batches)
        return (
            df
            if until == datetime.max
            else df.filter(F.col("_imported_at") < time_literal(until))
        )


def _get_import_cutoff(batch: Batch) -> datetime:
    return datetime.fromisoformat(batch.notes["imported_before"])


def _get_watermark(batch: Batch | None) -> _Watermark:
    return (batch.notes["raw_version"], _get_import_cutoff(batch)) if batch else None


def _build_log_entry(result: MergeResult, period: Period) -> LogEntry:
    table = staging_table(result.entity)
    source = f"From {raw_table(result.entity)}"
    if result.status == SUCCESS:
        return LogEntry.success(
            MERGE_OPERATION, table, result.rows_inserted, source, period
        )
    return LogEntry.failure(
        MERGE_OPERATION, table, f"{source}: {result.message}", period
    )
