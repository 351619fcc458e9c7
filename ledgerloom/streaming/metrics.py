"""Streaming updates to the daily import metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.entities import ARCHIVE_PREFIX, RAW_PREFIX, TIME
from ledgerloom.functions.casts import conform_to_schema, time_literal
from ledgerloom.operators.union import union_all
from ledgerloom.plans.reports import DAILY_METRICS_REPORT, aggregate_daily_imports
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.micro_batches import start_stream

_IMPORT_TIME_SCHEMA = {"_imported_at": TIME}


def track_daily_metrics(
    warehouse: Warehouse, every: str | None = None, loads_per_batch: int | None = None
) -> StreamingQuery:
    """Keep rptDailyMetrics up to date as raw tables are created or changed.

    A changed table's metrics are recomputed from the earliest affected date, which for a daily load is today.
    Late, attached and replaced rows therefore count once, on their import date. Archived rows are still counted.
    """

    def recompute_metrics(batch_df: DataFrame, _run_id: str) -> None:
        changes = warehouse.changes(batch_df)
        affected_df = _union_tagged_tables(
            (name, warehouse.table(name).read(sum(change_set, [])))
            for name, change_set in changes.items()
        )
        start_date = F.lit(
            affected_df.agg(F.min(F.to_date("_imported_at"))).first()[0]
        ).cast("date")
        current_df = _union_tagged_tables(
            (
                name,
                warehouse.read_or_empty(
                    prefix + name.removeprefix(RAW_PREFIX), _IMPORT_TIME_SCHEMA
                ),
            )
            for name in changes
            for prefix in (RAW_PREFIX, ARCHIVE_PREFIX)
        )
        metrics_df = aggregate_daily_imports(
            current_df.filter(F.col("_imported_at") >= start_date.cast(TIME))
        )
        metrics_df = metrics_df.withColumn(
            "updated_at", time_literal(warehouse.clock())
        )
        table = warehouse.table(DAILY_METRICS_REPORT.name)
        if table.exists:
            is_changed = F.col("metric_name").isin(
                [f"imported_{name}" for name in changes]
            )
            is_stale = is_changed & (F.col("metric_date") >= start_date)
            metrics_df = metrics_df.unionByName(
                table.read().filter(~is_stale.eqNullSafe(True))
            )
        table.replace(metrics_df)

    commits_df = warehouse.read_commits(f"{RAW_PREFIX}*", loads_per_batch)
    return start_stream(
        warehouse, "daily-metrics", commits_df, recompute_metrics, every
    )


def _union_tagged_tables(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return union_all(
        conform_to_schema(df, _IMPORT_TIME_SCHEMA).withColumn("_table", F.lit(name))
        for name, df in tables
    )
