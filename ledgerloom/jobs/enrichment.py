"""Append rows directly to staging, for data that doesn't arrive as CSV landing files."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import Entity, business_columns
from ledgerloom.functions.casts import conform_to_schema
from ledgerloom.functions.ids import parse_id_number
from ledgerloom.jobs.reporting import refresh_reports
from ledgerloom.jobs.staging import FAILED_CASTS, with_staging_lineage
from ledgerloom.plans.identifiers import assign_ids
from ledgerloom.plans.inventory import compare_staging_metrics, snapshot_staging_metrics
from ledgerloom.session import run_in_parallel, create_local_df
from ledgerloom.sources.warehouse import Warehouse

SOURCE = "enrichment"


def enrich_staging(
    warehouse: Warehouse, dfs_by_entity: Mapping[Entity, DataFrame], run_time: datetime
) -> DataFrame:
    """Append every input row with a new sequential ID, then refresh the reports.

    Bypasses raw, deduplication and the load log. Returns the change in staging metrics, with
    each table's `last_id`. The append is idempotent for a given `run_time`.
    """
    metrics_before = snapshot_staging_metrics(warehouse)

    def append_entity(entity: Entity) -> tuple[str, str | None]:
        return entity.staging_table, _append_with_new_ids(
            warehouse, entity, dfs_by_entity[entity], run_time
        )

    last_ids = run_in_parallel(warehouse.spark, append_entity, dfs_by_entity)
    refresh_reports(warehouse, run_time)
    diff_df = compare_staging_metrics(
        metrics_before, snapshot_staging_metrics(warehouse)
    )
    return diff_df.join(
        create_local_df(warehouse.spark, last_ids, "measure string, last_id string"),
        "measure",
        "left",
    )


def _append_with_new_ids(
    warehouse: Warehouse, entity: Entity, df: DataFrame, run_time: datetime
) -> str | None:
    """Append `df` to staging with new IDs and return the highest one, or None if `df` is empty."""
    if entity.id_format is None:
        raise ValueError(
            f"{entity.name} has no id format, so its rows can't be given new ids"
        )
    staging = warehouse.table(entity.staging_table)
    run_label = f"{SOURCE}/{run_time.isoformat()}"
    if not staging.batches_of(run_label):
        (key,) = entity.key
        types = {
            name: staging.types[name] for name in business_columns(staging.types)
        } or entity.columns
        keyed_df = assign_ids(
            df.drop(key), warehouse.staged_or_empty(entity), entity
        ).withColumnRenamed("new_id", key)
        typed_df = conform_to_schema(keyed_df, types, count_failures_as=FAILED_CASTS)
        last_id = F.max_by(key, parse_id_number(key, entity.id_format)).alias("last_id")
        staging.append(
            with_staging_lineage(typed_df, SOURCE, run_time),
            run_label,
            measures=[last_id],
        )
    return staging.batches_of(run_label)[0].notes["last_id"]
