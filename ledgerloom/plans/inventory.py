"""Warehouse inventory: tables, row counts and changes between loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import (
    ACCOUNTS,
    ARCHIVE_PREFIX,
    CORE_ENTITIES,
    RAW_LINEAGE,
    RAW_PREFIX,
    REPORT_PREFIX,
    STAGING_PREFIX,
    SYSTEM_PREFIX,
    Entity,
)
from ledgerloom.operators.merge import has_null_key
from ledgerloom.operators.union import union_all, union_with_schema
from ledgerloom.plans.reports import REPORTS
from ledgerloom.session import create_local_df
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.warehouse import Warehouse

LAYERS = {
    RAW_PREFIX: "Raw",
    STAGING_PREFIX: "Staging",
    REPORT_PREFIX: "Report",
    SYSTEM_PREFIX: "System",
}


def get_layer(table_name: str) -> str:
    return next(
        (layer for prefix, layer in LAYERS.items() if table_name.startswith(prefix)),
        "Other",
    )


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's layer, exact row count and layer totals, ordered by table name.

    Row counts are recorded at write time, so no data is scanned.
    """
    rows = [
        (table.name, get_layer(table.name), table.row_count)
        for table in warehouse.tables()
    ]
    counts = create_local_df(
        warehouse.spark, rows, "table_name string, layer string, row_count bigint"
    )
    layers = counts.groupBy("layer").agg(
        F.count("*").alias("layer_tables"), F.sum("row_count").alias("layer_rows")
    )
    return (
        counts.join(layers, "layer")
        .selectExpr(
            *counts.columns,
            "layer_tables",
            "layer_rows",
            f"{len(rows)}L AS total_tables",
        )
        .orderBy("table_name")
    )


def get_report_status(tables: Tables) -> DataFrame:
    """Return each existing report's row count and last refresh time (null for an empty report)."""
    agg_exprs = ("count(*) AS row_count", "max(updated_at) AS updated_at")
    report_names = [report.name for report in REPORTS if tables.has(report.name)]
    status_dfs = [
        tables.read(name).selectExpr(f"'{name}' AS report", *agg_exprs)
        for name in report_names
    ]
    return union_with_schema(
        tables.spark,
        status_dfs,
        "report string, row_count bigint, updated_at timestamp_ntz",
    )


def snapshot_staging_metrics(warehouse: Warehouse) -> DataFrame:
    """Snapshot the core staging tables' row counts and total_balance as (measure, value) rows.

    The result reflects the warehouse at call time, even if it is evaluated after later loads.
    """
    counts = [
        (entity.staging_table, warehouse.table(entity.staging_table).row_count)
        for entity in CORE_ENTITIES
    ]
    balance = warehouse.staged_or_empty(ACCOUNTS).selectExpr(
        "'total_balance'", "zeroifnull(sum(balance))"
    )
    return create_local_df(
        warehouse.spark, counts, "measure string, value bigint"
    ).union(balance)


def compare_staging_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two `snapshot_staging_metrics` results and compute the change in each metric."""
    return (
        before.withColumnRenamed("value", "value_before")
        .join(after.withColumnRenamed("value", "value_after"), "measure")
        .withColumn("change", F.expr("value_after - value_before"))
    )


def get_archive_status(tables: Tables) -> DataFrame:
    """Return archived and retained row counts per raw table, with the import times on either side of the cutoff."""
    raw_names = tables.raw_names()
    dfs = [
        create_local_df(
            tables.spark, [(name,) for name in raw_names], "table_name string"
        )
    ]
    for name in raw_names:
        for table, column in (
            (name, "kept_at"),
            (ARCHIVE_PREFIX + name.removeprefix(RAW_PREFIX), "archived_at"),
        ):
            if tables.has(table):
                import_times = tables.read(table).selectExpr(
                    f"_imported_at AS {column}"
                )
                dfs.append(import_times.withColumn("table_name", F.lit(name)))
    return (
        union_with_schema(
            tables.spark,
            dfs,
            "table_name string, archived_at timestamp_ntz, kept_at timestamp_ntz",
        )
        .groupBy("table_name")
        .agg(
            F.count("archived_at").alias("archived_rows"),
            F.count("kept_at").alias("kept_rows"),
            F.max("archived_at").alias("newest_archived"),
            F.min("kept_at").alias("oldest_kept"),
        )
    )


def get_file_row_counts(tables: Tables, entity: Entity, file_name: str) -> DataFrame:
    """Return one row of counts to validate a re-import: raw (total and from the file), staged (keyed and null-key)."""
    raw_counts = tables.read_or_empty(entity.raw_table, RAW_LINEAGE).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("_source_file") == file_name).alias("file_rows"),
    )
    is_null_key = has_null_key(entity.key)
    staged_counts = tables.staged_or_empty(entity).agg(
        F.count_if(~is_null_key).alias("staged_keyed_rows"),
        F.count_if(is_null_key).alias("staged_null_key_rows"),
    )
    counts = union_all([raw_counts, staged_counts])
    return counts.agg(
        F.lit(file_name).alias("file_name"),
        *(F.sum(name).alias(name) for name in counts.columns),
    )


def get_staged_key_history(
    tables: Tables, entity_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count staged rows by entity, key and load date. Key columns are cast to strings named key_1, key_2, etc."""
    key_aliases = [
        f"key_{i}" for i in range(1, max(map(len, entity_keys.values())) + 1)
    ]
    staged_dfs = [
        tables.read(STAGING_PREFIX + entity).select(
            F.lit(entity).alias("entity"),
            *(
                F.col(name).cast("string").alias(alias)
                for name, alias in zip(key_columns, key_aliases)
            ),
            F.to_date("_stg_loaded_at").alias("loaded_on"),
        )
        for entity, key_columns in entity_keys.items()
        if tables.has(STAGING_PREFIX + entity)
    ]
    schema = ", ".join(
        [
            "entity string",
            *(f"{alias} string" for alias in key_aliases),
            "loaded_on date",
        ]
    )
    staged_keys = union_with_schema(tables.spark, staged_dfs, schema)
    return staged_keys.groupBy(*staged_keys.columns).agg(
        F.count("*").alias("staged_rows")
    )
