"""Validate a landing folder against a live warehouse without modifying either."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import DEFAULT_KEYS, RAW_PREFIX, TEXT, MergeKeys, staging_table
from ledgerloom.functions.casts import conform_to_schema, quoted
from ledgerloom.jobs.importing import validate_drops
from ledgerloom.jobs.staging import resolve_staging_types
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.merge import has_null_key
from ledgerloom.operators.union import union_with_schema
from ledgerloom.session import create_local_df
from ledgerloom.sources.csv_reader import CsvOptions
from ledgerloom.sources.landing import list_landing_files
from ledgerloom.sources.warehouse import Warehouse

WOULD_LOAD = "would_load"
_KEY_COUNTS = {
    "null_key_rows": "key IS NULL",
    "known_key_rows": "is_staged",
    "new_key_rows": "key IS NOT NULL AND is_staged IS NULL",
}


def dry_run(
    warehouse: Warehouse,
    landing: str,
    keys: MergeKeys = DEFAULT_KEYS,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Report each landing file's expected outcome, any rejection reason, and row counts by null, staged or new key.

    Staging would skip the `known_key_rows`. All counts are 0 for a rejected file. The key counts are
    null if the entity has no merge key or its table is missing a key column.
    """
    files = list_landing_files(warehouse.spark, landing)
    plan = validate_drops(warehouse, files, options)
    spark = plan.delivery.spark
    incoming_dfs = []
    staged_dfs = []
    keyed_tables = set()
    for table, accepted_files in plan.accepted.items():
        entity = table.removeprefix(RAW_PREFIX)
        columns = plan.columns[table]
        types = resolve_staging_types(
            warehouse.table(table).types or dict.fromkeys(columns, TEXT), entity
        )
        key_columns = keys.get(entity, ())
        key_types = (
            {name: types[name] for name in key_columns}
            if set(key_columns) <= set(columns)
            else {}
        )
        incoming_dfs.append(
            _with_join_key(
                plan.delivery.rows(accepted_files, columns), table, key_types
            )
        )
        if key_types:
            keyed_tables.add(table)
            staged_dfs.append(
                _with_join_key(
                    warehouse.read_or_empty(staging_table(entity), key_types),
                    table,
                    key_types,
                )
            )

    schema = "table_name string, file_name string, key array<string>"
    staged_keys_df = (
        union_with_schema(spark, staged_dfs, schema)
        .selectExpr("table_name", "key", "true AS is_staged")
        .distinct()
    )
    counts_df = (
        skew_join(
            union_with_schema(spark, incoming_dfs, schema),
            staged_keys_df,
            ["table_name", "key"],
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.expr(predicate)).alias(name)
                for name, predicate in _KEY_COUNTS.items()
            ),
        )
    )
    outcomes = [
        (
            (file.name, file.table_name, rejection.outcome, rejection.message, True)
            if (rejection := plan.rejections.get(file))
            else (
                file.name,
                file.table_name,
                WOULD_LOAD,
                "",
                file.table_name in keyed_tables,
            )
        )
        for file in files
    ]
    schema = "file_name string, table_name string, outcome string, message string, counts_keys boolean"
    key_count_exprs = (
        f"if(counts_keys, zeroifnull({name}), NULL) AS {name}" for name in _KEY_COUNTS
    )
    return (
        create_local_df(spark, outcomes, schema)
        .join(counts_df, "file_name", "left")
        .selectExpr(
            "file_name",
            "table_name",
            "outcome",
            "zeroifnull(row_count) AS row_count",
            *key_count_exprs,
            "message",
        )
        .orderBy("file_name")
    )


def _with_join_key(
    df: DataFrame, table: str, key_types: Mapping[str, str]
) -> DataFrame:
    """Cast each row's typed key to a string array so all tables share one join. The key is null if any part is."""
    key_array = F.array(*(F.col(quoted(name)).cast(TEXT) for name in key_types)).cast(
        "array<string>"
    )
    return conform_to_schema(df, {**key_types, "_source_file": TEXT}).select(
        F.lit(table).alias("table_name"),
        F.col("_source_file").alias("file_name"),
        F.when(~has_null_key(key_types), key_array).alias("key"),
    )
