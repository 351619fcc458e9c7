"""Streaming ingestion from the landing folder: each file is validated, imported and staged exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.entities import (
    DEFAULT_KEYS,
    RAW_PREFIX,
    STAGING_PREFIX,
    MergeKeys,
    business_columns,
)
from ledgerloom.functions.casts import quoted
from ledgerloom.jobs.importing import (
    IMPORTED,
    RESULT_SCHEMA,
    import_drops,
    build_import_report,
)
from ledgerloom.jobs.loading import LoadSettings
from ledgerloom.jobs.staging import StagingRun, stage_tables
from ledgerloom.operators.merge import has_null_key
from ledgerloom.operators.union import union_with_schema
from ledgerloom.session import create_local_df
from ledgerloom.sources.filesystem import (
    BINARY_FILE_SCHEMA,
    Folder,
    create_file_stream_reader,
    is_hidden,
    escape_glob,
)
from ledgerloom.sources.landing import (
    SUFFIX,
    LandingFile,
    archive_landing_files,
    list_landing_files,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.micro_batches import start_stream

FILES_TABLE = "_etl_files"


def watch_landing(
    warehouse: Warehouse,
    settings: LoadSettings,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load new landing files, ordered by arrival date and then name, and record each in _etl_files.

    Each file name is processed only once, so a corrected file needs a re-import. Files must arrive atomically:
    write under a temporary name, then rename. If `settings.archive` is set, files are moved there once recorded.
    """
    landing_path = Folder(warehouse.spark, settings.landing).path
    # A replayed batch may reference files that have since been archived.
    reader = create_file_stream_reader(
        warehouse.spark, BINARY_FILE_SCHEMA, files_per_batch
    ).option("ignoreMissingFiles", True)
    # The stream carries only file names. The contents are read in input splits, as in any other import.
    file_name_col = F.split_part("path", F.lit("/"), F.lit(landing_path.count("/") + 2))
    file_names_df = reader.load(
        f"{escape_glob(landing_path)}/*{SUFFIX}", "binaryFile"
    ).select(file_name_col)

    def load_batch(batch_df: DataFrame, run_id: str) -> None:
        discovered_names = {name for (name,) in batch_df.distinct().collect()}
        files = _select_due_files(
            _list_unloaded_files(warehouse, landing_path), discovered_names
        )
        if files:
            run = StagingRun(warehouse.clock(), id=run_id)
            results = import_drops(warehouse, files, run.time, settings.csv, run_id)
            entities = {
                file.entity
                for file, result in zip(files, results)
                if result.outcome == IMPORTED
            }
            stage_tables(warehouse, [run], settings.keys, settings.policy, entities)
            warehouse.table(FILES_TABLE).append(
                build_import_report(warehouse.spark, results).coalesce(1), run_id
            )
            if settings.archive:
                archive_landing_files(
                    warehouse.spark, files, settings.archive, run.time.date()
                )

    return start_stream(warehouse, "landing", file_names_df, load_batch, every)


def compute_ingest_totals(
    warehouse: Warehouse, merge_keys: MergeKeys = DEFAULT_KEYS
) -> DataFrame:
    """Count imported files, rejected files, raw rows and staged keys for each entity the stream has processed.

    staged_keys counts distinct keys with no null column, or distinct rows if the entity has no key.
    """
    file_totals_df = (
        _read_loaded_files(warehouse)
        .groupBy(F.substr("table_name", F.lit(len(RAW_PREFIX) + 1)).alias("entity"))
        .agg(
            F.count_if(F.col("outcome") == IMPORTED).alias("files_imported"),
            F.count_if(F.col("outcome") != IMPORTED).alias("files_rejected"),
            F.sum("rows_imported").alias("raw_rows"),
        )
    )
    key_dfs = [
        _keys_as_text(warehouse, name, merge_keys)
        for name in warehouse.names()
        if name.startswith(STAGING_PREFIX)
    ]
    key_counts_df = (
        union_with_schema(warehouse.spark, key_dfs, "entity string, key array<string>")
        .groupBy("entity")
        .agg(F.countDistinct("key").alias("staged_keys"))
    )
    return file_totals_df.join(key_counts_df, "entity", "left").fillna(
        {"staged_keys": 0}
    )


def _keys_as_text(
    warehouse: Warehouse, table_name: str, merge_keys: MergeKeys
) -> DataFrame:
    entity = table_name.removeprefix(STAGING_PREFIX)
    df = warehouse.read(table_name)
    key_columns = merge_keys.get(entity, ())
    values_sql = ", ".join(
        f"string({quoted(name)})"
        for name in key_columns or business_columns(df.columns)
    )
    return df.filter(~has_null_key(key_columns)).select(
        F.lit(entity).alias("entity"), F.expr(f"array({values_sql}) AS key")
    )


def _read_loaded_files(warehouse: Warehouse) -> DataFrame:
    table = warehouse.table(FILES_TABLE)
    return (
        table.read()
        if table.exists
        else create_local_df(warehouse.spark, [], RESULT_SCHEMA)
    )


def _list_unloaded_files(warehouse: Warehouse, landing_path: str) -> list[LandingFile]:
    files_by_name = {
        file.name: file for file in list_landing_files(warehouse.spark, landing_path)
    }
    file_names_df = create_local_df(
        warehouse.spark, [(name,) for name in files_by_name], "file_name string"
    )
    return [
        files_by_name[name]
        for (name,) in file_names_df.join(
            _read_loaded_files(warehouse), "file_name", "left_anti"
        ).collect()
    ]


def _select_due_files(
    pending_files: Sequence[LandingFile], discovered_names: set[str]
) -> list[LandingFile]:
    """Return the discovered files and all that sort before them, so load order is independent of batch size.

    Spark emits no row for an empty or hidden file, so those are always included.
    """
    sorted_files = sorted(
        pending_files, key=lambda file: (file.arrived_at.date(), file.name)
    )
    last_index = max(
        (
            index
            for index, file in enumerate(sorted_files)
            if file.name in discovered_names
        ),
        default=-1,
    )
    return [
        file
        for index, file in enumerate(sorted_files)
        if index <= last_index or not file.size or is_hidden(file.name)
    ]
