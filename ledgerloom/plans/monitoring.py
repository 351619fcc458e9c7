"""Load monitoring queries on the ETL log and raw lineage metadata."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.entities import RAW_PREFIX, STAGING_PREFIX, Entity, staging_table
from ledgerloom.functions.casts import time_literal
from ledgerloom.operators.merge import has_null_key
from ledgerloom.operators.union import union_all
from ledgerloom.sources.tables import Tables

IMPORT_OPERATION = "csv_import"
MERGE_OPERATION = "raw_to_stg"

# 2^14 registers per sketch give a standard error below 1%.
_SKETCH_BITS = 14


def summarize_by_day(log_df: DataFrame) -> DataFrame:
    """Aggregate operation and row counts by start date and operation type, most recent date first."""
    return (
        log_df.groupBy(F.to_date("started_at").alias("log_date"), "operation")
        .agg(
            F.count("*").alias("operation_count"),
            F.sum("rows_affected").alias("total_rows"),
        )
        .orderBy(F.desc("log_date"), "operation")
    )


def get_latest_imports(log_df: DataFrame) -> DataFrame:
    """Return each table's latest import time and total rows imported, most recent first."""
    return (
        log_df.filter(F.col("operation") == IMPORT_OPERATION)
        .groupBy("table_name")
        .agg(
            F.max("completed_at").alias("last_import"),
            F.sum("rows_affected").alias("total_rows_imported"),
        )
        .orderBy(F.desc("last_import"), "table_name")
    )


def summarize_load_health(log_df: DataFrame) -> DataFrame:
    """Summarize each table's load steps, failures, longest step duration and whether its latest step by ID failed."""
    is_failed = F.col("status").eqNullSafe("failed") | F.col("operation").endswith(
        "_failed"
    )
    return (
        log_df.groupBy("table_name")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(is_failed).alias("failures"),
            F.max(F.when(is_failed, F.col("started_at"))).alias("last_failure"),
            F.expr("bigint(max(completed_at - started_at)) AS longest_seconds"),
            F.max_by(is_failed, "id").alias("is_failing"),
        )
        .orderBy(F.desc("is_failing"), F.desc("failures"), "table_name")
    )


def build_audit_trail(log_df: DataFrame) -> DataFrame:
    """Return each logged step with its `source`: the file name parsed from the message, or the merged raw table."""
    file_name = F.regexp_extract(
        "message", r"(?s)\A(?:Imported from|Rejected) (.*?\.csv)(?:: |\z)", 1
    )
    raw_table = F.concat(
        F.lit(RAW_PREFIX), F.substr("table_name", F.lit(len(STAGING_PREFIX) + 1))
    )
    source = (
        F.when(F.col("operation").startswith(IMPORT_OPERATION), file_name)
        .otherwise(raw_table)
        .alias("source")
    )
    steps = log_df.select(
        "id",
        "operation",
        "table_name",
        source,
        "rows_affected",
        "status",
        "started_at",
        "completed_at",
    )
    return steps.orderBy("id")


def get_log_tail(log_df: DataFrame, limit: int) -> DataFrame:
    return log_df.orderBy(F.desc("id")).limit(limit)


def derive_log_entries(tables: Tables, staged_at: datetime) -> DataFrame:
    """Derive log entries without IDs: one per import in raw lineage and one merge per non-empty staging table."""
    import_entries = (
        tables.lineage()
        .groupBy("_table", "_source_file", "_imported_at")
        .agg(F.count("*").alias("rows_affected"))
        .selectExpr(
            f"'{IMPORT_OPERATION}' AS operation",
            "_table AS table_name",
            "rows_affected",
            "concat('Imported from ', _source_file) AS message",
            "_imported_at AS started_at",
        )
    )
    staging_to_raw = {
        staging_table(name.removeprefix(RAW_PREFIX)): name
        for name in tables.raw_names()
    }
    merge_entries = [
        tables.read(staging_name).agg(
            F.lit(MERGE_OPERATION).alias("operation"),
            F.lit(staging_name).alias("table_name"),
            F.count("*").alias("rows_affected"),
            F.lit(f"From {raw_name}").alias("message"),
            time_literal(staged_at).alias("started_at"),
        )
        for staging_name, raw_name in staging_to_raw.items()
        if tables.has(staging_name)
    ]
    return (
        union_all([import_entries, *merge_entries])
        .filter("rows_affected > 0")
        .selectExpr("*", "'success' AS status", "started_at AS completed_at")
    )


def compute_file_lateness(lineage: DataFrame) -> DataFrame:
    """Compute each file's import count and the delay in days between its file date and first import.

    days_late is null if the file name does not contain a valid date.
    """
    has_date = F.col("file_date").rlike(r"\A(?!0000)[0-9]{8}\z")
    parsed_date = F.when(
        has_date,
        F.regexp_replace("file_date", "(....)(..)(..)", "$1-$2-$3").try_cast("date"),
    )
    return (
        lineage.withColumnsRenamed(
            {
                "_table": "table_name",
                "_source_file": "source_file",
                "_file_date": "file_date",
            }
        )
        .groupBy("table_name", "source_file", "file_date")
        .agg(
            F.min("_imported_at").alias("first_imported_at"),
            F.countDistinct("_imported_at").alias("import_count"),
            F.count("*").alias("row_count"),
        )
        .withColumn(
            "days_late", F.datediff(F.to_date("first_imported_at"), parsed_date)
        )
    )


def estimate_distinct_key_growth(
    tables: Tables, entities: Sequence[Entity]
) -> DataFrame:
    """Estimate daily and cumulative distinct key counts per raw table, excluding keys that contain a null.

    One HyperLogLog sketch is built per table and import date; cumulative counts merge the daily sketches.
    """
    hashed_keys = union_all(
        tables.raw(entity).select(
            F.lit(entity.raw_table).alias("table_name"),
            F.to_date("_imported_at").alias("import_date"),
            F.when(~has_null_key(entity.key), F.xxhash64(*entity.key)).alias("key"),
        )
        for entity in entities
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("import_date")
    return (
        hashed_keys.groupBy("table_name", "import_date")
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("key", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("day_keys", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "keys_to_date",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )
