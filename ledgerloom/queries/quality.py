"""Data quality checks and load monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import ACCOUNTS, CUSTOMERS, ENTITIES, LOANS, LOG_TABLE
from ledgerloom.functions.casts import cast_decimals_to_double
from ledgerloom.plans import monitoring, quality
from ledgerloom.queries.common import open_tables, raw


def raw_duplicate_records(spark: SparkSession, path: str) -> DataFrame:
    """Find duplicate raw customer records by id, name and email."""
    return quality.find_duplicates(
        *raw(spark, path, CUSTOMERS),
        ["customer_id", "name", "email"],
        "duplicate_count"
    )


def raw_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Find duplicate customer ids in the raw table, regardless of the other columns."""
    return quality.find_duplicates(
        *raw(spark, path, CUSTOMERS), CUSTOMERS.key, "row_count"
    )


def raw_vs_stg_counts(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile raw and staging counts for customers, accounts and loans to show how many duplicates were dropped."""
    return quality.reconcile_counts(
        open_tables(spark, path), [CUSTOMERS, ACCOUNTS, LOANS]
    )


def staging_key_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Summarize duplicate and missing keys per staging table to help diagnose duplicate rows."""
    tables = open_tables(spark, path)
    return quality.summarize_key_conflicts(
        tables,
        [entity for entity in ENTITIES.values() if tables.has(entity.staging_table)],
    )


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    """Count orphaned staging rows per foreign key. Loads don't enforce referential integrity."""
    return quality.count_orphan_references(open_tables(spark, path))


def stg_ignored_updates(spark: SparkSession, path: str) -> DataFrame:
    """Find account updates in the raw table that the daily insert-only staging load ignores."""
    return cast_decimals_to_double(
        quality.find_ignored_updates(*raw(spark, path, ACCOUNTS), "account_id")
    )


def customer_duplicate_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Cluster customer ids that belong to the same person, which key-based deduplication can't detect."""
    return quality.cluster_duplicate_customers(*raw(spark, path, CUSTOMERS))


def late_file_report(spark: SparkSession, path: str) -> DataFrame:
    """List all imported files, flagging late-arriving, redelivered and undated ones."""
    return monitoring.compute_file_lateness(open_tables(spark, path).lineage())


def approx_distinct_keys(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily and cumulative distinct keys per raw table as a cheap check on duplication and growth."""
    tables = open_tables(spark, path)
    imported_entities = [
        entity for entity in ENTITIES.values() if tables.has(entity.raw_table)
    ]
    return monitoring.estimate_distinct_key_growth(tables, imported_entities)


def etl_log_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """Summarize load steps and row counts by day and operation type."""
    return monitoring.summarize_by_day(open_tables(spark, path).read(LOG_TABLE))


def latest_imports_by_table(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest import time and total imported row count for each table."""
    return monitoring.get_latest_imports(open_tables(spark, path).read(LOG_TABLE))


def load_health(spark: SparkSession, path: str) -> DataFrame:
    """Summarize load failures and durations per table, listing currently failing tables first."""
    return monitoring.summarize_load_health(open_tables(spark, path).read(LOG_TABLE))


def etl_log_tail(spark: SparkSession, path: str, limit: int = 20) -> DataFrame:
    """Return the latest ETL log entries by id."""
    return monitoring.get_log_tail(open_tables(spark, path).read(LOG_TABLE), limit)
