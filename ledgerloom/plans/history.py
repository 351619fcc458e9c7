"""Slowly changing dimension (SCD Type 2) history built from the raw layer's audit trail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.entities import Entity
from ledgerloom.operators.merge import has_null_key


def build_snapshots(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate by key and import time (`valid_from`), preferring the latest file, then the highest column values."""
    latest_record = F.max(
        F.struct("_file_date", "_source_file", *entity.columns)
    ).alias("last")
    return (
        raw_df.filter(~has_null_key(entity.key))
        .groupBy(*entity.key, F.col("_imported_at").alias("valid_from"))
        .agg(latest_record)
        .select(*(f"last.{name}" for name in entity.columns), "valid_from")
    )


def build_scd2_versions(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Drop unchanged snapshots, then add a 1-based `version` and a `valid_to` taken from the next version.

    Each key has at most one snapshot per import, so window partitions stay small.
    """
    window = Window.partitionBy(*entity.key).orderBy("valid_from")
    record = F.struct(*entity.columns)
    changes = snapshots.withColumn(
        "repeats", F.lag(record).over(window).eqNullSafe(record)
    ).filter("NOT repeats")
    return changes.select(
        *entity.columns,
        F.row_number().over(window).alias("version"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )
