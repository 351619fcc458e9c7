"""Export staging tables as CSV."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import CUSTOMERS, Entity
from ledgerloom.functions.casts import cast_decimals_to_double
from ledgerloom.queries.common import BUSINESS_DAY, staged
from ledgerloom.sources.csv_export import export_csv, read_export
from ledgerloom.sources.scratch import new_scratch_path


def export_dated_csv(
    spark: SparkSession,
    path: str,
    folder: str | None = None,
    entity: Entity = CUSTOMERS,
    day: date = BUSINESS_DAY,
) -> DataFrame:
    """Export a staging table as a date-stamped CSV in `folder` and return the rows read back from it."""
    export_path = export_csv(
        *staged(spark, path, entity),
        folder or new_scratch_path(spark, "export"),
        entity.name,
        day
    )
    return cast_decimals_to_double(read_export(spark, export_path, entity.columns))
