"""Read interface for the bank's tables, independent of where they are stored."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import RAW_LINEAGE, RAW_PREFIX, TEXT, Entity
from ledgerloom.functions.casts import to_ddl_schema, conform_to_schema
from ledgerloom.operators.union import union_with_schema
from ledgerloom.session import create_local_df


class Tables(ABC):
    """Read access to tables by their warehouse names, such as rawLoans, stgLoans and _etl_log."""

    spark: SparkSession
    # False when reports are views that are computed on read.
    stores_reports = True

    @abstractmethod
    def names(self) -> list[str]:
        """Return all table names, sorted by code point."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema. Raises TableNotFoundError if it does not exist."""

    def has(self, name: str) -> bool:
        return name in self.names()

    def most_rows(self, name: str) -> int:
        """Return a cheap upper bound on a table's row count for job sizing, or 0 if the table is missing."""
        return self.read(name).count() if self.has(name) else 0

    def recorded_rows(self, name: str) -> int | None:
        """Return a table's exact row count if it is known without a scan, otherwise None."""
        return None

    def read_or_empty(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read a table conformed to `column_types`. A missing table reads as empty, and a missing column as null."""
        return (
            conform_to_schema(self.read(name), column_types)
            if self.has(name)
            else create_local_df(self.spark, [], to_ddl_schema(column_types))
        )

    def raw_names(self) -> list[str]:
        return [name for name in self.names() if name.startswith(RAW_PREFIX)]

    def raw(self, entity: Entity) -> DataFrame:
        """Read all raw rows with their lineage columns, conformed to the entity's schema."""
        return conform_to_schema(
            self.read(entity.raw_table), {**entity.columns, **RAW_LINEAGE}
        )

    def lineage(self) -> DataFrame:
        """Return the lineage columns of every raw row, with the source table name in `_table`."""
        lineage_dfs = [
            conform_to_schema(self.read(name), RAW_LINEAGE).withColumn(
                "_table", F.lit(name)
            )
            for name in self.raw_names()
        ]
        return union_with_schema(
            self.spark, lineage_dfs, to_ddl_schema({**RAW_LINEAGE, "_table": TEXT})
        )

    def import_sizes(self) -> DataFrame:
        """Return (_table, _imported_at, _rows), where `_rows` sums to the raw row count per table and import time."""
        return self.lineage().selectExpr("_table", "_imported_at", "1L AS _rows")

    def staged(self, entity: Entity) -> DataFrame:
        """Read the staging table, conformed to the entity's schema. Missing columns read as null."""
        return conform_to_schema(self.read(entity.staging_table), entity.columns)

    def staged_or_empty(self, entity: Entity) -> DataFrame:
        """Like `staged`, but return an empty DataFrame instead of raising if the staging table is missing."""
        return self.read_or_empty(entity.staging_table, entity.columns)
