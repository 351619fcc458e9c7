"""Read a folder of Parquet extracts of the raw tables through the same interface as a loaded warehouse."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.entities import (
    ENTITIES,
    LOG_SCHEMA,
    LOG_TABLE,
    RAW_LINEAGE,
    Entity,
    file_stem,
)
from ledgerloom.functions.casts import to_ddl_schema
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.filesystem import Folder, escape_glob
from ledgerloom.sources.table import TableNotFoundError
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.warehouse import Warehouse


class Extracts(Tables):
    """Files such as raw_loans.parquet (typed columns plus lineage) and etl_log.parquet. Read-only.

    A staging table is a view: the distinct business rows, as a first staging run leaves them.
    """

    stores_reports = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._stored: dict[str, tuple[str, str]] = {}
        self._views: dict[str, Callable[[], DataFrame]] = {}

        existing_files = {entry.name for entry in self._folder.entries()}
        if "etl_log.parquet" in existing_files:
            self._stored[LOG_TABLE] = (
                self._folder.child("etl_log.parquet"),
                LOG_SCHEMA,
            )
        for entity in ENTITIES.values():
            file_name = f"raw_{file_stem(entity.name)}.parquet"
            if file_name in existing_files:
                schema = to_ddl_schema({**entity.columns, **RAW_LINEAGE})
                self._stored[entity.raw_table] = (self._folder.child(file_name), schema)
                self.add_view(
                    entity.staging_table, partial(self._distinct_rows, entity)
                )
        if not self._stored:
            raise FileNotFoundError(
                f"{self._folder.path} holds no extracts, such as raw_loans.parquet"
            )

    def add_view(self, name: str, build: Callable[[], DataFrame]) -> None:
        self._views[name] = build

    def names(self) -> list[str]:
        return sorted([*self._stored, *self._views])

    def read(self, name: str) -> DataFrame:
        if name in self._views:
            return self._views[name]()
        path, schema = self._locate(name)
        return self.spark.read.schema(schema).parquet(escape_glob(path))

    def most_rows(self, name: str) -> int:
        staging_to_raw = {
            entity.staging_table: entity.raw_table for entity in ENTITIES.values()
        }
        return super().most_rows(staging_to_raw.get(name, name))

    def attach_to(self, warehouse: Warehouse, table_names: Iterable[str]) -> None:
        """Register extracts as the initial data of warehouse tables, without copying or modifying them."""

        def attach_extract(name: str) -> None:
            path, schema = self._locate(name)
            warehouse.table(name).attach(path, StructType.fromDDL(schema))

        run_in_parallel(self.spark, attach_extract, table_names)

    def _locate(self, name: str) -> tuple[str, str]:
        if name not in self._stored:
            raise TableNotFoundError(f"{self._folder.path} has no extract for {name}")
        return self._stored[name]

    def _distinct_rows(self, entity: Entity) -> DataFrame:
        return self.read(entity.raw_table).drop(*RAW_LINEAGE).distinct()
