"""The warehouse: one folder that holds the raw, staging, report and system tables."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import create_local_df
from ledgerloom.sources.filesystem import (
    BINARY_FILE_SCHEMA,
    Folder,
    paths_to_glob,
    create_file_stream_reader,
    escape_glob,
)
from ledgerloom.sources.table import (
    METADATA_FILE,
    ROWS,
    ChangeSet,
    TableNotFoundError,
    Table,
)
from ledgerloom.sources.tables import Tables

# Metadata key set on a raw batch whose rows all share one `_imported_at` value.
IMPORTED_AT = "imported_at"
_TABLES_DIR = "tables"


class Warehouse(Tables):
    """Tables stored under `path`. No state is held in memory, so any session can reopen the warehouse.

    `clock` supplies the timestamps for load log steps and streaming writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: Callable[[], datetime] = datetime.now,
    ):
        self.spark = spark
        self.clock = clock
        self.folder = Folder(spark, path)
        self._tables = self.folder.subfolder(_TABLES_DIR)

    @property
    def path(self) -> str:
        return self.folder.path

    @property
    def exists(self) -> bool:
        return self._tables.exists()

    def table(self, name: str) -> Table:
        """Open a table, which need not exist yet. Names come from file names, so they are URL-encoded."""
        return Table(self.spark, name, self._tables.subfolder(quote(name, safe="")))

    def tables(self) -> list[Table]:
        """Return all stored tables, sorted by name in code-point order."""
        entries = self._tables.entries() if self.exists else []
        names = sorted(unquote(entry.name) for entry in entries if entry.is_folder)
        return [table for table in map(self.table, names) if table.exists]

    def names(self) -> list[str]:
        return [table.name for table in self.tables()]

    def has(self, name: str) -> bool:
        return self.table(name).exists

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def snapshot(self) -> "Snapshot":
        return Snapshot(self.spark, self.tables())

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream every row that a table has held, at least once: a rewrite emits its rows again.

        Data attached while the stream is running is picked up on the next restart.
        """
        table = self.table(name)
        if not table.exists:
            raise TableNotFoundError(f"There is no table {name}")
        reader = create_file_stream_reader(
            self.spark, table.schema, files_per_batch
        ).option("recursiveFileLookup", True)
        managed_df = reader.parquet(f"{escape_glob(table.folder.path)}/[0-9]*/{ROWS}")
        # Always use two sources, because the number of sources can't change for an existing checkpoint.
        attached_paths = [
            batch.location
            for batch in table.batches
            if table.path_of(batch) == batch.location
        ]
        return managed_df.union(
            reader.parquet(
                paths_to_glob(attached_paths or [table.folder.child("none")])
            )
        )

    def read_commits(
        self, table_pattern: str, loads_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the commits to tables matching `table_pattern`, where * is a wildcard. See `changes`.

        Each load is a single commit, so its rows are never split across micro-batches.
        """
        reader = create_file_stream_reader(
            self.spark, BINARY_FILE_SCHEMA, loads_per_batch
        ).format("binaryFile")
        table_glob = (
            f"{escape_glob(self._tables.path)}/{quote(table_pattern, safe='*')}"
        )
        return reader.load(f"{table_glob}/[0-9]*/{METADATA_FILE}").select("path")

    def changes(self, commits_df: DataFrame) -> dict[str, ChangeSet]:
        """Return the change set for each table in one micro-batch of `read_commits`."""
        commits_by_table = defaultdict(set)
        for (path,) in commits_df.collect():
            *_, table_dir, commit, _ = path.split("/")
            commits_by_table[unquote(table_dir)].add(commit)
        return {
            name: self.table(name).change(commits)
            for name, commits in commits_by_table.items()
        }

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is stored alongside the tables it tracks."""
        return self.folder.child(f"checkpoints/{quote(stream_name, safe='')}")


class Snapshot(Tables):
    """A point-in-time view of a warehouse's tables, for consistent reads."""

    def __init__(self, spark: SparkSession, tables: Iterable[Table]):
        self.spark = spark
        self._tables = {table.name: table for table in tables}
        self._frames: dict[str, DataFrame] = {}

    def names(self) -> list[str]:
        return list(self._tables)

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise TableNotFoundError(f"There is no table {name}")
        if name not in self._frames:
            self._frames[name] = self._tables[name].read()
        return self._frames[name]

    def recorded_rows(self, name: str) -> int | None:
        return self._tables[name].row_count if name in self._tables else None

    def import_sizes(self) -> DataFrame:
        """Return the row counts recorded at import time. Only other batches, such as rewrites, are scanned."""
        recorded_counts, tables_to_scan = [], []
        for table in map(self._tables.get, self.raw_names()):
            import_batches = [
                batch
                for batch in table.batches
                if batch.rows and IMPORTED_AT in batch.notes
            ]
            recorded_counts += [
                (
                    table.name,
                    datetime.fromisoformat(batch.notes[IMPORTED_AT]),
                    batch.rows,
                )
                for batch in import_batches
            ]
            if batches_to_scan := [
                batch for batch in table.batches if IMPORTED_AT not in batch.notes
            ]:
                tables_to_scan.append(table.only(batches_to_scan))
        scanned_df = Tables.import_sizes(Snapshot(self.spark, tables_to_scan))
        return scanned_df.union(
            create_local_df(self.spark, recorded_counts, scanned_df.schema)
        )
