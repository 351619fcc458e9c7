"""A versioned warehouse table, stored as one Parquet folder per load.

    stgLoans/00000001/rows/part-*.parquet
    stgLoans/00000002/rows/part-*.parquet
    stgLoans/00000002/table.json                     metadata: the schema and the folders that make up the table
    rawLoans/00000007/rows/_part=0/part-*.parquet    a partitioned load: each partition is a separate batch

Each load is written to a hidden folder and committed by renaming it, so a job that fails midway leaves
the table unchanged. Committed folders are never modified or deleted, which keeps running queries valid.
If two writers commit the same version, only one rename wins and the other writer gets ConcurrentWriteError.
"""

import copy
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ledgerloom.session import create_local_df
from ledgerloom.sources.filesystem import Folder, escape_glob
from ledgerloom.sources.scratch import write_with_metrics

APPEND = "append"
REWRITE = "rewrite"
ROWS = "rows"
METADATA_FILE = "table.json"
INDEX_PREFIX = "keys-"
# approx_top_k counts are exact as long as it tracks more items than there are distinct values.
_MAX_PARTS = 1_000_000


class TableNotFoundError(LookupError):
    """Raised when reading a table that has not been created."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to a table since it was opened."""


@dataclass(frozen=True)
class Batch:
    """Metadata for the rows of one load. `run` and `notes` let a restarted job detect work it already committed."""

    version: int
    kind: str
    location: str
    rows: int
    run: str = ""
    notes: Mapping = field(default_factory=dict)

    def labelled(self, run_id: str, notes: Mapping | None) -> "Batch":
        return Batch(
            self.version,
            self.kind,
            self.location,
            self.rows,
            run_id,
            {**(notes or {}), **self.notes},
        )


class ChangeSet(NamedTuple):
    """The batches that a set of commits added as new rows, and those that it rewrote or removed."""

    added: list[Batch]
    removed: list[Batch]


class Table:
    """A snapshot of a table taken when it was opened, plus any changes committed through this instance."""

    def __init__(self, spark: SparkSession, name: str, folder: Folder):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.version = 0
        self.schema = StructType()
        self.batches: list[Batch] = []
        self._latest = self._find_latest()
        if self._latest:
            metadata = self._describe(self._latest)
            self.version = metadata["version"]
            self.schema = StructType.fromJson(metadata["schema"])
            self.batches = [Batch(**batch) for batch in metadata["batches"]]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return {column.name: column.dataType.simpleString() for column in self.schema}

    @property
    def row_count(self) -> int:
        return sum(batch.rows for batch in self.batches)

    def in_session(self, spark: SparkSession) -> "Table":
        """Return the same snapshot bound to another session, for reading with that session's settings."""
        table = copy.copy(self)
        table.spark = spark
        return table

    def only(self, batches: Sequence[Batch]) -> "Table":
        """Return a copy of this snapshot that reads only the given batches."""
        table = copy.copy(self)
        table.batches = list(batches)
        return table

    def batches_of(self, run_id: str) -> list[Batch]:
        return [batch for batch in self.batches if batch.run == run_id]

    def path_of(self, batch: Batch) -> str:
        is_external = ":" in batch.location
        return batch.location if is_external else self.folder.child(batch.location)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the whole table or the given batches. Columns added after a batch was written are read as null."""
        if not self.exists:
            raise TableNotFoundError(f"There is no table {self.name}")
        selected_batches = self.batches if batches is None else batches
        paths = [
            escape_glob(self.path_of(batch)) for batch in selected_batches if batch.rows
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def batches_where(self, condition: Column) -> list[Batch]:
        """Return the batches that contain a row matching `condition`, scanning only the columns it references."""
        files = (
            self.read()
            .filter(condition)
            .select(F.input_file_name())
            .distinct()
            .collect()
        )
        paths = [PurePosixPath(unquote(uri)) for (uri,) in files]
        matched_locations = {
            location for path in paths for location in (path, *path.parents)
        }
        return [
            batch
            for batch in self.batches
            if PurePosixPath(self.path_of(batch)) in matched_locations
        ]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._commit(new_pending_name(), schema, [])

    def append(
        self,
        df: DataFrame,
        run_id: str = "",
        notes: Mapping | None = None,
        measures: Sequence[Column] = (),
    ) -> Batch:
        """Append rows, creating the table if needed. The observed `measures` are stored in the batch's notes."""
        pending_dir, batches = self._write(self._fitting(df), APPEND, None, measures)
        batch = batches[None].labelled(run_id, notes)
        self._commit(
            pending_dir,
            self.schema if self.exists else df.schema,
            [*self.batches, batch],
        )
        return batch

    def append_parts(
        self, df: DataFrame, run_id: str, batch_index: Column, notes: Sequence[Mapping]
    ) -> None:
        """Append one batch per entry of `notes` in a single commit. `batch_index` maps each row to its entry."""
        pending_dir, written = self._write(self._fitting(df), APPEND, batch_index)
        empty = Batch(self.version + 1, APPEND, f"{self._next_folder()}/none", 0)
        batches = [
            written.get(str(i), empty).labelled(run_id, batch_notes)
            for i, batch_notes in enumerate(notes)
        ]
        self._commit(
            pending_dir,
            self.schema if self.exists else df.schema,
            [*self.batches, *batches],
        )

    def replace(
        self,
        df: DataFrame,
        batches: Sequence[Batch] | None = None,
        parts: Column | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the whole table or the given batches with `df`, which may be derived from this table.

        If `parts` is given (e.g. a date), each partition value becomes a batch that can be replaced independently.
        """
        retained = (
            []
            if batches is None
            else [batch for batch in self.batches if batch not in batches]
        )
        pending_dir, written = self._write(df, REWRITE, parts)
        # Record a batch even when there are no rows, so later merges can detect that the raw table changed.
        new_batches = written.values() or [
            Batch(self.version + 1, REWRITE, f"{self._next_folder()}/none", 0)
        ]
        # Rewritten batches hold older rows, so list them first to keep the latest load last.
        rewritten = [batch.labelled("", notes) for batch in new_batches]
        self._commit(
            pending_dir, self.schema if retained else df.schema, [*rewritten, *retained]
        )

    def attach(self, path: str, schema: StructType) -> Batch:
        """Register existing Parquet data as an external batch. The data is never copied or modified."""
        location = Folder(self.spark, path).path
        row_count = (
            self.spark.read.schema(schema).parquet(escape_glob(location)).count()
        )
        batch = Batch(self.version + 1, APPEND, location, row_count)
        self._commit(
            new_pending_name(),
            self.schema if self.exists else schema,
            [*self.batches, batch],
        )
        return batch

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column without rewriting any data. Does nothing if the column already exists (case-insensitive)."""
        if name.lower() not in (column.lower() for column in self.schema.names):
            new_schema = StructType([*self.schema, StructField(name, data_type)])
            self._commit(new_pending_name(), new_schema, self.batches)

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned folders, safe to delete once streams have caught up and no job is running."""
        in_use = {
            self._latest,
            *(batch.location.partition("/")[0] for batch in self.batches),
        }
        names = [
            entry.name
            for entry in self.folder.entries()
            if not entry.name.startswith(INDEX_PREFIX)
        ]
        return [self.folder.child(name) for name in names if name not in in_use]

    def change(self, commits: Collection[str]) -> ChangeSet:
        """Return the changes made by `commits`, diffing each against the closest earlier commit that still exists."""
        names = [entry.name for entry in self.folder.entries() if entry.name.isdigit()]
        changes = ChangeSet([], [])
        for previous, current in pairwise([None, *names]):
            if current in commits:
                before, after = (
                    self._describe(commit)["batches"] if commit else []
                    for commit in (previous, current)
                )
                new_batches = [
                    Batch(**batch)
                    for batch in after
                    if batch["version"] > int(previous or 0)
                ]
                is_consecutive = (
                    int(current) == int(previous or 0) + 1 and previous is not None
                )
                changes.added.extend(
                    batch
                    for batch in new_batches
                    if batch.kind == APPEND or not is_consecutive
                )
                active_locations = {batch["location"] for batch in after}
                changes.removed.extend(
                    Batch(**batch)
                    for batch in before
                    if batch["location"] not in active_locations
                )
        return changes

    def _fitting(self, df: DataFrame) -> DataFrame:
        mismatched_columns = [
            name for name, data_type in df.dtypes if self.types.get(name) != data_type
        ]
        if self.exists and mismatched_columns:
            raise ValueError(
                f"{self.name} has no column of the name and type of {', '.join(mismatched_columns)}"
            )
        return df

    def _write(
        self,
        df: DataFrame,
        kind: str,
        parts: Column | None,
        measures: Sequence[Column] = (),
    ) -> tuple[str, dict[str | None, Batch]]:
        """Write `df` to a hidden folder, counting rows. Return its name and the uncommitted batches by partition."""
        pending_dir = new_pending_name()
        location = f"{self._next_folder()}/{ROWS}"
        path = self.folder.child(f"{pending_dir}/{ROWS}")
        if parts is None:
            metrics = write_with_metrics(df, path, *measures)
            return pending_dir, {
                None: Batch(
                    self.version + 1, kind, location, metrics.pop("rows"), notes=metrics
                )
            }
        counts_expr = F.expr(
            f"to_json(approx_top_k(_part, {_MAX_PARTS}, {_MAX_PARTS})) AS sizes"
        )
        output_df = df.withColumn(
            "_part", F.coalesce(parts.cast("string"), F.lit("none"))
        )
        counts = json.loads(
            write_with_metrics(output_df, path, counts_expr, partition_by="_part")[
                "sizes"
            ]
            or "[]"
        )
        return pending_dir, {
            partition: Batch(
                self.version + 1, kind, f"{location}/_part={partition}", row_count
            )
            for partition, row_count in sorted(
                (entry["item"], entry["count"]) for entry in counts
            )
        }

    def _commit(
        self, pending_dir: str, schema: StructType, batches: list[Batch]
    ) -> None:
        schema = schema.toNullable()
        version_dir = self._next_folder()
        metadata = {
            "version": self.version + 1,
            "writer": pending_dir,
            "schema": schema.jsonValue(),
            "batches": [asdict(batch) for batch in batches],
        }
        self.folder.write_text(f"{pending_dir}/{METADATA_FILE}", json.dumps(metadata))
        if self._find_latest() == self._latest:
            # If two writers race past this check, the second writer's folder ends up hidden inside the first's.
            with suppress(FileExistsError):
                self.folder.move(pending_dir, self.folder.child(version_dir))
        if (
            not self.folder.exists(version_dir)
            or self._describe(version_dir)["writer"] != pending_dir
        ):
            raise ConcurrentWriteError(
                f"{self.name} changed after version {self.version} was opened"
            )
        self._latest, self.version, self.schema, self.batches = (
            version_dir,
            self.version + 1,
            schema,
            batches,
        )

    def _describe(self, commit: str) -> dict:
        return json.loads(self.folder.read_text(f"{commit}/{METADATA_FILE}"))

    def _next_folder(self) -> str:
        return f"{self.version + 1:08d}"

    def _find_latest(self) -> str | None:
        return self.folder.last_match("[0-9]*")


def new_pending_name() -> str:
    return f"_pending-{uuid.uuid4().hex}"
