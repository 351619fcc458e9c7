"""List, route, inspect and archive the files in the landing folder.

A landing file is a file named {base}_{YYYYMMDD}.csv, or a completed folder of CSV part files with such a name.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.entities import ENTITIES, RAW_PREFIX, business_columns, raw_table
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.ranking import add_row_numbers
from ledgerloom.session import create_local_df
from ledgerloom.sources.csv_reader import CsvFile, CsvOptions, CsvReader
from ledgerloom.sources.filesystem import Folder

SUFFIX = ".csv"
_DATED_STEM_PATTERN = re.compile(r"(?s)\A(.+)_([0-9]{8})(?!.)")


@dataclass(frozen=True)
class LandingFile:
    """A delivered CSV file or folder of part files. Its name alone determines the target table."""

    folder: str
    name: str
    size: int
    arrived_at: datetime

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def base_name(self) -> str:
        return self._stem_parts()[0]

    @property
    def file_date(self) -> str | None:
        """The eight-digit suffix of the file name, which is not validated as a date."""
        return self._stem_parts()[1]

    @property
    def entity(self) -> str:
        """The base name in PascalCase, e.g. ATM_locations becomes AtmLocations."""
        return "".join(
            word[:1].upper() + word[1:].lower() for word in self.base_name.split("_")
        )

    @property
    def table_name(self) -> str:
        return raw_table(self.entity)

    @property
    def identity(self) -> str:
        """An identifier that distinguishes this file from a later delivery with the same name."""
        return f"{self.name}/{self.size}/{self.arrived_at.isoformat()}"

    def _stem_parts(self) -> tuple[str, str | None]:
        stem = self.name.removesuffix(SUFFIX)
        match = _DATED_STEM_PATTERN.fullmatch(stem)
        return (match[1], match[2]) if match else (stem, None)


class LandingBatch:
    """A batch of landing files, scanned once to detect encodings, headers and malformed content."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[LandingFile],
        options: CsvOptions = CsvOptions(),
        headers_only: bool = False,
    ):
        self._reader = CsvReader(
            spark,
            {source.path: source.size for source in sources},
            options,
            headers_only,
        )
        self.spark = self._reader.spark
        self._files = {source.path: [] for source in sources}
        for file in self._reader.files:
            self._files[file.source].append(file)

    def files(self, source: LandingFile) -> list[CsvFile]:
        """Return the CSV files of `source` that have a header, sorted by name. Any others are blank."""
        return self._files[source.path]

    def rows(self, sources: Iterable[LandingFile], columns: Sequence[str]) -> DataFrame:
        """Read `columns` from well-formed landing files as strings, adding _source_file and _file_date.

        The result must be evaluated in the `self.spark` session.
        """
        lineage = {
            file: (source.name, source.file_date)
            for source in sources
            for file in self.files(source)
        }
        return self._reader.rows(lineage, columns)


def list_landing_files(spark: SparkSession, landing_dir: str) -> list[LandingFile]:
    """List the landing files directly inside a folder, sorted by name in code-point order."""
    folder = Folder(spark, landing_dir)
    sources = []
    for entry in folder.entries():
        if entry.name.endswith(SUFFIX) and (
            not entry.is_folder or folder.exists(f"{entry.name}/_SUCCESS")
        ):
            size = folder.total_size(entry.name) if entry.is_folder else entry.size
            sources.append(
                LandingFile(folder.path, entry.name, size, entry.modified_at)
            )
    return sources


def find_landing_file(spark: SparkSession, path: str) -> LandingFile:
    """Return the landing file at `path`, in either a landing folder or an archive."""
    parent_dir, _, name = Folder(spark, path).path.rpartition("/")
    for source in list_landing_files(spark, parent_dir):
        if source.name == name:
            return source
    raise FileNotFoundError(f"There is no CSV drop at {path}")


def archive_landing_files(
    spark: SparkSession, sources: Iterable[LandingFile], archive_dir: str, day: date
) -> None:
    """Move landing files to `archive_dir`/YYYY-MM-DD. Same-day name collisions go to subfolders 2, 3 and so on."""
    target = Folder(spark, f"{archive_dir}/{day.isoformat()}")
    for source in sources:
        candidates = (
            source.name if attempt == 1 else f"{attempt}/{source.name}"
            for attempt in count(1)
        )
        available_path = next(
            candidate for candidate in candidates if not target.exists(candidate)
        )
        Folder(spark, source.folder).move(source.name, target.child(available_path))


def compare_columns(
    expected: Iterable[str], header: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Return a header's (missing, extra) column names in lowercase, ignoring order and system columns."""
    expected_names, actual_names = (
        {name.lower() for name in business_columns(names)}
        for names in (expected, header)
    )
    return sorted(expected_names - actual_names), sorted(actual_names - expected_names)


def route_files(files_df: DataFrame) -> DataFrame:
    """Filter to rows whose `file_name` is a landing file name, and add `base_name`, `file_date` and `table_name`.

    Applies the `LandingFile` routing rules to a DataFrame of names, such as a listing or a storage inventory.
    """

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    stem = F.left("file_name", F.length("file_name") - len(SUFFIX))
    base_name, file_date = (
        null_if_empty(F.regexp_extract(stem, _DATED_STEM_PATTERN.pattern, group))
        for group in (1, 2)
    )
    entity = F.array_join(F.transform(F.split("base_name", "_"), capitalize), "")
    return (
        files_df.filter(F.col("file_name").endswith(SUFFIX))
        .withColumns({"base_name": F.coalesce(base_name, stem), "file_date": file_date})
        .withColumn("table_name", F.concat(F.lit(RAW_PREFIX), entity))
    )


def build_file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the landing files in import order, each with its target raw table.

    Names are listed through the file system because Spark's file readers skip empty and hidden files.
    """
    rows = [
        (source.name, source.size) for source in list_landing_files(spark, landing_dir)
    ]
    routed_df = route_files(
        create_local_df(spark, rows, "file_name string, size_bytes bigint")
    )
    numbered_df = add_row_numbers(routed_df, "position", ["file_name"]).orderBy(
        "position"
    )
    return numbered_df.select(
        "file_name", "position", "size_bytes", "base_name", "file_date", "table_name"
    )


def probe_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each landing file's cleaned column names and encoding: UTF-8 if the whole file is valid, else Latin-1."""
    rows = [
        (source.name, position, name, file.encoding)
        for source, file in _get_first_csv_files(spark, landing_dir).items()
        for position, name in enumerate(file.header, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "file_name string, position int, column_name string, encoding string",
    )


def check_headers(
    spark: SparkSession,
    landing_dir: str,
    expected: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Report each landing file's missing and extra columns without loading any data.

    `expected` maps entities to their columns and defaults to the declared schemas. For any other entity, the
    header of its first landing file defines the expected columns.
    """
    columns = dict(
        {name: entity.columns for name, entity in ENTITIES.items()}
        if expected is None
        else expected
    )
    rows = []
    for source, file in _get_first_csv_files(spark, landing_dir).items():
        missing, extra = compare_columns(
            columns.setdefault(source.entity, file.header), file.header
        )
        rows.append(
            (
                source.name,
                source.table_name,
                not missing and not extra,
                ",".join(missing),
                ",".join(extra),
            )
        )
    schema = "file_name string, table_name string, matches boolean, missing_columns string, extra_columns string"
    return create_local_df(spark, rows, schema)


def _get_first_csv_files(
    spark: SparkSession, landing_dir: str
) -> dict[LandingFile, CsvFile]:
    sources = list_landing_files(spark, landing_dir)
    batch = LandingBatch(spark, sources, headers_only=True)
    return {source: batch.files(source)[0] for source in sources if batch.files(source)}
