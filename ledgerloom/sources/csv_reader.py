"""Profile CSV files and read them by column name, regardless of encoding and column order."""

import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.casts import to_ddl_schema, quoted, text_literal
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.union import union_all
from ledgerloom.session import create_local_df
from ledgerloom.sources import csv_splits
from ledgerloom.sources.csv_splits import CR, LF
from ledgerloom.sources.encodings import LATIN1, UTF8, decoded
from ledgerloom.sources.filesystem import Folder, resolve_readable_path
from ledgerloom.sources.scratch import materialize

# Values parsed as null when they match an entire field. These are the pandas default NA values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MIN_SPLIT_BYTES = 4 * 2**20
MAX_SPLIT_BYTES = 128 * 2**20
# Reading a file's splits with multiline records separately costs an extra scan, worthwhile only up to this fraction.
BROKEN_SPLIT_RATIO_THRESHOLD = 0.25

_HEADER_FIELD_PATTERN = re.compile(r',(?:"((?:[^"]|"")*)"?)?([^,]*)')
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Matches records containing characters, other than the delimiter, that the CSV parser may treat specially.
_NEEDS_PARSER = r"""contains(text, '"') OR contains(text, '\r') OR contains(text, '\0') OR startswith(text, '\uFEFF')"""
_WITHOUT_LINE_END = (
    r"string(left(binary(text), octet_length(text) - if(endswith(text, '\r\n'), 2, 1)))"
)
_LAYOUT_SCHEMA = {
    "encoding": "string",
    "header_split": "bigint",
    "header_line": "bigint",
    "positions": "array<int>",
    "_source_file": "string",
    "_file_date": "string",
}


@dataclass(frozen=True)
class CsvOptions:
    """CSV read options. If `split_bytes` is unset, splits are sized to the cluster's parallelism.

    Each file is read with the first of `encodings` that decodes it entirely. Records end in LF or CRLF. A bare
    CR also ends a record if the file's first line ends in one, or in every file if `mixed_line_ends` is set.
    """

    trim_headers: bool = True
    skip_empty_rows: bool = True
    null_marks: Sequence[str] = NULL_MARKERS
    split_bytes: int | None = None
    encodings: Sequence[str] = (UTF8, LATIN1)
    mixed_line_ends: bool = False


@dataclass(frozen=True, eq=False)
class CsvFile:
    """Metadata from profiling a file that has a header. `source` is the input path it was found under.

    Lines of a `multiline` file are reassembled into records in its `picked_splits`, or in all splits if that is empty.
    """

    id: int
    source: str
    path: str
    line_end: str
    encoding: str | None
    header: tuple[str, ...]
    header_at: tuple[int, int]
    widest: int
    multiline: bool
    picked_splits: Sequence[int]
    unclosed: bool
    oversized: bool
    continued: Mapping[int, int]

    @property
    def defect(self) -> str | None:
        """The reason the file is malformed, or None if it is well-formed."""
        if self.oversized:
            return f"a record is longer than {csv_splits.MAX_RECORD_BYTES} bytes, too long for one Spark value"
        if self.unclosed:
            return "a quote is never closed"
        if self.widest > len(self.header):
            return f"a record has {self.widest} fields, but the header has {len(self.header)}"
        return None

    def position_of(self, column: str) -> int:
        return [name.lower() for name in self.header].index(column.lower())


class CsvReader:
    """CSV reader that profiles its input files or directories on construction. `files` lists those with a header.

    With `headers_only`, multiline records are not validated and rows can't be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_sizes: Mapping[str, int],
        options: CsvOptions = CsvOptions(),
        headers_only: bool = False,
    ):
        target_split_bytes = sum(source_sizes.values()) // (
            2 * spark.sparkContext.defaultParallelism
        )
        self._split_bytes = options.split_bytes or min(
            MAX_SPLIT_BYTES, max(MIN_SPLIT_BYTES, target_split_bytes)
        )
        resolved_sources = {
            source: resolve_readable_path(source)
            for source, size in source_sizes.items()
            if size
        }
        mount_settings = {
            key: value
            for _, settings in resolved_sources.values()
            for key, value in settings.items()
        }
        self._spark = csv_splits.create_split_session(
            spark, self._split_bytes, mount_settings
        )
        self._options = options
        self._seams: DataFrame | None = None

        line_endings = {
            path: self._first_line_end(path) for path, _ in resolved_sources.values()
        }
        self._sources = {
            PurePosixPath(path): (source, line_endings[path])
            for source, (path, _) in resolved_sources.items()
        }
        profiles = (
            csv_splits.profile_files(
                self._lines(line_endings), options.encodings
            ).collect()
            if resolved_sources
            else []
        )
        profiles = [profile for profile in sorted(profiles) if profile.first]
        files_to_check = [
            self._describe(profile, profile)
            for profile in profiles
            if profile.broken and (not headers_only or b'"' in profile.first.content)
        ]
        stats_by_file = self._check_records(files_to_check) if files_to_check else {}
        self.files = [
            self._describe(
                profile, _resolve_record_stats(profile, stats_by_file.get(profile.file))
            )
            for profile in profiles
        ]

    @property
    def spark(self) -> SparkSession:
        """The session in which `rows` must be evaluated, so that split boundaries match the profiling scan."""
        return self._spark

    def rows(
        self,
        lineage_by_file: Mapping[CsvFile, tuple[str, str | None]],
        columns: Sequence[str],
    ) -> DataFrame:
        """Read `columns` from well-formed files as strings, followed by the _source_file and _file_date lineage."""
        layouts = {
            file.id: (
                file.encoding,
                *file.header_at,
                list(map(file.position_of, columns)),
                *lineage,
            )
            for file, lineage in lineage_by_file.items()
        }
        encodings = {file.encoding for file in lineage_by_file}
        decoded_text = F.coalesce(
            *(
                F.when(F.col("encoding") == name, decoded(F.col("text"), name))
                for name in encodings
            )
        )
        records_df = (
            self._with_layouts(self._records(list(lineage_by_file)), layouts)
            .where(
                f"NOT (split = header_split AND line = header_line) AND NOT {csv_splits.IS_BLANK}"
            )
            .withColumn("text", decoded_text)
            .withColumn("text", F.expr(_WITHOUT_LINE_END))
        )
        null_markers_sql = ", ".join(
            map(text_literal, dict.fromkeys(["", *self._options.null_marks]))
        )
        field_exprs = [
            f"get(fields, get(positions, {index}))" for index in range(len(columns))
        ]
        select_exprs = [
            f"if({field} IN ({null_markers_sql}), NULL, {field}) AS {quoted(name)}"
            for field, name in zip(field_exprs, columns)
        ]
        max_fields = max(len(file.header) for file in lineage_by_file)
        parsed_df = _split_fields(records_df, max_fields).selectExpr(
            *select_exprs, "_source_file", "_file_date"
        )
        if not self._options.skip_empty_rows:
            return parsed_df
        return parsed_df.where(
            f"coalesce({', '.join([*map(quoted, columns), 'NULL'])}) IS NOT NULL"
        )

    def _records(self, files: Sequence[CsvFile]) -> DataFrame:
        single_line_inputs = {
            file.path: file.line_end
            for file in files
            if not file.multiline or file.picked_splits
        }
        multiline_files = [file for file in files if file.multiline]
        record_dfs = (
            [self._lines(single_line_inputs).where(~_in_selected_split(files))]
            if single_line_inputs
            else []
        )
        if multiline_files:
            record_dfs.append(
                self._joined_lines(multiline_files, csv_splits.join_lines).where(
                    "seam IS NULL"
                )
            )
        if any(file.continued for file in multiline_files):
            record_dfs.append(
                self._seams.where(
                    F.col("file").isin([file.id for file in multiline_files])
                )
            )
        return union_all(record_dfs)

    def _with_layouts(
        self, records_df: DataFrame, layouts: Mapping[int, tuple]
    ) -> DataFrame:
        """Add each file's layout columns to its records. For a single file, use literals to avoid a join."""
        if len(layouts) == 1:
            (layout,) = layouts.values()
            literal_cols = {
                name: F.lit(value).cast(_LAYOUT_SCHEMA[name])
                for name, value in zip(_LAYOUT_SCHEMA, layout)
            }
            return records_df.withColumns(literal_cols)
        layout_rows = [(file_id, *layout) for file_id, layout in layouts.items()]
        layouts_df = create_local_df(
            self._spark,
            layout_rows,
            to_ddl_schema({"file": "bigint", **_LAYOUT_SCHEMA}),
        )
        return records_df.join(broadcast_if_small(layouts_df, len(layout_rows)), "file")

    def _lines(self, line_endings: Mapping[str, str]) -> DataFrame:
        """Read the lines of the files in `line_endings`, which maps each path to its primary line ending."""
        paths_by_ending = {
            ending: [path for path in line_endings if line_endings[path] == ending]
            for ending in sorted({*line_endings.values()})
        }
        allow_mixed = self._options.mixed_line_ends
        return union_all(
            csv_splits.read_lines(
                self._spark,
                paths_by_ending[ending],
                ending,
                allow_mixed or ending == CR,
            )
            for ending in paths_by_ending
        )

    def _first_line_end(self, path: str) -> str:
        """Return CR if the first line of the file (or of a directory's last part file) ends in a bare CR, else LF."""
        location = Folder(self._spark, path)
        with closing(location.blocks(location.last_match("[^_.]*") or "")) as blocks:
            for block in blocks:
                if match := re.search(rb"[\r\n]", block):
                    return (
                        CR
                        if re.match(
                            rb"\r(?!\n)", block[match.start() :] + next(blocks, b"")
                        )
                        else LF
                    )
        return LF

    def _joined_lines(
        self,
        files: Sequence[CsvFile],
        assemble_records: Callable[[DataFrame, Mapping], DataFrame],
    ) -> DataFrame:
        needs_all_splits = F.col("file").isin(
            [file.id for file in files if not file.picked_splits]
        )
        lines_df = self._lines({file.path: file.line_end for file in files}).where(
            needs_all_splits | _in_selected_split(files)
        )
        return assemble_records(lines_df, {file.id: file.continued for file in files})

    def _check_records(self, files: Sequence[CsvFile]) -> dict[int, Row]:
        """Find each multiline file's header and maximum field count, and materialize cross-split records for `rows`."""
        # A record with an unclosed quote can span most of a file, so its fragments are never reassembled.
        is_malformed = F.col("file").isin(
            [file.id for file in files if file.unclosed or file.oversized]
        )
        records_df = self._joined_lines(files, csv_splits.deciding_records)
        summary_df = csv_splits.summarize_records(
            records_df.where(F.isnull("seam") | ~is_malformed)
        )
        if any(file.continued for file in files):
            summary_df = materialize(summary_df, "csv-seams").rows
            self._seams = summary_df.where("seam IS NOT NULL")
        return {
            stats.file: stats
            for stats in csv_splits.aggregate_file_stats(summary_df).collect()
            if stats.first
        }

    def _describe(self, profile: Row, stats: Row) -> CsvFile:
        path = PurePosixPath(unquote(profile.uri))
        source, line_ending = next(
            self._sources[candidate]
            for candidate in (path, *path.parents)
            if candidate in self._sources
        )
        valid_encodings = (
            name
            for bit, name in enumerate(self._options.encodings)
            if profile.decodable >> bit & 1
        )
        encoding = next(valid_encodings, None)
        header_text = (
            stats.first.content.decode(encoding or LATIN1)
            .removesuffix(LF)
            .removesuffix(CR)
        )
        header = [
            quoted_part.replace('""', '"') + unquoted_part
            for quoted_part, unquoted_part in _HEADER_FIELD_PATTERN.findall(
                "," + header_text
            )
        ]
        if self._options.trim_headers:
            header = [" ".join(name.split()) for name in header]
        # The splits that a record fully spans give a lower bound on its length without reassembling it.
        spanned_bytes = (
            max(
                (
                    split - start_split
                    for split, start_split in profile.continued.items()
                ),
                default=0,
            )
            - self._split_bytes
        )
        longest_record_bytes = max(
            stats.longest, 0 if profile.ends_open else spanned_bytes
        )
        return CsvFile(
            id=profile.file,
            source=source,
            path=unquote(profile.uri),
            line_end=line_ending,
            encoding=encoding,
            header=tuple(header),
            header_at=(stats.first.split, stats.first.line),
            widest=stats.widest,
            multiline=bool(profile.broken),
            picked_splits=(
                profile.broken
                if len(profile.broken)
                <= BROKEN_SPLIT_RATIO_THRESHOLD * profile.n_splits
                else ()
            ),
            unclosed=profile.ends_open,
            oversized=longest_record_bytes > csv_splits.MAX_RECORD_BYTES,
            continued=profile.continued,
        )


def _resolve_record_stats(profile: Row, multiline_stats: Row | None) -> Row:
    """Merge a file's `multiline_stats` with the stats of its single-line splits, or return `profile` if absent."""
    if not multiline_stats:
        return profile
    partial_stats = (multiline_stats, profile.unbroken)
    return Row(
        first=min(stats.first for stats in partial_stats if stats.first),
        widest=max(stats.widest or 0 for stats in partial_stats),
        longest=max(stats.longest or 0 for stats in partial_stats),
    )


def _in_selected_split(files: Sequence[CsvFile]) -> Column:
    """Match rows in the files' `picked_splits`. File ids are 64-bit hashes, so id XOR offset serves as a split key."""
    return F.expr("file ^ split").isin(
        [file.id ^ split for file in files for split in file.picked_splits]
    )


def _split_fields(records_df: DataFrame, max_fields: int) -> DataFrame:
    """Add a `fields` array of up to `max_fields` values. Simple records use a much cheaper comma split, not the parser."""
    field_names = [f"c{index}" for index in range(max_fields)]
    parsed_col = F.from_csv(
        "text",
        ", ".join(f"{name} string" for name in field_names),
        _QUOTE_ESCAPE_OPTIONS,
    )
    fields_expr = f"if(parsed IS NULL, split(text, ','), array({', '.join(f'parsed.{name}' for name in field_names)}))"
    records_df = records_df.withColumn(
        "parsed", F.when(F.expr(_NEEDS_PARSER), parsed_col)
    )
    # Exploding a single-element array stops the optimizer from inlining the parse into every filter on a field.
    return records_df.selectExpr("*", f"explode(array({fields_expr})) AS fields")
