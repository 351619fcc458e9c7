"""Parallel record boundary detection for CSV files whose quoted fields may contain line breaks.

Spark's multiLine option reads each file in a single task. This module reads files as splittable text instead.
Each line is checked independently for whether it ends inside quotes, under both possible starting
states:

    opens   the line ends inside quotes if it starts outside them
    stays   the line ends inside quotes if it starts inside them

When the two flags agree, the line resets the quote state regardless of earlier lines. Each later line with
`opens` set toggles it. The state at any point is therefore the parity of the opening lines since the last
reset, so an initial scan can use a few aggregates per split to find the splits that start inside quotes.
Later scans reassemble multiline records within each task. This is only needed for `broken` splits: those
with a line break inside quotes. Only records that cross a split boundary, keyed by `seam`, are shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import POSITION_IN_PARTITION
from ledgerloom.session import create_isolated_session
from ledgerloom.sources.encodings import as_latin1, is_decodable
from ledgerloom.sources.filesystem import escape_glob

# Spark values must be under 2 GiB, and decoding can enlarge them. Files with a record over this limit are rejected.
MAX_RECORD_BYTES = 2**29
LF, CR = "\n", "\r"
IS_BLANK = r"(text < '!' AND text RLIKE r'\A[ \t\r\n]*\z')"

# Matches a closed pair of quotes at the start of a field. A quote anywhere else is a literal character.
_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"]++|"")*+"'


def create_split_session(
    spark: SparkSession, split_bytes: int, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session in which every scan splits a file at the same offsets, with one split per task."""
    return create_isolated_session(
        spark,
        {
            **settings,
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 2**31 - 1,
            # A split's rows come from one file, so a write partitioned by file needs no sort.
            "spark.sql.maxConcurrentOutputFileWriters": 2,
        },
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str, mixed_ends: bool
) -> DataFrame:
    """Read each line as undecoded `text`, terminator included, with its `split` and `line` index in that split.

    Lines are delimited by `line_end`, and also by any other CR or LF if `mixed_ends` is set. `file` is a hash of
    the file's `uri`, which is often longer than the line itself and too expensive to carry on every row.
    """
    lines = spark.read.text(
        [escape_glob(path) for path in paths],
        lineSep=line_end,
        recursiveFileLookup=True,
    )
    lines = lines.selectExpr(
        "_metadata.file_path AS uri",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        f"value || '{line_end}' AS text",
    )
    if mixed_ends:
        segments = F.split(as_latin1(F.col("text")), r"(?<=[\r\n])(?!\z)")
        raw_lines = F.transform(
            segments, lambda segment: F.encode(segment, "ISO-8859-1").cast("string")
        )
        has_other_eol = F.col("text").contains(CR if line_end == LF else LF)
        lines = lines.withColumn(
            "text",
            F.explode(F.when(has_other_eol, raw_lines).otherwise(F.array("text"))),
        )
    return lines.withColumn("line", F.expr(POSITION_IN_PARTITION))


def profile_files(lines: DataFrame, encodings: Sequence[str]) -> DataFrame:
    """Return one profile row per file. Record stats assume one record per line, true unless it has `broken` splits.

    `unbroken` holds the record stats of the remaining splits, and `n_splits` counts all splits.
    `continued` maps each split that starts inside quotes to the split in which that record began.
    Bit i of `decodable` is set if the entire file is valid in `encodings[i]`.
    """
    bitmask = sum(
        is_decodable(F.col("text"), name).cast("long") * 2**bit
        for bit, name in enumerate(encodings)
    )
    splits_df = (
        _with_quote_state(lines)
        .groupBy("file", "split")
        .agg(
            *_record_stats(),
            F.expr("collect_list(if(line = 0, uri, NULL))[0] AS uri"),
            F.bit_and(bitmask).alias("decodable"),
            F.expr("max(if(opens = stays, line, NULL)) AS last_settled"),
            F.expr("collect_list(if(opens, line, NULL)) AS opening_lines"),
            F.expr("bool_or(NOT stays) AS closes"),
        )
        .selectExpr(
            "*",
            "size(opening_lines) > 0 AS has_opening",
            "size(filter(opening_lines, line -> line >= coalesce(last_settled, 0))) AS flips",
        )
    )
    file_window = Window.partitionBy("file").orderBy("split")
    since_reset_window = Window.partitionBy("file", "settled_splits").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        splits_df.withColumn(
            "settled_splits", F.count("last_settled").over(file_window)
        )
        .withColumn("ends_open", F.sum("flips").over(since_reset_window) % 2 == 1)
        .withColumn("starts_open", F.lag("ends_open", 1, False).over(file_window))
        .withColumn(
            "began_in",
            F.expr("max(if(closes OR NOT starts_open, split, NULL))").over(
                preceding_window
            ),
        )
        .withColumn("is_broken", F.expr("has_opening OR starts_open"))
        .groupBy("uri", "file")
        .agg(
            *_merged_stats(),
            F.struct(*_merged_stats("NOT is_broken")).alias("unbroken"),
            F.expr("bit_and(decodable) AS decodable"),
            F.expr("collect_list(if(is_broken, split, NULL)) AS broken"),
            F.expr("count(*) AS n_splits"),
            F.expr("max_by(ends_open, split) AS ends_open"),
            F.expr(
                "map_from_entries(collect_list(if(starts_open, struct(split, began_in), NULL))) AS continued"
            ),
        )
    )


def join_lines(
    lines: DataFrame, continued: Mapping[int, Mapping[int, int]]
) -> DataFrame:
    """Reassemble lines into records within each split. `continued` holds the `profile_files` maps, keyed by file.

    Complete records have a null `seam`. Fragments of a record that spans splits share the same `seam`: the
    split in which the record began.
    """
    return _join_lines(lines, continued, facts_only=False)


def deciding_records(
    lines: DataFrame, continued: Mapping[int, Mapping[int, int]]
) -> DataFrame:
    """Like `join_lines`, but drop complete records that cannot be a file's first, widest or longest."""
    return _join_lines(lines, continued, facts_only=True)


def _join_lines(
    lines: DataFrame, continued: Mapping[int, Mapping[int, int]], facts_only: bool
) -> DataFrame:
    # Nested functions are pickled by value, so executors don't need this package installed.
    def build_stats_candidate_mask(records: pa.RecordBatch) -> np.ndarray:
        text = records["text"]
        lengths = np.asarray(pc.binary_length(text))
        data = np.frombuffer(text.buffers()[2], np.uint8)
        offsets = np.r_[0, np.cumsum(lengths)]
        n_quotes, n_commas = (
            np.diff(np.searchsorted(np.flatnonzero(data == byte), offsets))
            for byte in b'",'
        )
        mask = (
            (n_quotes > 0)
            | (data[offsets[:-1]] <= ord(" "))
            | np.asarray(records["seam"].is_valid())
        )
        for metric in (1, n_commas + 1, lengths):
            mask[np.argmax(np.where(mask, 0, metric))] = True
        return mask

    def assemble_records(
        buffered: list[pa.RecordBatch], ends: np.ndarray, first_origin: int | None
    ) -> pa.RecordBatch:
        batch = pa.concat_batches(buffered)
        offsets = np.r_[0, ends].astype(np.int32)
        text = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"]),
            pa.scalar(b"", batch["text"].type),
        )
        origin_splits = pa.concat_arrays(
            [pa.array([first_origin], pa.int64()), pa.nulls(len(ends) - 1, pa.int64())]
        )
        starts = batch.select(["file", "split", "line"]).take(offsets[:-1])
        records = starts.append_column("text", text).append_column(
            "seam", origin_splits
        )
        return (
            records.filter(build_stats_candidate_mask(records))
            if facts_only
            else records
        )

    def process_split(batches):
        buffered = []
        split = None
        origin_split = None
        in_quotes = False
        for batch in batches:
            if split is None:
                split = batch["split"][0].as_py()
                origin_split = continued[batch["file"][0].as_py()].get(split)
                in_quotes = origin_split is not None
            opens = np.asarray(batch["opens"])
            stays = np.asarray(batch["stays"])
            toggles = np.cumsum(opens) + in_quotes
            ends_in_quotes = (
                toggles
                - np.maximum.accumulate(np.where(opens == stays, toggles - opens, 0))
            ) % 2
            in_quotes = bool(ends_in_quotes[-1])
            ends = np.flatnonzero(ends_in_quotes == 0) + 1
            if len(ends):
                yield assemble_records(
                    [*buffered, batch], ends + sum(map(len, buffered)), origin_split
                )
                buffered = []
                origin_split = None
                batch = batch.slice(ends[-1])
            buffered.append(batch)
        if in_quotes:
            yield assemble_records(
                buffered,
                np.array([sum(map(len, buffered))]),
                split if origin_split is None else origin_split,
            )

    return (
        _with_quote_state(lines)
        .selectExpr("file", "split", "line", "binary(text) AS text", "opens", "stays")
        .mapInArrow(
            process_split,
            "file bigint, split bigint, line bigint, text binary, seam bigint",
        )
        .withColumn("text", F.expr("string(text)"))
    )


def summarize_records(records_df: DataFrame) -> DataFrame:
    """Aggregate `join_lines` output into one stats row per file and one row per reassembled cross-split record."""
    fragments = F.expr(
        "sort_array(collect_list(if(seam IS NOT NULL, struct(split, line, text), NULL))) AS pieces"
    )
    record_exprs = (
        "seam AS split",
        "get(pieces, 0).line AS line",
        "array_join(pieces.text, '') AS text",
    )
    return (
        _with_masked_text(records_df)
        .groupBy("file", "seam")
        .agg(*_record_stats("seam IS NULL"), fragments)
        .selectExpr("file", "seam", "first", "widest", "longest", *record_exprs)
    )


def aggregate_file_stats(summary_df: DataFrame) -> DataFrame:
    """Compute per-file stats over all records, including those that span splits."""
    in_split_aggs = (
        "min(first) AS first_whole",
        "max(widest) AS widest_whole",
        "max(longest) AS longest_whole",
    )
    return (
        _with_masked_text(summary_df)
        .groupBy("file")
        .agg(*_record_stats(), *map(F.expr, in_split_aggs))
        .selectExpr(
            "file",
            "least(first, first_whole) AS first",
            "greatest(widest, widest_whole) AS widest",
            "greatest(longest, longest_whole) AS longest",
        )
    )


def _record_stats(condition: str = "true") -> list[Column]:
    """Build aggregates for the `first` non-blank record, max field count (`widest`) and max bytes (`longest`).

    `condition` applies to `first` and `widest` only.
    """
    content = (
        f"binary(if(octet_length(text) <= {MAX_RECORD_BYTES}, text, '')) AS content"
    )
    first = (
        f"min(if({condition} AND NOT {IS_BLANK}, struct(split, line, {content}), NULL))"
    )
    widest = f"max(if({condition}, octet_length(bare) - octet_length(replace(bare, ',')) + 1, 0))"
    return [
        F.expr(f"{first} AS first"),
        F.expr(f"{widest} AS widest"),
        F.expr("max(octet_length(text)) AS longest"),
    ]


def _merged_stats(condition: str = "true") -> list[Column]:
    """Build aggregates that merge the record stats of the splits matching `condition`."""
    agg_funcs = {"first": "min", "widest": "max", "longest": "max"}
    return [
        F.expr(f"{agg_func}(if({condition}, {stat}, NULL)) AS {stat}")
        for stat, agg_func in agg_funcs.items()
    ]


def _with_masked_text(df: DataFrame) -> DataFrame:
    """Add `bare`: the text with quoted fields masked, so that every remaining comma is a field delimiter."""
    return df.selectExpr(
        "*", f"""if(contains(text, '"'), {_mask_quoted_fields("text")}, text) AS bare"""
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    masked_continuation = _mask_quoted_fields("""concat('"', text)""")
    return _with_masked_text(lines).selectExpr(
        "*",
        f"""contains(text, '"') AND {_has_open_quote("bare")} AS opens""",
        f"""NOT contains(text, '"') OR {_has_open_quote(masked_continuation)} AS stays""",
    )


def _mask_quoted_fields(text: str) -> str:
    return f"regexp_replace({text}, r'{_QUOTED_FIELD_PATTERN}', 'x')"


def _has_open_quote(masked_text: str) -> str:
    return f"""contains(concat(',', {masked_text}), ',"')"""
