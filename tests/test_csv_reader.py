"""Tests that the split-based CSV reader matches a sequential parser. All file contents are synthetic."""

import random

import pytest

from ledgerloom.session import create_isolated_session
from ledgerloom.sources import csv_splits
from ledgerloom.sources.csv_reader import CsvOptions
from ledgerloom.sources.landing import LandingBatch, list_landing_files
from tests.helpers import (
    assert_same_rows,
    write_landing_files,
    get_final_plan,
    collect_sorted_rows,
)
from tests.load_model import NULL_MARKERS, decode, parse_csv

CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "#",
    "\0",
    "NA",
    ',"',
    '",',
    "long text " * 6,
]


def scan_landing_folder(spark, landing, **options):
    landing_files = list_landing_files(spark, str(landing))
    return landing_files, LandingBatch(spark, landing_files, CsvOptions(**options))


def generate_random_csv(rng: random.Random) -> bytes:
    def generate_field() -> str:
        text = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 4)))
        can_omit_quotes = (
            text.strip() and not text.startswith('"') and not set(text) & set(",\r\n")
        )
        return (
            text
            if can_omit_quotes and rng.random() < 0.7
            else '"' + text.replace('"', '""') + '"'
        )

    header = rng.choice(["a,b,c d", 'B, a ,"c\n d"', '"c  d","b","a"'])
    records = [
        ",".join(generate_field() for _ in range(rng.choice([0, 1, 3, 3, 3])))
        for _ in range(rng.randint(0, 25))
    ]
    last_record = rng.choice(
        ["", "", "", "", "1,2,3,", '1,"two\nlines",3,4', '1,"never\nclosed']
    )
    text = rng.choice(["\n", "\r\n"]).join(
        [*[""] * rng.randint(0, 2), header, *records, last_record]
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


@pytest.mark.parametrize(("split_bytes", "files"), [(23, 8), (150, 40), (None, 60)])
def test_matches_sequential_parser_on_random_files(spark, landing, split_bytes, files):
    rng = random.Random(files)
    contents = {
        f"file_{number}.csv": generate_random_csv(rng) for number in range(files)
    }
    write_landing_files(landing, contents)
    small_batch_session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    )
    landing_files, batch = scan_landing_folder(
        small_batch_session, landing, split_bytes=split_bytes
    )

    expected, valid_files = [], []
    for landing_file in landing_files:
        header, records, malformed = parse_csv(contents[landing_file.name])
        (csv_file,) = batch.files(landing_file)
        assert (list(csv_file.header), bool(csv_file.defect)) == (
            header,
            malformed,
        ), contents[landing_file.name]
        assert csv_file.encoding == decode(contents[landing_file.name])[1]
        if not malformed:
            valid_files.append(landing_file)
            for record in records:
                row = {
                    name.lower(): value
                    for name, value in zip(header, record)
                    if value not in NULL_MARKERS
                }
                expected += (
                    [
                        (
                            row.get("a"),
                            row.get("b"),
                            row.get("c d"),
                            landing_file.name,
                            None,
                        )
                    ]
                    if row
                    else []
                )
    assert_same_rows(batch.rows(valid_files, ["a", "b", "c d"]).collect(), expected)


def test_preserves_field_text(spark, landing):
    write_landing_files(
        landing,
        {
            "t.csv": 'a,b\r\n" x, ""y"" ",5" nail\r\n"one\r\ntwo",c:\\\r\n"NA",Na\r\n \t\r\n,\r\nshort'
        },
    )
    landing_files, batch = scan_landing_folder(spark, landing)
    assert collect_sorted_rows(batch.rows(landing_files, ["a", "b"]), "a", "b") == [
        (None, "Na"),
        (' x, "y" ', '5" nail'),
        ("one\r\ntwo", "c:\\"),
        ("short", None),
    ]


def test_unquoted_records_bypass_parser_and_match_quoted_records(spark, landing):
    write_landing_files(
        landing,
        {"t.csv": 'a,b,c\n é\\ ,,NA\n" é\\ ","","NA"\n#1\n"#1"\n,x,\n"","x",\n'},
    )
    landing_files, batch = scan_landing_folder(
        spark, landing, null_marks=["x"], skip_empty_rows=False
    )
    df = batch.rows(landing_files, ["a", "b", "c"])
    assert (
        collect_sorted_rows(df, "a", "b", "c")
        == [(None,) * 3] * 2 + [(" é\\ ", None, "NA")] * 2 + [("#1", None, None)] * 2
    )
    assert "THEN from_csv" in get_final_plan(df)


def test_multiline_scan_emits_only_records_needed_for_validation(spark, landing):
    short_lines = "1,2\n" * 50
    longest_line = "x" * 30 + "\n"
    write_landing_files(
        landing,
        {
            "t.csv": f'\na,b\n{short_lines}"two\nlines",3\n{short_lines}1,2,3\n{short_lines}{longest_line}{short_lines}'
        },
    )
    lines_df = csv_splits.read_lines(spark, [str(landing / "t.csv")], "\n", False)
    validation_df = csv_splits.deciding_records(lines_df, {lines_df.first().file: {}})
    assert [row.text for row in validation_df.collect()] == [
        "\n",
        "a,b\n",
        '"two\nlines",3\n',
        "1,2,3\n",
        longest_line,
    ]


def test_repeated_header_line_is_read_as_data(spark, landing):
    write_landing_files(landing, {"t.csv": "a,b\n1,2\na,b\n"})
    landing_files, batch = scan_landing_folder(spark, landing, split_bytes=7)
    assert collect_sorted_rows(batch.rows(landing_files, ["a", "b"]), "a", "b") == [
        ("1", "2"),
        ("a", "b"),
    ]


def test_invalid_utf8_in_later_split_decodes_whole_file_as_latin1(spark, landing):
    write_landing_files(
        landing,
        {"t.csv": "a\ncafé\n".encode() + b"x\n" * 40 + "café\n".encode("latin-1")},
    )
    landing_files, batch = scan_landing_folder(spark, landing, split_bytes=16)
    assert set(collect_sorted_rows(batch.rows(landing_files, ["a"]), "a")) == {
        ("cafÃ©",),
        ("x",),
        ("café",),
    }


def test_options_preserve_header_whitespace_and_empty_rows(spark, landing):
    write_landing_files(landing, {"t.csv": " a ,b\n,\n1,2\n"})
    landing_files, batch = scan_landing_folder(
        spark, landing, trim_headers=False, skip_empty_rows=False
    )
    assert collect_sorted_rows(batch.rows(landing_files, [" a ", "b"]), " a ", "b") == [
        (None, None),
        ("1", "2"),
    ]


@pytest.mark.parametrize("split_bytes", [16, 64, None])
def test_record_size_limit_is_independent_of_split_size(
    spark, landing, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 103)
    multiline_files = {
        f"quoted_{line_count}.csv": 'a\n"' + "line\n" * line_count + '"\n'
        for line_count in (20, 21, 60)
    }
    write_landing_files(
        landing,
        {"header.csv": "a" * 200, "line.csv": "a\n" + "b" * 200, **multiline_files},
    )
    landing_files, batch = scan_landing_folder(spark, landing, split_bytes=split_bytes)
    size_error = "a record is longer than 103 bytes, too long for one Spark value"
    assert [batch.files(file)[0].defect for file in landing_files] == [
        size_error,
        size_error,
        None,
        size_error,
        size_error,
    ]


def test_reads_multi_megabyte_header(spark, landing):
    write_landing_files(landing, {"t.csv": "a," + " " * 2**21 + "b\n1,2\n"})
    landing_files, batch = scan_landing_folder(spark, landing)
    assert collect_sorted_rows(batch.rows(landing_files, ["a", "b"]), "a", "b") == [
        ("1", "2")
    ]


@pytest.mark.parametrize("split_bytes", [5, None])
@pytest.mark.parametrize(("first_end", "mixed"), [("\r", False), ("\n", True)])
def test_bare_cr_terminates_record_outside_quotes(
    spark, landing, split_bytes, first_end, mixed
):
    write_landing_files(
        landing,
        {
            "t.csv": f'a,b{first_end}é,"x\ry\r\nz\n"\r2,3\r\n4,5\n\r6,7\r'.encode(
                "latin-1"
            )
        },
    )
    landing_files, batch = scan_landing_folder(
        spark, landing, split_bytes=split_bytes, mixed_line_ends=mixed
    )
    expected = [("2", "3"), ("4", "5"), ("6", "7"), ("é", "x\ry\r\nz\n")]
    assert (
        collect_sorted_rows(batch.rows(landing_files, ["a", "b"]), "a", "b") == expected
    )


def test_uses_first_encoding_that_decodes_file(spark, landing):
    write_landing_files(
        landing,
        {
            "1.csv": "a\nœ".encode(),
            "2.csv": b"a\n\x9c\x80\xe9",
            "3.csv": b"a\n\x9c\x81",
        },
    )
    landing_files, batch = scan_landing_folder(
        spark, landing, encodings=["utf-8", "cp1252"]
    )
    assert [batch.files(file)[0].encoding for file in landing_files] == [
        "utf-8",
        "cp1252",
        None,
    ]
    assert collect_sorted_rows(batch.rows(landing_files[:2], ["a"]), "a") == [
        ("œ",),
        ("œ€é",),
    ]
    with pytest.raises(ValueError, match="single-byte"):
        scan_landing_folder(spark, landing, encodings=["utf-16"])


def test_multiline_file_is_read_in_parallel_without_shuffle(spark, landing):
    write_landing_files(
        landing,
        {
            "t.csv": "a,b\n"
            + "".join(f'{number},"two\nlines"\n' for number in range(400))
        },
    )
    landing_files, batch = scan_landing_folder(spark, landing, split_bytes=500)
    df = batch.rows(landing_files, ["a", "b"]).selectExpr(
        "int(a) AS a", "b", "spark_partition_id() AS task"
    )
    assert "hashpartitioning" not in get_final_plan(df)
    assert collect_sorted_rows(df, "a", "b") == [
        (number, "two\nlines") for number in range(400)
    ]
    assert len(set(collect_sorted_rows(df, "task"))) > 10


def test_single_file_is_read_in_one_stage(spark, landing):
    write_landing_files(landing, {"t.csv": "a,b\n1,2\n"})
    landing_files, batch = scan_landing_folder(spark, landing)
    assert "Exchange" not in get_final_plan(batch.rows(landing_files, ["a", "b"]))


def test_per_file_reads_match_combined_read_with_null_duplicate_and_multiline_records(
    spark, landing
):
    cross_split_field = '"' + "line\n" * 9 + '"'
    contents = {
        "header_only.csv": "a,b\n",
        "it's \\ ${odd}_20260301.csv": f"\na,b\n,1\n,1\n,\nNA,{cross_split_field}\na,b\nshort",
        "swapped.csv": f"B,A\r\né,{cross_split_field}\r\n".encode("latin-1"),
    }
    write_landing_files(landing, contents)
    landing_files, batch = scan_landing_folder(spark, landing, split_bytes=20)
    combined_df = batch.rows(landing_files, ["a", "b"])
    per_file_dfs = [batch.rows([file], ["a", "b"]) for file in landing_files]
    assert all(df.dtypes == combined_df.dtypes for df in per_file_dfs)
    per_file_rows = [df.collect() for df in per_file_dfs]
    assert list(map(len, per_file_rows)) == [0, 5, 1]
    assert_same_rows(sum(per_file_rows, []), combined_df.collect())


def test_files_without_multiline_fields_are_parsed_in_jvm(spark, landing):
    write_landing_files(landing, {"t.csv": 'a,b\n1,"x,y"\n'})
    landing_files, batch = scan_landing_folder(spark, landing)
    plan = get_final_plan(batch.rows(landing_files, ["a", "b"])).partition(
        "Initial Plan"
    )[0]
    assert "MapInArrow" not in plan


def test_only_splits_with_multiline_fields_are_sent_to_python_workers(
    spark, landing, monkeypatch
):
    line_counts = []
    original_join_lines = csv_splits.join_lines

    def join_lines_spy(lines, continued):
        line_counts.append(lines.count())
        return original_join_lines(lines, continued)

    monkeypatch.setattr(csv_splits, "join_lines", join_lines_spy)
    short_lines = "".join(f"{number},x\n" for number in range(200))
    cross_split_record = '0,"' + "a,b,c\n" * 45 + '"\n'
    contents = {
        "broken_header.csv": f'"a\n",b\n{short_lines}',
        "late_header.csv": "\n" * 150 + f'a,b\n{short_lines}0,"y\nz"',
        "seam.csv": f"a,b\n{short_lines}{cross_split_record}{short_lines}",
        "too_wide_inside.csv": f'a,b\n{short_lines}0,"y\nz",3\n',
        "too_wide_outside.csv": f'a,b\n0,"y\nz"\n{short_lines}1,2,3\n',
    }
    write_landing_files(landing, contents)
    landing_files, batch = scan_landing_folder(spark, landing, split_bytes=100)
    assert [bool(batch.files(file)[0].defect) for file in landing_files] == [
        False,
        False,
        False,
        True,
        True,
    ]
    expected = [
        (*record, file.name, None)
        for file in landing_files[:3]
        for record in parse_csv(contents[file.name].encode())[1]
    ]
    assert_same_rows(batch.rows(landing_files[:3], ["a", "b"]).collect(), expected)
    assert 0 < max(line_counts) < 200
