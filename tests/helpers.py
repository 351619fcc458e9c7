"""Helpers for setting up test inputs and comparing results."""

import itertools
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.filesystem import Folder

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing doubles with a small relative tolerance and other values exactly."""
    normalize = list if ordered else in_order
    actual = normalize(actual)
    expected = normalize(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, query: str, extracts_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match DuckDB's result for `query` over `extracts_dir`."""
    with duckdb.connect() as connection:
        for file in Path(extracts_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(query)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(df.collect(), expected.fetchall(), ordered)


def write_landing_files(landing_dir: Path, files: Mapping[str, str | bytes]) -> None:
    """Write files to a landing folder."""
    for name, content in files.items():
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def day(day_of_month: int, hour: int = 8) -> datetime:
    """Return a run timestamp on the given day of March 2026."""
    return datetime(2026, 3, day_of_month, hour, 30)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(step: int) -> Iterator[None]:
    """Let the first `step` renames succeed and fail all later ones. Each commit or archive move is one rename."""
    rename_counter = itertools.count()
    original_move = Folder.move

    def move_or_crash(folder: Folder, name: str, target: str) -> None:
        if next(rename_counter) >= step:
            raise SimulatedCrash
        original_move(folder, name, target)

    with mock.patch.object(Folder, "move", move_or_crash):
        yield


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Find connected components by merging the vertex sets that each edge joins."""
    components = {}
    for left, right in edges:
        smaller, larger = sorted(
            (
                components.setdefault(left, {left}),
                components.setdefault(right, {right}),
            ),
            key=len,
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows that its Spark jobs read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-13)
    return left == right
