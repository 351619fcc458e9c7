"""Helpers for creating and configuring Spark sessions and submitting jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A load plans a few hundred small queries, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_TABLES = 12
ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Create a session with the caller's config plus `settings`. Its config changes and temp views are isolated."""
    session = spark.newSession()
    # Artifact isolation would give each new session its own Python workers and generated code.
    session.conf.set("spark.sql.artifact.isolation.enabled", "false")
    # A second getOrCreate stores core configs such as spark.checkpoint.dir only in the session, so allow copying them.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    parent_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**parent_overrides, **(settings or {})}.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily limit partition sizes so that the number of tasks scales with the row count `rows`.

    Spark sizes partitions by compressed bytes, but narrow rows take about 20x that space in a sort or hash table.
    """
    settings = {
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), rows // ROWS_PER_TASK
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so Spark knows its size and scans it without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        # Wrap once per item, since each thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
