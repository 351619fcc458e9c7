"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.filesystem import escape_glob


class CountedRows(NamedTuple):
    """A DataFrame and its precomputed row count."""

    rows: DataFrame
    size: int


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _local_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_with_metrics(
    df: DataFrame, path: str, *metrics: Column, partition_by: str | None = None
) -> dict:
    """Write a new Parquet folder and return the row count (`rows`) and named `metrics` observed during the write."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows"), *metrics).write.parquet(
        path, partitionBy=partition_by
    )
    return observation.get


def materialize(df: DataFrame, prefix: str) -> CountedRows:
    """Compute `df` once and truncate its lineage, so that every later action sees the same values."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    row_count = write_with_metrics(df, path)["rows"]
    return CountedRows(
        spark.read.schema(df.schema).parquet(escape_glob(path)), row_count
    )


@functools.cache
def _local_root() -> str:
    root = tempfile.mkdtemp(prefix="ledgerloom-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"
