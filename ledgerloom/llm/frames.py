"""Spark helpers shared by the operators: worker setup, text columns and result columns."""

import os
from itertools import count
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.casts import quoted
from ledgerloom.shipping import ship_package

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = "1m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and apply low-memory defaults, without overriding existing session settings.

    Batches are kept small because the operators allocate several machine words per input character. Arrow uses the
    system allocator, as numpy does, so that each can reuse memory freed by the other.
    """
    ship_package(spark)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, DEFAULT_ARROW_BATCH_BYTES)


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of `struct_col` into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    temp_df = df.withColumn(temp_col, struct_col)
    return temp_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: TOKENIZER_DIR). Only the driver reads the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
