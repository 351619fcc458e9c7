"""Top-N selection and consecutive row numbering, without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
POSITION_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def get_top_rows(
    df: DataFrame, order_col: str, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return `columns` of the top `limit` rows by `order_col` (descending, nulls last), breaking ties by `columns`.

    Rows are first filtered to the top `limit` distinct values, which only requires scanning that column.
    Spark pushes this filter below any deduplication in `df`, which avoids shuffling full rows.
    """
    top_values = df.select(order_col).distinct().orderBy(F.desc(order_col)).limit(limit)
    candidates = skew_join(
        df, F.broadcast(top_values), order_col, "left_semi", match_nulls=True
    )
    return candidates.orderBy(F.desc(order_col), *columns).limit(limit).select(*columns)


def add_row_numbers(
    df: DataFrame, output_col: str, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by `order_cols` if given and without a shuffle otherwise.

    Rows are numbered within each partition and materialized so that a task retry can't renumber them.
    Only the partition sizes are collected, to compute each partition's starting offset.
    """
    ordered_df = df.orderBy(*order_cols) if order_cols else df
    indexed_df = ordered_df.selectExpr(
        "*", "spark_partition_id() AS _part", f"{POSITION_IN_PARTITION} AS _position"
    )
    materialized_df = materialize(indexed_df, "row-numbers").rows
    part_sizes = dict(materialized_df.groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
            initial=1,
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_part")
    return materialized_df.withColumn(output_col, offset + F.col("_position")).drop(
        "_part", "_position"
    )


def add_bucket_index(
    df: DataFrame,
    output_col: str,
    boundaries: Column,
    value: Column,
    max_boundaries: int,
) -> DataFrame:
    """Add `output_col`, the number of `boundaries` less than `value`.

    `boundaries` must be sorted and have at most `max_boundaries` elements. The binary search is unrolled for codegen.
    """
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        df = df.withColumn(
            output_col,
            index
            + F.when(F.get(boundaries, index + (step - 1)) < value, step).otherwise(0),
        )
    return df
