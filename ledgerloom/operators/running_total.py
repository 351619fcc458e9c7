"""Running totals over groups of any size.

A window partitioned by the group key sorts each group in one task. To avoid that, sampled boundaries split large
groups into slices. Each slice runs its own window and adds the total of the preceding slices as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ranking import add_bucket_index
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.scratch import CountedRows, materialize

BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 16_384

_IS_BOUNDARY_SLICE = "_slice % 2 = 1"


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running totals per group, ordered by `order_cols`. `sums` maps each output column to its input column.

    Nulls sort first. Tied rows share one total, which is null until the group has a non-null value.
    Both broadcast tables scale with the sample size, which is capped at MAX_BOUNDARIES regardless of input size.
    """
    sample_size = min(
        MAX_BOUNDARIES,
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    # Materialize the random values so that every pass and task retry uses the same sample.
    materialized = materialize(df.withColumn("_draw", F.rand(seed=0)), "running-total")
    sliced_df = _assign_slices(materialized, group_cols, order_cols, sample_size)

    # Rows on a boundary all tie, so the slice offset is already their total and they can be salted across tasks.
    is_boundary = F.expr(_IS_BOUNDARY_SLICE)
    slice_window = Window.partitionBy(
        *group_cols, "_slice", F.when(is_boundary, F.col("_draw"))
    ).orderBy(*order_cols)
    slice_sums = {
        f"_within_{name}": F.sum(F.when(~is_boundary, F.col(value))).over(slice_window)
        for name, value in sums.items()
    }
    offsets = F.broadcast(_compute_slice_offsets(sliced_df, group_cols, sums))
    joined_df = skew_join(
        sliced_df.withColumns(slice_sums),
        offsets,
        [*group_cols, "_slice"],
        match_nulls=True,
    )
    totals = [
        f"coalesce(_carried_{name} + _within_{name}, _carried_{name}, _within_{name}) AS {name}"
        for name in sums
    ]
    return joined_df.select(*df.columns, *map(F.expr, totals))


def _assign_slices(
    materialized: CountedRows,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sample_size: int,
) -> DataFrame:
    """Add `_slice`, an id increasing with `order_cols`: even between the group's boundaries and odd on a boundary."""
    with_sort_key = materialized.rows.withColumn("_place", F.struct(*order_cols))
    boundaries = (
        with_sort_key.filter(F.col("_draw") * materialized.size < sample_size)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
    )
    # The sample can exceed `sample_size`. If so, keep evenly spaced boundaries to stay within the binary search limit.
    downsample_expr = f"transform(sequence(0L, {sample_size - 1}), n -> _cuts[int(n * size(_cuts) div {sample_size})])"
    boundaries = boundaries.withColumn(
        "_cuts", F.expr(f"if(size(_cuts) > {sample_size}, {downsample_expr}, _cuts)")
    )
    with_boundaries = skew_join(
        with_sort_key, F.broadcast(boundaries), group_cols, match_nulls=True
    )
    bucketed_df = add_bucket_index(
        with_boundaries, "_below", F.col("_cuts"), F.col("_place"), sample_size
    )
    return bucketed_df.select(
        *materialized.rows.columns,
        F.expr("_cuts IS NOT NULL AS _is_cut_up"),
        F.expr("2 * _below + int(get(_cuts, _below) <=> _place) AS _slice"),
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Sum the preceding slices for each slice of a split group. A boundary slice also includes its own rows."""
    inclusive_window = Window.partitionBy(*group_cols).orderBy("_slice")
    exclusive_window = inclusive_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        f"_carried_{name}": F.when(
            F.expr(_IS_BOUNDARY_SLICE), F.sum(name).over(inclusive_window)
        ).otherwise(F.sum(name).over(exclusive_window))
        for name in sums
    }
    return (
        sliced_df.filter("_is_cut_up")
        .groupBy(*group_cols, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .withColumns(offsets)
        .drop(*sums)
    )
