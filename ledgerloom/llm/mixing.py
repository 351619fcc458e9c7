"""Interleave sources at target weights using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and has deadline ceil((j + 1) / w).
Each slot takes the released block with the earliest deadline. After any t slots, every source's block count then
differs from w * t by less than one.

Release times and deadlines are computed from the block index with integer arithmetic, and windows of slots are
scheduled in parallel. Documents are joined to their slots on rank. Only built-in functions are used.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.deadlines import schedule_earliest_deadline_first
from ledgerloom.llm.frames import column, unique_column_name
from ledgerloom.operators.joins import broadcast_if_small, skew_join
from ledgerloom.operators.ranking import add_row_numbers
from ledgerloom.session import freeing_shuffles, create_local_df, get_shuffle_partitions
from ledgerloom.sources.scratch import CountedRows, materialize

SMOOTHING = 0.7
MAX_EPOCHS = 4
SCHEDULE_COLUMNS = (
    "position",
    "slot",
    "block",
    "epoch",
    "release",
    "deadline",
    "weight",
)
# Shares sum to at most about 2 ** 62, so that every deadline fits in a long.
_SHARE_BITS = 62
_BLOCKS_PER_RUN = 1024

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = 1,
    repeat: bool = True,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Interleave sources at `weights` in blocks of `block_size` documents, returning one row per stream position.

    Weights default to `smoothed_weights`. Any number of sources is supported, and even rare ones are scheduled at
    their target rate: each source's proportion of the stream is represented to about 18 decimal places.
    Sources without a positive weight are excluded, and weights without documents are ignored.
    The stream ends once every document has appeared; a source that is exhausted earlier starts its next epoch.
    If `repeat` is False, the stream ends just before the first document would repeat.

    Adds these columns, replacing any with the same names: the stream `position` and `slot` (both contiguous from 0),
    the source's `block` and `epoch` (zero-based), the block's `release` and `deadline`, and the rounded `weight`.

    Each source's documents are shuffled by a hash of id and `seed`, and ranking is distributed, however large the
    source. Deadline ties are broken by source sort order. Null is a valid source and a valid id. Duplicate rows are
    all included, and rows with the same id have no defined order. Text is not used. Empty input gives an empty stream.
    """
    if block_size < 1:
        raise ValueError("A block holds at least one document")
    spark = docs.sparkSession
    keyed = docs.select(
        F.struct("*").alias("row"),
        column(source).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), column(doc_id)).alias("draw"),
    )
    with freeing_shuffles(spark):
        ranked = add_row_numbers(keyed, "rank", ["source", "draw"])
        sizes = ranked.groupBy("source").agg(
            F.count("*").alias("size"), F.min("rank").alias("first_rank")
        )
        sources = _with_shares(materialize(sizes, "sources").rows, weights)
        schedule = _build_schedule(sources, block_size, repeat)
    stream = ranked.join(broadcast_if_small(*schedule), "rank")
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in SCHEDULE_COLUMNS
    )
    return stream.select(*passthrough_cols, *SCHEDULE_COLUMNS)


def with_file_order_index(df: DataFrame, name: str = "position") -> DataFrame:
    """Add a zero-based row index in file order, to recover the order of a stream that was written sorted.

    Spark does not preserve file order on read. Rows are therefore counted per input split, and only the splits are
    sorted; Spark already holds a list of those. Rows that were not read from a file are ordered by partition.
    """
    split_col, row_id_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("split", "serial", "shift")
    )
    split_key = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    keyed = df.withColumns(
        {split_col: split_key, row_id_col: F.monotonically_increasing_id()}
    )
    preceding_rows = F.sum("rows").over(
        Window.orderBy(_pad_task_numbers(F.col(split_col)["file"]), split_col)
    ) - F.col("rows")
    splits = keyed.groupBy(split_col).agg(
        F.count("*").alias("rows"), F.min(row_id_col).alias("first")
    )
    offsets = materialize(
        splits.select(split_col, (preceding_rows - F.col("first")).alias(offset_col)),
        "splits",
    )
    indexed = keyed.join(broadcast_if_small(*offsets), split_col, "left").withColumn(
        name, F.col(row_id_col) + F.col(offset_col)
    )
    return indexed.drop(split_col, row_id_col, offset_col)


def smoothed_weights(
    sizes: Weights, smoothing: float = SMOOTHING, max_epochs: float = MAX_EPOCHS
) -> Weights:
    """Return weights proportional to size ** smoothing, capped at `max_epochs` epochs per epoch of the largest source."""
    max_size = max(sizes.values(), default=0)
    return {
        name: min(max_size * (size / max_size) ** smoothing, max_epochs * size)
        for name, size in sizes.items()
    }


def to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights, parsed from their string form, to integer shares in lowest terms.

    The result is exact as long as the sum of the shares fits in a long.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    scale = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights.values())),
        2**_SHARE_BITS,
    )
    return {
        name: math.ceil(weight / total * scale)
        for name, weight in exact_weights.items()
    }


def _with_shares(sizes: DataFrame, weights: Weights | None) -> DataFrame:
    """Return the sources included in the mix, each with its integer weight as `share`."""
    spark, size = sizes.sparkSession, F.col("size")
    if weights is None:
        max_size, n_docs = (
            value or 1 for value in sizes.agg(F.max(size), F.sum(size)).first()
        )
        smoothed = F.least(
            max_size * F.pow(size / max_size, SMOOTHING), MAX_EPOCHS * size
        )
        scale = 2 ** (_SHARE_BITS - math.ceil(MAX_EPOCHS * n_docs).bit_length())
        return sizes.withColumn("share", F.ceil(smoothed * scale))
    weighted_sources = create_local_df(
        spark, ([name] for name in weights), "source string"
    )
    matched_sources = skew_join(
        sizes.select("source"),
        weighted_sources,
        "source",
        "left_semi",
        match_nulls=True,
    ).collect()
    shares = to_integer_shares({name: weights[name] for (name,) in matched_sources})
    shares_df = create_local_df(spark, shares.items(), "source string, share long")
    return skew_join(sizes, shares_df, "source", "inner", match_nulls=True)


def _build_schedule(sources: DataFrame, block_size: int, repeat: bool) -> CountedRows:
    """Return one row per stream position, with the schedule columns and the `rank` of the assigned document."""
    total_shares, n_sources = (
        value or 1 for value in sources.agg(F.sum("share"), F.count("*")).first()
    )

    def compute_deadline(block_expr: str) -> Column:
        return _multiply_divide(
            f"{block_expr} + 1", total_shares, "share", round_up=True
        )

    # With `repeat`, the stream ends when every source has finished an epoch; otherwise, just before any source repeats.
    end_index, end_agg = ("(size - 1)", F.max) if repeat else ("size", F.min)
    end_block = f"{end_index} div {block_size}"
    horizon = sources.agg(end_agg(compute_deadline(end_block))).first()[0] or 0
    blocks = (
        sources.withColumn(
            "blocks", _multiply_divide(horizon, "share", total_shares, round_up=True)
        )
        .withColumn(
            "run", F.expr(f"explode(sequence(0L, blocks - 1, {_BLOCKS_PER_RUN}))")
        )
        .repartition(get_shuffle_partitions(sources.sparkSession), "first_rank", "run")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(run, least(run + {_BLOCKS_PER_RUN}, blocks) - 1))"
            ),
        )
        .withColumns(
            {
                "release": _multiply_divide("block", total_shares, "share"),
                "deadline": compute_deadline("block"),
            }
        )
        .drop("source", "blocks", "run")
    )
    schedule = materialize(
        schedule_earliest_deadline_first(blocks, horizon + n_sources, "first_rank"),
        "schedule",
    ).rows

    end_position = F.expr(f"slot * {block_size} + {end_index} % {block_size}") + (
        1 if repeat else 0
    )
    stream_length = (
        schedule.filter(f"block = {end_block}").agg(end_agg(end_position)).first()[0]
        or 0
    )
    positions = (
        schedule.withColumn(
            "turn",
            F.expr(
                f"explode(sequence(block * {block_size}, (block + 1) * {block_size} - 1))"
            ),
        )
        .withColumns(
            {
                "rank": F.expr("first_rank + turn % size"),
                "position": F.expr(f"slot * {block_size} + turn % {block_size}"),
                "epoch": F.expr("turn div size"),
                "weight": F.col("share") / total_shares,
            }
        )
        .filter(F.col("position") < stream_length)
    )
    return CountedRows(positions.select("rank", *SCHEDULE_COLUMNS), stream_length)


def _multiply_divide(
    value: str | int, multiplier: str | int, divisor: str | int, round_up: bool = False
) -> Column:
    """Return value * multiplier / divisor as an integer. Uses decimals because the product may overflow a long."""
    rounding_offset = f"{divisor} - 1" if round_up else 0
    return F.expr(
        f"(cast({value} AS decimal(19)) * cast({multiplier} AS decimal(19)) + ({rounding_offset})) div {divisor}"
    )


def _pad_task_numbers(name: Column) -> Column:
    """Zero-pad the numbers in a file name so that they sort numerically.

    Spark pads task numbers to only five digits, so part-100000 would otherwise sort before part-10001.
    """
    return F.regexp_replace(
        F.regexp_replace(name, "[0-9]+", "0" * 10 + "$0"), "0*([0-9]{10,})", "$1"
    )
