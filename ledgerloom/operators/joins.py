"""Joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import quoted

MAX_BROADCAST_ROWS = 500_000


def is_small(size: int) -> bool:
    return size <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known row count is small. Larger ones are left to a shuffle join."""
    return F.broadcast(rows) if is_small(size) else rows


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join skewed `rows` to `other` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next
    operator doesn't rely on the join's partitioning. A plain join to an aggregate over the same key
    meets neither condition, and the hot key ends up in one task. Null-safe equality partitions by
    a derived key, which meets both, at the cost of one extra shuffle of the aggregate.

    Outer, semi and anti joins split only `rows`, so `other` should have few rows per key.
    """
    key = [key] if isinstance(key, str) else key
    aliases = {name: f"_other_key_{index}" for index, name in enumerate(key)}
    if not match_nulls:
        key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key)
        if how in ("inner", "left_semi"):
            rows = rows.filter(key_not_null)
        else:
            other = other.filter(key_not_null)
    join_condition = F.expr(
        " AND ".join(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    parent_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join `parents` to `children`, handling skew on the child side.

    Spark can't split the right side of a left join, but it can split either side of an inner join.
    Each key without children, including null, gets one all-null child so that an inner join can be used.
    Pass `parent_keys`, any DataFrame containing all parent keys, to avoid computing expensive `parents` twice.
    """
    valid_children = children.dropna(subset=[key])
    keys = (parents if parent_keys is None else parent_keys).select(
        key, F.lit(False).alias("_has_child")
    )
    key_flags = keys.union(valid_children.select(key, F.lit(True))).union(
        parents.sparkSession.sql("VALUES (NULL, false)")
    )
    unmatched_keys = (
        key_flags.groupBy(key)
        .agg(F.bool_or("_has_child").alias("_has_child"))
        .filter("NOT _has_child")
    )
    return skew_join(
        parents,
        valid_children.unionByName(unmatched_keys.select(key), True),
        key,
        "inner",
        match_nulls=True,
    )
