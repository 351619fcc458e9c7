"""Deduplication and merge operators that select the rows a load adds to a table.

Only business columns are compared; system columns are passed through. Duplicates and versions
are collapsed by partial aggregation, so a heavily repeated row or key doesn't cause a skewed task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import business_columns
from ledgerloom.functions.casts import quoted
from ledgerloom.operators.joins import is_small, skew_join
from ledgerloom.sources.key_index import find_existing_keys
from ledgerloom.sources.scratch import CountedRows
from ledgerloom.sources.table import Table


def has_null_key(key_cols: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join([*(f"{quoted(name)} IS NULL" for name in key_cols), "false"])
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on the business columns, keeping the maximum of each remaining system column."""
    business_cols = business_columns(df.columns)
    system_aggs = [
        F.max(quoted(name)).alias(name)
        for name in df.columns
        if name not in business_cols
    ]
    return (
        df.groupBy(*map(quoted, business_cols)).agg(*system_aggs)
        if system_aggs
        else df.distinct()
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_cols` and then the other columns (ascending, nulls first).

    Unlike dropDuplicates, the result never depends on partitioning. Null is treated as a regular key value.
    """
    sort_cols = [
        quoted(name)
        for name in dict.fromkeys([*order_cols, *df.columns])
        if name not in key_cols
    ]
    first_rows = df.groupBy(*map(quoted, key_cols)).agg(
        F.expr(f"min(struct({', '.join(sort_cols)})) AS _first")
    )
    return first_rows.selectExpr(
        *(("" if name in key_cols else "_first.") + quoted(name) for name in df.columns)
    )


def latest_per_key(raw_df: DataFrame, key_col: str) -> DataFrame:
    """Return the business columns of the most recently imported row for each non-null key."""
    columns = list(map(quoted, business_columns(raw_df.columns)))
    age_expr = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - _imported_at AS _age"
    valid_df = raw_df.filter(f"{quoted(key_col)} IS NOT NULL").selectExpr(
        *columns, age_expr
    )
    return first_per_key(valid_df, [key_col], ["_age"]).drop("_age")


def get_known_keys(
    staging: Table, incoming: CountedRows, key_cols: Sequence[str]
) -> DataFrame:
    """Return the staged keys to check incoming rows against, without shuffling all of a large table's keys.

    A small load filters the scan by broadcasting the 8-byte hashes of its keys. A large load
    is joined to the table's bucketed index. An empty load reads no keys.
    """
    columns = list(map(quoted, key_cols))
    if not staging.row_count:
        return incoming.rows.selectExpr(*columns).limit(0)
    staged_keys = staging.read().selectExpr(*columns)
    if incoming.size and is_small(staging.row_count):
        return staged_keys
    if is_small(incoming.size):
        incoming_hashes = F.broadcast(
            incoming.rows.select(F.xxhash64(*columns).alias("_hash"))
        )
        return staged_keys.join(
            incoming_hashes, F.xxhash64(*columns) == F.col("_hash"), "left_semi"
        ).distinct()
    return find_existing_keys(staging, incoming.rows, key_cols)


def get_new_key_versions(
    incoming: DataFrame, known_keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all distinct rows whose key is not in `known_keys`. A key containing a null is always treated as new."""
    return skew_join(deduplicate_rows(incoming), known_keys, key_cols, "left_anti")


def first_per_new_key(
    incoming: DataFrame,
    known_keys: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the first row by `order_cols` for each key not in `known_keys`, using null-safe equality."""
    return skew_join(
        first_per_key(incoming, key_cols, order_cols),
        known_keys,
        key_cols,
        "left_anti",
        match_nulls=True,
    )


def get_new_rows(incoming: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the distinct rows not in `known_keys`, comparing all business columns with null-safe equality."""
    return skew_join(
        deduplicate_rows(incoming),
        known_keys,
        known_keys.columns,
        "left_anti",
        match_nulls=True,
    )


def upsert(
    current: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `current`, returning one row per key. Keys are matched with null-safe equality."""
    combined_df = current.withColumn("_stale", F.lit(True)).unionByName(
        updates.withColumn("_stale", F.lit(False))
    )
    return first_per_key(combined_df, key_cols, ["_stale"]).drop("_stale")
