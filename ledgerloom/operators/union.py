"""Union the results of several tables so that they share one job and one shuffle."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import create_local_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_schema(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames, starting from an empty DataFrame with the given `schema`."""
    return union_all([create_local_df(spark, [], schema), *dfs])
