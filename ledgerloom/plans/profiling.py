"""Profiling of raw text data: type inference, malformed values and encoding checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.entities import RAW_PREFIX, TEXT, business_columns, get_declared_types
from ledgerloom.functions.casts import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cast_sql,
    quoted,
)
from ledgerloom.operators.union import union_with_schema
from ledgerloom.session import create_local_df
from ledgerloom.sources.tables import Tables

# A number starts with a space, a sign, a decimal point or a digit, all of which sort before the colon.
_VALUE_TYPE_SQL = rf"""
    CASE WHEN value < ':' AND value RLIKE r'\A *{DECIMAL_PATTERN}([eE]{INTEGER_PATTERN})? *\z'
         THEN if(value RLIKE r'\A *{INTEGER_PATTERN} *\z' AND try_cast(value AS bigint) IS NOT NULL, 'integer', 'real')
         WHEN value RLIKE r'(?i)\A *(true|false) *\z' THEN 'boolean'
         ELSE 'text' END"""
_NARROWEST_TYPE_SQL = """
    CASE WHEN bool_and(kind = 'integer') THEN 'integer'
         WHEN bool_and(kind IN ('integer', 'real')) THEN 'real'
         WHEN bool_and(kind = 'boolean') THEN 'boolean'
         ELSE 'text' END"""


def infer_types(tables: Tables) -> DataFrame:
    """Infer the narrowest type (integer, real, boolean or text) that fits every value of each raw column.

    There is no sampling, so a single mismatched value makes a column text; non_numeric_count reports
    the number of non-numeric values. Date columns and columns without values are inferred as text.
    """
    column_metadata, value_dfs = [], []
    for table_name in tables.raw_names():
        raw_df = tables.read(table_name)
        data_columns = business_columns(raw_df.columns)
        column_metadata += [
            (table_name, position, column.lower())
            for position, column in enumerate(data_columns)
        ]
        string_casts = ", ".join(f"string({quoted(column)})" for column in data_columns)
        exploded_df = raw_df.selectExpr(
            f"posexplode(array({string_casts})) AS (position, value)"
        )
        value_dfs.append(exploded_df.withColumn("table_name", F.lit(table_name)))
    profiles_df = (
        union_with_schema(
            tables.spark, value_dfs, "table_name string, position int, value string"
        )
        .filter("value IS NOT NULL")
        .groupBy("table_name", "position", F.expr(_VALUE_TYPE_SQL).alias("kind"))
        .count()
        .groupBy("table_name", "position")
        .agg(
            F.expr(_NARROWEST_TYPE_SQL).alias("inferred_type"),
            F.expr("sum(count) AS value_count"),
            F.expr(
                "sum(if(kind IN ('integer', 'real'), 0, count)) AS non_numeric_count"
            ),
        )
    )
    return (
        create_local_df(
            tables.spark,
            column_metadata,
            "table_name string, position int, column_name string",
        )
        .join(profiles_df, ["table_name", "position"], "left")
        .fillna({"inferred_type": "text", "value_count": 0, "non_numeric_count": 0})
        .drop("position")
    )


def find_malformed_values(tables: Tables) -> DataFrame:
    """Count raw values that staging casts to null, per file and column, with the minimum value as an example."""
    schema = "table_name string, source_file string, column_name string, declared_type string, value string"
    value_dfs = []
    for table_name in tables.raw_names():
        raw_df, declared_types = tables.read(table_name), get_declared_types(
            table_name.removeprefix(RAW_PREFIX)
        )
        text_columns = {
            column.lower() for column, data_type in raw_df.dtypes if data_type == TEXT
        }
        checks = [
            f"'{column}', '{target_type}', if({cast_sql(column, TEXT, target_type)} IS NULL, {quoted(column)}, NULL)"
            for column, target_type in declared_types.items()
            if target_type != TEXT and column in text_columns
        ]
        if checks:
            stack_sql = f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, declared_type, value)"
            value_dfs.append(
                raw_df.selectExpr(
                    f"'{table_name}' AS table_name",
                    "_source_file AS source_file",
                    stack_sql,
                )
            )
    return (
        union_with_schema(tables.spark, value_dfs, schema)
        .filter("value IS NOT NULL")
        .groupBy("table_name", "source_file", "column_name", "declared_type")
        .agg(F.count("*").alias("malformed_count"), F.min("value").alias("example"))
    )


def find_non_ascii_characters(tables: Tables) -> DataFrame:
    """Return the distinct non-ASCII characters of each imported file that has any, to detect encoding errors."""

    def extract_non_ascii(df: DataFrame) -> DataFrame:
        row_text = F.concat_ws("", *map(quoted, business_columns(df.columns)))
        non_ascii_char = F.explode(
            F.regexp_extract_all(row_text, F.lit(r"[^\x00-\x7F]"), 0)
        )
        return df.select(
            F.col("_source_file").alias("file_name"), non_ascii_char.alias("found")
        )

    char_dfs = (
        extract_non_ascii(tables.read(table_name)) for table_name in tables.raw_names()
    )
    by_file = union_with_schema(
        tables.spark, char_dfs, "file_name string, found string"
    ).groupBy("file_name")
    return by_file.agg(
        F.array_join(F.sort_array(F.collect_set("found")), "").alias("non_ascii")
    )
