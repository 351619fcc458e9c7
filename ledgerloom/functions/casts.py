"""Strict casts from raw strings to typed values.

These helpers build SQL strings rather than Column objects: they are applied to every column of every
table, and one selectExpr call is much cheaper to plan than hundreds of Column operations.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerloom.entities import AMOUNT, DATE, INTEGER, REAL, TEXT, TIME

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Spark's built-in casts are more lenient: they parse "2026" as a date and "1e3" or " 7 " as a number.
_PATTERNS_BY_TYPE = {
    INTEGER: INTEGER_PATTERN,
    AMOUNT: DECIMAL_PATTERN,
    REAL: DECIMAL_PATTERN,
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def cast_sql(name: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts a column to `target_type`, yielding null for malformed or out-of-range values."""
    column = quoted(name)
    if source_type == target_type:
        return column
    cast_expr = f"try_cast({column} AS {target_type})"
    if source_type == TEXT and target_type in _PATTERNS_BY_TYPE:
        return rf"CASE WHEN {column} RLIKE r'\A{_PATTERNS_BY_TYPE[target_type]}\z' THEN {cast_expr} END"
    return cast_expr


def conform_to_schema(
    df: DataFrame, column_types: Mapping[str, str], count_failures_as: str | None = None
) -> DataFrame:
    """Select and cast the columns in `column_types`, matching case-insensitively. Missing columns are null.

    If set, `count_failures_as` names an extra column with the number of failed casts in each row.
    """
    source_columns = {name.lower(): (name, data_type) for name, data_type in df.dtypes}
    select_exprs, failure_exprs = [], ["0"]
    for name, target_type in column_types.items():
        if name.lower() not in source_columns:
            select_exprs.append(f"CAST(NULL AS {target_type}) AS {quoted(name)}")
            continue
        source_name, source_type = source_columns[name.lower()]
        cast_expr = cast_sql(source_name, source_type, target_type)
        select_exprs.append(f"{cast_expr} AS {quoted(name)}")
        if source_type != target_type:
            failure_exprs.append(
                f"int({cast_expr} IS NULL) - int({quoted(source_name)} IS NULL)"
            )
    if count_failures_as:
        select_exprs.append(
            f"{' + '.join(failure_exprs)} AS {quoted(count_failures_as)}"
        )
    return df.selectExpr(*select_exprs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for charts and pandas, which expect floating-point numbers."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.expr(f"double({quoted(name)})") for name in decimal_columns}
    )


def time_literal(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, independent of the session and system time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat(sep=' ')}'")
