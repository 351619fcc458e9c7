"""Export a table as a date-stamped CSV that the importer can ingest."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import REAL, business_columns, file_stem
from ledgerloom.functions.casts import conform_to_schema, quoted
from ledgerloom.sources.csv_reader import CsvOptions
from ledgerloom.sources.landing import SUFFIX, LandingBatch, find_landing_file

# By default Spark writes very small and large doubles in scientific notation, which staging treats as malformed.
_PLAIN_DOUBLE_FORMAT = "0.0" + "#" * 29


def export_csv(
    df: DataFrame, output_dir: str, entity_name: str, export_date: date
) -> str:
    """Write the business columns to output_dir/{base}_{YYYYMMDD}.csv and return that path.

    The output is a directory of UTF-8 part files, each with a header, so tasks can write in parallel.
    It overwrites any earlier export for the same entity and date.
    """
    path = f"{output_dir}/{file_stem(entity_name)}_{export_date:%Y%m%d}{SUFFIX}"
    column_types = dict(df.dtypes)
    select_exprs = [
        (
            f"format_number({quoted(name)}, '{_PLAIN_DOUBLE_FORMAT}') AS {quoted(name)}"
            if column_types[name] == REAL
            else quoted(name)
        )
        for name in business_columns(df.columns)
    ]
    df.selectExpr(*select_exprs).write.mode("overwrite").options(
        header=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        emptyValue="",
        # In a single-column file, an unquoted empty field would be a blank line, which is skipped on read.
        quoteAll=len(select_exprs) == 1,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
    ).csv(path)
    return path


def read_export(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read an export exactly as written: only empty fields are null, and all-null rows are preserved."""
    landing_file = find_landing_file(spark, path)
    batch = LandingBatch(
        spark,
        [landing_file],
        CsvOptions(trim_headers=False, skip_empty_rows=False, null_marks=("",)),
    )
    return conform_to_schema(
        batch.rows([landing_file], list(column_types)), column_types
    )
