"""Prefixed sequential ids such as BR007."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.entities import IdFormat


def parse_id_number(identifier: Column | str, id_format: IdFormat) -> Column:
    """Parse the number after the prefix, e.g. 12 for BR12x; null if it has no digits or more than 18.

    The prefix is skipped by length and is not validated.
    """
    pattern = rf"(?s)\A.{{{len(id_format.prefix)}}}([0-9]{{1,18}})(?![0-9])"
    return F.regexp_extract(identifier, pattern, 1).try_cast("bigint")


def high_water_mark(identifier: Column | str, id_format: IdFormat) -> Column:
    """Return an aggregate expression for the maximum id number, or 0 if there is none."""
    return F.zeroifnull(F.max(parse_id_number(identifier, id_format)))


def format_id(number: Column, id_format: IdFormat) -> Column:
    """Format a number as a prefixed, zero-padded id. Unlike plain lpad, this never truncates long numbers."""
    return F.concat(
        F.lit(id_format.prefix), _zero_pad(number.cast("string"), id_format.digits)
    )


def _zero_pad(digits: Column, width: int) -> Column:
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
