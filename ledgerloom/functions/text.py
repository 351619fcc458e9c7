"""Cleaning, matching, masking and formatting text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digits_only(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def contains_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the text contains `pattern`, ignoring ASCII case. Only the LIKE wildcards % and _ are special."""
    like_pattern = re.sub("%+", "%", f"%{pattern}%").replace("\\", "\\\\")
    return F.like(ascii_lower(text), ascii_lower(F.lit(like_pattern)))


def normalize_name(name: Column | str) -> Column:
    """Trim a name and collapse its whitespace to single spaces. Blank names become null."""
    return null_if_empty(F.regexp_replace(strip_whitespace(name), r"\s+", " "))


def build_email_address(name: Column | str, domain: str) -> Column:
    """Build first.last@domain from the lowercased name. A single-word name is used as both first and last."""
    normalized = normalize_name(name)
    local_part = F.concat(
        F.substring_index(normalized, " ", 1),
        F.lit("."),
        F.substring_index(normalized, " ", -1),
    )
    return F.concat(F.lower(local_part), F.lit(f"@{domain}"))


def branch_label(city: Column | str, branch_id: Column | str) -> Column:
    """Return a label such as 'Tampa Branch 7' for BR007, or null if the id has no digits."""
    return F.concat(
        city,
        F.lit(" Branch "),
        null_if_empty(F.regexp_extract(branch_id, "0*([0-9]+)", 1)),
    )


def mask_number(number: Column | str, mask: str) -> Column:
    """Return `mask` followed by the last four digits, or null if there are fewer than four."""
    last_four = F.right(digits_only(number), F.lit(4))
    return F.when(F.length(last_four) == 4, F.concat(F.lit(mask), last_four))


def format_kpi_value(value: Column, kpi_format: Column) -> Column:
    """Format a KPI as currency ($1,234.50), percent (8.3%) or an integer (1,235), rounding half away from zero."""

    def round_to(places: int) -> Column:
        return value.try_cast(f"decimal(38,{places})")

    return (
        F.when(
            kpi_format == "currency",
            F.concat(F.lit("$"), F.format_number(round_to(2), 2)),
        )
        .when(kpi_format == "percent", F.concat(round_to(1).cast("string"), F.lit("%")))
        .otherwise(F.format_number(round_to(0), 0))
    )
