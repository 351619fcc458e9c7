"""Pure-Python reference implementation of the import and merge rules, used to verify the Spark jobs."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

# Null markers, keys and types are redefined here so that tests catch errors in the library's definitions.
NULL_MARKERS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}
ENTITY_KEYS = {
    "CustomerProfiles": ["customer_id"],
    "CustomerDocuments": ["document_id"],
    "CustomerPreferences": ["preference_id"],
    "AccountProducts": ["account_id"],
    "AccountStatements": ["account_id", "statement_date"],
    "AccountLimits": ["account_id", "effective_date"],
    "AccountBeneficiaries": ["beneficiary_id"],
    "PendingTransactions": ["transaction_id"],
    "FailedTransactions": ["transaction_id"],
    "RecurringPayments": ["payment_id"],
    "TransactionDisputes": ["dispute_id"],
    "Loans": ["loan_id"],
    "CreditCards": ["card_id"],
    "Investments": ["investment_id"],
    "SavingsGoals": ["goal_id"],
    "Branches": ["branch_id"],
    "AtmLocations": ["atm_id"],
    "Employees": ["employee_id"],
    "AuditLog": ["log_id"],
    "MonthlyBalances": ["account_id", "month"],
    "CategorySpending": ["account_id", "category", "month"],
    "MerchantFrequency": ["account_id", "merchant_name"],
}
TEXT = "string"
INTEGER = "bigint"
AMOUNT = "decimal(18,2)"
REAL = "double"
DATE = "date"
TIME = "timestamp_ntz"
_TYPE_BY_NAME = {
    INTEGER: r"term_months|available_24h|deposit_enabled|verified|marketing_opt_in|.*_count",
    AMOUNT: r".*(balance|amount|_price|_limit)|(total|daily)_.*|principal|interest_rate|monthly_payment|outstanding"
    r"|available_credit|apr|quantity|current_value|withdrawal_fee|avg_transaction",
    REAL: r"latitude|longitude",
    DATE: r".*_date|.*_visit|next_execution|expected_clear",
    TIME: r"timestamp",
}
_TYPE_EXCEPTIONS = {
    ("PendingTransactions", "created_date"): TIME,
    ("CreditCards", "expiry_date"): TEXT,
}

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_CONVERSIONS = {
    INTEGER: (r"[+-]?\d+", int),
    AMOUNT: (
        _NUMBER_PATTERN,
        lambda text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP),
    ),
    REAL: (_NUMBER_PATTERN, float),
    DATE: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    TIME: (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat),
}
_END_SENTINEL = "\uf8ff"


def read_captured_files(folder: Path) -> dict[date, dict[str, bytes]]:
    """Reassemble the files in a landing_lines table, grouped by arrival date in ascending order."""
    chunks = defaultdict(list)
    arrival_dates = defaultdict(list)
    for line in (
        pq.read_table(folder / "landing_lines.parquet").sort_by("line_no").to_pylist()
    ):
        chunks[line["file_name"]].append(line["content"])
        arrival_dates[line["file_name"]].append(line["arrived_at"].date())
    files_by_date = defaultdict(dict)
    for name, file_chunks in chunks.items():
        files_by_date[max(arrival_dates[name])][name] = b"".join(file_chunks)
    return dict(sorted(files_by_date.items()))


def decode(content: bytes) -> tuple[str, str]:
    try:
        return content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return content.removeprefix(b"\xef\xbb\xbf").decode("latin-1"), "latin-1"


def parse_csv(content: bytes) -> tuple[list[str], list[list[str]], bool]:
    """Return a CSV file's normalized header, its records, and whether it is malformed."""
    # The sentinel parses as a separate record unless the file ends inside an unclosed quoted field.
    *records, last_record = csv.reader(
        io.StringIO(f"{decode(content)[0]}\n{_END_SENTINEL}", newline="")
    )
    header, *records = [record for record in records if record] or [[]]
    malformed = last_record != [_END_SENTINEL] or any(
        len(record) > len(header) for record in records
    )
    return [" ".join(name.split()) for name in header], records, malformed


def parse_file_name(file_name: str) -> tuple[str, str | None]:
    stem, file_date = re.fullmatch(r"(.+?)(?:_(\d{8}))?\.csv", file_name).groups()
    return "".join(word.capitalize() for word in stem.split("_")), file_date


def get_column_type(entity: str, column: str) -> str:
    matching_types = (
        dtype
        for dtype, pattern in _TYPE_BY_NAME.items()
        if entity in ENTITY_KEYS and re.fullmatch(pattern, column)
    )
    return _TYPE_EXCEPTIONS.get((entity, column), next(matching_types, TEXT))


def try_cast(value, dtype: str):
    if dtype == TEXT or not isinstance(value, str):
        return value
    pattern, convert = _CONVERSIONS[dtype]
    try:
        return convert(value) if re.fullmatch(pattern, value) else None
    except ValueError:
        return None


@dataclass
class LoadModel:
    """In-memory raw and staging tables per entity. Rows are dicts keyed by lowercase column name."""

    keys: Mapping[str, list[str]] = field(default_factory=lambda: ENTITY_KEYS)
    columns: dict[str, list[str]] = field(default_factory=dict)
    raw: dict[str, list[dict]] = field(default_factory=lambda: defaultdict(list))
    staged: dict[str, list[dict]] = field(default_factory=lambda: defaultdict(list))

    def import_files(self, files: Mapping[str, bytes]) -> list[tuple]:
        """Import the CSV files and return (file name, table, status, row count) for each."""
        file_names = sorted(name for name in files if name.endswith(".csv"))
        return [
            (name, f"raw{parse_file_name(name)[0]}", *self._import(name, files[name]))
            for name in file_names
        ]

    def merge_all(self, run=None) -> list[tuple]:
        return [self.merge(entity, run) for entity in sorted(self.columns)]

    def merge(self, entity: str, run=None) -> tuple:
        """Insert distinct raw rows whose key is not yet in staging, scanning the full raw table.

        Return (entity, status, raw row count, inserted row count, staged row count).
        """
        raw = self.raw[entity]
        staged = self.staged[entity]
        key_columns = self.keys.get(entity)
        if not raw or not set(key_columns or ()) <= set(self.columns[entity]):
            return entity, "missing_key" if raw else "empty", len(raw), 0, len(staged)
        schema = {
            name.lower(): get_column_type(entity, name.lower())
            for name in self.columns[entity]
        }
        existing_keys = {
            tuple(row.get(name) for name in key_columns or schema) for row in staged
        }
        existing_keys = {
            key for key in existing_keys if not (key_columns and None in key)
        }
        distinct_rows = {
            tuple(try_cast(row.get(name), dtype) for name, dtype in schema.items())
            for row in raw
        }
        candidate_rows = [
            dict(zip(schema, row_values), _run=run) for row_values in distinct_rows
        ]
        new_rows = [
            row
            for row in candidate_rows
            if tuple(row[name] for name in key_columns or schema) not in existing_keys
        ]
        staged.extend(new_rows)
        return entity, "success", len(raw), len(new_rows), len(staged)

    def _import(self, file_name: str, content: bytes) -> tuple[str, int]:
        (entity, file_date), (header, records, malformed) = parse_file_name(
            file_name
        ), parse_csv(content)
        if not header:
            return "no_header", 0
        column_names = [column.lower() for column in header]
        if set(column_names) != {
            column.lower() for column in self.columns.get(entity, header)
        }:
            return "column_mismatch", 0
        if malformed:
            return "malformed", 0
        self.columns.setdefault(entity, header)
        rows = [
            {
                column: text
                for column, text in zip(column_names, record)
                if text not in NULL_MARKERS
            }
            for record in records
        ]
        rows = [
            {**row, "_source_file": file_name, "_file_date": file_date}
            for row in rows
            if row
        ]
        self.raw[entity].extend(rows)
        return "imported", len(rows)


def values(rows: list[dict], columns) -> list[tuple]:
    """Select `columns` from the model rows and return them as tuples."""
    return [tuple(row.get(name.lower()) for name in columns) for row in rows]
