"""Small extracts for tests. All names, addresses and numbers in them are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.entities import (
    AMOUNT,
    CORE_ENTITIES,
    DATE,
    INTEGER,
    LOG_SCHEMA,
    RAW_LINEAGE,
    REAL,
    TEXT,
    TIME,
    Entity,
    file_stem,
)

ARROW_TYPES = {
    TEXT: pa.string(),
    INTEGER: pa.int64(),
    AMOUNT: pa.decimal128(18, 2),
    REAL: pa.float64(),
    DATE: pa.date32(),
    TIME: pa.timestamp("us"),
}
LOG_COLUMNS = dict(column.split() for column in LOG_SCHEMA.split(", "))
DEFAULT_LINEAGE = {
    "_imported_at": datetime(2026, 3, 2, 8, 30),
    "_source_file": "drop_20260302.csv",
}

VALUES_BY_TYPE = {
    TEXT: ["", " ", "NA", "a", "A", 'say "hi",\r\nback\\', "#é", "\U0001f3e6", "Ａ"],
    INTEGER: [-1, 0, 1, 2, 12, 360, 1200, 1201],
    AMOUNT: [
        Decimal(text)
        for text in (
            "-1500.25",
            "-1.01",
            "0",
            "0.01",
            "0.06",
            "1",
            "1.01",
            "7.5",
            "100",
            "2500.5",
        )
    ],
    REAL: [0.0, -12.5, 0.000001],
    DATE: [date(2016, 2, 29), date(2026, 2, 20), date(2026, 3, 22), date(2026, 4, 30)],
    # The second timestamp doesn't exist in time zones that start daylight saving time that night.
    TIME: [
        datetime(2026, 3, *day_and_time)
        for day_and_time in ((1, 23, 59, 59), (8, 2, 30), (16,), (20, 9))
    ],
}
VALUES_BY_NAME = {
    "name": ["Ran", " BRANDT  o'Neil ", "fran\tde la Cruz", "Rán Öz", "x", "  ", ""],
    "email": [
        f"{name}@mail.invalid" for name in ("a", "A", " a", "É", "é", *range(150))
    ]
    + ["", " "],
    "phone": [f"+999-{number}" for number in range(150)] + ["(999) 7", "n/a"],
    "city": [
        "Ashby",
        "ashby",
        "Brook",
        "Cole",
        *(f"Town {number}" for number in range(30)),
    ],
    "state": ["QA", "QB"],
    "segment": ["premium", "private", "retail", "Premium", "premium ", "Unknown"],
    "risk_rating": ["high", "medium", "low", "HIGH", "Unknown"],
    "status": [
        "active",
        "Active",
        "dormant",
        "pending",
        "failed",
        "operational",
        "defaulted",
        "paid_off",
    ],
    "account_type": ["checking", "savings", "credit", "Unknown"],
    "loan_type": ["auto", "mortgage", "Unknown"],
    "currency": ["USD", "EUR"],
    "transaction_type": ["credit", "debit", "Credit"],
    "error_code": ["E001", "E005", "e001", "E001 ", "E999"],
    "account_number": ["XXXX1234", "12-3", "1 2 3 4 5", "١٢٣٤"],
    "card_number": ["0000-0000-0000-0042", "**** 987", "x9y8z7w6"],
    "operation": ["csv_import", "raw_to_stg", "csv_import_failed"],
    "table_name": ["rawLoans", "rawloans", "stgLoans"],
    "_source_file": ["drop.csv", "drop_20260301.csv", "Drop_20260399.csv"],
    "_file_date": ["20260301", "20260320", "20260230", "2026031"],
}
NON_NULLABLE_COLUMNS = {"_imported_at", "_source_file", "operation"}


def write_extracts(
    folder: Path,
    rows_by_entity: Mapping[Entity, Sequence[dict]],
    log: Sequence[dict] = (),
) -> str:
    """Write all core extracts and the ETL log. Omitted tables are empty and omitted data columns are null."""
    for entity in CORE_ENTITIES:
        records = [{**DEFAULT_LINEAGE, **row} for row in rows_by_entity.get(entity, [])]
        _write(
            folder / f"raw_{file_stem(entity.name)}.parquet",
            {**entity.columns, **RAW_LINEAGE},
            records,
        )
    _write(folder / "etl_log.parquet", LOG_COLUMNS, log)
    return str(folder)


def write_edge_case_extracts(folder: Path, seed: int = 7) -> str:
    """Write extracts sampled from small value pools, so nulls, duplicates, multiple versions per key and ties are common."""
    rng = random.Random(seed)
    value_pools = dict(VALUES_BY_NAME)
    for entity in CORE_ENTITIES:
        prefix, digits = entity.id_format
        valid_ids = [f"{prefix}{number:0{digits}d}" for number in range(1, 40)]
        malformed_ids = [
            valid_ids[1].lower(),
            f"{valid_ids[2]} ",
            f"{prefix}1234567890x",
            f"{prefix}x",
            prefix + "9" * 19,
        ]
        value_pools.setdefault(
            entity.key[0], valid_ids + malformed_ids + valid_ids[:1] * 20
        )

    def generate_row(columns: Mapping[str, str]) -> dict:
        return {
            name: (
                rng.choice(value_pools.get(name, VALUES_BY_TYPE[dtype]))
                if name in NON_NULLABLE_COLUMNS or rng.random() > 0.15
                else None
            )
            for name, dtype in columns.items()
        }

    tables = {}
    for entity in CORE_ENTITIES:
        base_rows = [generate_row(entity.columns) for _ in range(70)]
        updated_rows = [
            {**row, **generate_row(dict([rng.choice(list(entity.columns.items()))]))}
            for row in base_rows[:25]
        ]
        tables[entity] = [
            {**record, **generate_row(RAW_LINEAGE)}
            for record in base_rows + updated_rows + base_rows[15:40]
        ]
    return write_extracts(
        folder,
        tables,
        [{**generate_row(LOG_COLUMNS), "id": 3 * number} for number in range(1, 60)],
    )


def _write(path: Path, columns: Mapping[str, str], records: Sequence[dict]) -> None:
    def coerce_value(name: str, value):
        return (
            Decimal(str(value))
            if columns[name] == AMOUNT and value is not None
            else value
        )

    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    rows = [
        {name: coerce_value(name, value) for name, value in record.items()}
        for record in records
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
