"""Bank entity definitions: schemas, merge keys, id formats and table names."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

TEXT = "string"
INTEGER = "bigint"
AMOUNT = "decimal(18,2)"
REAL = "double"
DATE = "date"
TIME = "timestamp_ntz"

RAW_PREFIX = "raw"
STAGING_PREFIX = "stg"
REPORT_PREFIX = "rpt"
ARCHIVE_PREFIX = "archive"
SYSTEM_PREFIX = "_"

LOG_TABLE = "_etl_log"
METADATA_TABLE = "_etl_metadata"
LOG_SCHEMA = (
    "id bigint, operation string, table_name string, rows_affected bigint, status string, "
    "message string, started_at timestamp_ntz, completed_at timestamp_ntz"
)
RAW_LINEAGE = {"_imported_at": TIME, "_source_file": TEXT, "_file_date": TEXT}

MergeKeys = Mapping[str, Sequence[str]]


class IdFormat(NamedTuple):
    """Ids are `prefix` followed by a number zero-padded to at least `digits`."""

    prefix: str
    digits: int


@dataclass(frozen=True)
class Entity:
    """A source entity, with its business columns in file order."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str] = field(compare=False, repr=False)
    id_format: IdFormat | None = None

    @property
    def raw_table(self) -> str:
        return raw_table(self.name)

    @property
    def staging_table(self) -> str:
        return staging_table(self.name)


def raw_table(entity: str) -> str:
    return RAW_PREFIX + entity


def staging_table(entity: str) -> str:
    return STAGING_PREFIX + entity


def file_stem(entity: str) -> str:
    """Return the snake_case base name of an entity's files, e.g. atm_locations for AtmLocations."""
    return re.sub(r"(?<=.)(?=[A-Z])", "_", entity).lower()


def business_columns(columns: Sequence[str]) -> list[str]:
    """Return the business columns, excluding system columns (those prefixed with an underscore)."""
    return [name for name in columns if not name.startswith(SYSTEM_PREFIX)]


CUSTOMERS = Entity(
    "CustomerProfiles",
    ("customer_id",),
    dict(
        customer_id=TEXT,
        name=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        segment=TEXT,
        risk_rating=TEXT,
        created_date=DATE,
        status=TEXT,
    ),
    IdFormat("CUST", 6),
)
ACCOUNTS = Entity(
    "AccountProducts",
    ("account_id",),
    dict(
        account_id=TEXT,
        customer_id=TEXT,
        branch_id=TEXT,
        account_type=TEXT,
        account_number=TEXT,
        balance=AMOUNT,
        currency=TEXT,
        opened_date=DATE,
        status=TEXT,
    ),
    IdFormat("ACC", 8),
)
LOANS = Entity(
    "Loans",
    ("loan_id",),
    dict(
        loan_id=TEXT,
        account_id=TEXT,
        loan_type=TEXT,
        principal=AMOUNT,
        interest_rate=AMOUNT,
        term_months=INTEGER,
        monthly_payment=AMOUNT,
        outstanding=AMOUNT,
        start_date=DATE,
        end_date=DATE,
        status=TEXT,
    ),
    IdFormat("LOAN", 6),
)
CARDS = Entity(
    "CreditCards",
    ("card_id",),
    dict(
        card_id=TEXT,
        account_id=TEXT,
        card_number=TEXT,
        card_type=TEXT,
        credit_limit=AMOUNT,
        available_credit=AMOUNT,
        apr=AMOUNT,
        expiry_date=TEXT,
        status=TEXT,
    ),
    IdFormat("CARD", 6),
)
INVESTMENTS = Entity(
    "Investments",
    ("investment_id",),
    dict(
        investment_id=TEXT,
        account_id=TEXT,
        asset_type=TEXT,
        symbol=TEXT,
        quantity=AMOUNT,
        purchase_price=AMOUNT,
        current_price=AMOUNT,
        current_value=AMOUNT,
        purchase_date=DATE,
    ),
    IdFormat("INV", 6),
)
PENDING_TRANSACTIONS = Entity(
    "PendingTransactions",
    ("transaction_id",),
    dict(
        transaction_id=TEXT,
        account_id=TEXT,
        amount=AMOUNT,
        currency=TEXT,
        transaction_type=TEXT,
        description=TEXT,
        status=TEXT,
        created_date=TIME,
        expected_clear=DATE,
    ),
    IdFormat("TXN", 8),
)
FAILED_TRANSACTIONS = Entity(
    "FailedTransactions",
    ("transaction_id",),
    dict(
        transaction_id=TEXT,
        account_id=TEXT,
        amount=AMOUNT,
        currency=TEXT,
        transaction_type=TEXT,
        error_code=TEXT,
        error_message=TEXT,
        attempted_date=DATE,
        merchant=TEXT,
    ),
    IdFormat("FTXN", 7),
)
BRANCHES = Entity(
    "Branches",
    ("branch_id",),
    dict(
        branch_id=TEXT,
        branch_name=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        postal_code=TEXT,
        phone=TEXT,
        hours=TEXT,
        services=TEXT,
    ),
    IdFormat("BR", 3),
)
EMPLOYEES = Entity(
    "Employees",
    ("employee_id",),
    dict(
        employee_id=TEXT,
        branch_id=TEXT,
        name=TEXT,
        role=TEXT,
        email=TEXT,
        phone=TEXT,
        hire_date=DATE,
        status=TEXT,
    ),
    IdFormat("EMP", 5),
)
ATMS = Entity(
    "AtmLocations",
    ("atm_id",),
    dict(
        atm_id=TEXT,
        branch_id=TEXT,
        address=TEXT,
        city=TEXT,
        latitude=REAL,
        longitude=REAL,
        available_24h=INTEGER,
        withdrawal_fee=AMOUNT,
        deposit_enabled=INTEGER,
        status=TEXT,
    ),
    IdFormat("ATM", 4),
)

# Entities used by reports and analyses.
CORE_ENTITIES = (
    CUSTOMERS,
    ACCOUNTS,
    LOANS,
    CARDS,
    INVESTMENTS,
    PENDING_TRANSACTIONS,
    FAILED_TRANSACTIONS,
    BRANCHES,
    EMPLOYEES,
    ATMS,
)

# Entities imported and staged for ad hoc SQL queries.
SUPPORTING_ENTITIES = (
    Entity(
        "CustomerDocuments",
        ("document_id",),
        dict(
            document_id=TEXT,
            customer_id=TEXT,
            document_type=TEXT,
            file_path=TEXT,
            upload_date=DATE,
            verified=INTEGER,
            expiry_date=DATE,
        ),
    ),
    Entity(
        "CustomerPreferences",
        ("preference_id",),
        dict(
            preference_id=TEXT,
            customer_id=TEXT,
            language=TEXT,
            comm_channel=TEXT,
            marketing_opt_in=INTEGER,
            accessibility=TEXT,
        ),
    ),
    Entity(
        "AccountStatements",
        ("account_id", "statement_date"),
        dict(
            statement_id=TEXT,
            account_id=TEXT,
            statement_date=DATE,
            opening_balance=AMOUNT,
            closing_balance=AMOUNT,
            total_credits=AMOUNT,
            total_debits=AMOUNT,
            transaction_count=INTEGER,
        ),
    ),
    Entity(
        "AccountLimits",
        ("account_id", "effective_date"),
        dict(
            limit_id=TEXT,
            account_id=TEXT,
            daily_withdrawal=AMOUNT,
            daily_transfer=AMOUNT,
            overdraft_limit=AMOUNT,
            effective_date=DATE,
        ),
    ),
    Entity(
        "AccountBeneficiaries",
        ("beneficiary_id",),
        dict(
            beneficiary_id=TEXT,
            account_id=TEXT,
            beneficiary_name=TEXT,
            beneficiary_acc=TEXT,
            bank_code=TEXT,
            nickname=TEXT,
            added_date=DATE,
            status=TEXT,
        ),
    ),
    Entity(
        "RecurringPayments",
        ("payment_id",),
        dict(
            payment_id=TEXT,
            account_id=TEXT,
            amount=AMOUNT,
            currency=TEXT,
            frequency=TEXT,
            next_execution=DATE,
            beneficiary_id=TEXT,
            description=TEXT,
            status=TEXT,
            created_date=DATE,
        ),
    ),
    Entity(
        "TransactionDisputes",
        ("dispute_id",),
        dict(
            dispute_id=TEXT,
            transaction_id=TEXT,
            account_id=TEXT,
            reason=TEXT,
            description=TEXT,
            status=TEXT,
            filed_date=DATE,
            resolution_date=DATE,
            refund_amount=AMOUNT,
        ),
    ),
    Entity(
        "SavingsGoals",
        ("goal_id",),
        dict(
            goal_id=TEXT,
            account_id=TEXT,
            goal_name=TEXT,
            target_amount=AMOUNT,
            current_amount=AMOUNT,
            target_date=DATE,
            status=TEXT,
            created_date=DATE,
        ),
    ),
    Entity(
        "AuditLog",
        ("log_id",),
        dict(
            log_id=TEXT,
            employee_id=TEXT,
            customer_id=TEXT,
            action_type=TEXT,
            table_affected=TEXT,
            record_id=TEXT,
            old_value=TEXT,
            new_value=TEXT,
            timestamp=TIME,
            ip_address=TEXT,
        ),
    ),
    Entity(
        "MonthlyBalances",
        ("account_id", "month"),
        dict(
            account_id=TEXT,
            month=TEXT,
            avg_balance=AMOUNT,
            min_balance=AMOUNT,
            max_balance=AMOUNT,
            end_balance=AMOUNT,
        ),
    ),
    Entity(
        "CategorySpending",
        ("account_id", "category", "month"),
        dict(
            account_id=TEXT,
            category=TEXT,
            month=TEXT,
            total_amount=AMOUNT,
            transaction_count=INTEGER,
            avg_transaction=AMOUNT,
        ),
    ),
    Entity(
        "MerchantFrequency",
        ("account_id", "merchant_name"),
        dict(
            account_id=TEXT,
            merchant_name=TEXT,
            visit_count=INTEGER,
            total_spent=AMOUNT,
            avg_transaction=AMOUNT,
            first_visit=DATE,
            last_visit=DATE,
        ),
    ),
)

ENTITIES = {entity.name: entity for entity in CORE_ENTITIES + SUPPORTING_ENTITIES}
DEFAULT_KEYS: MergeKeys = {name: entity.key for name, entity in ENTITIES.items()}

# (child, parent) pairs: the child references the parent's key column. Not enforced on load.
FOREIGN_KEYS = (
    (ACCOUNTS, CUSTOMERS),
    (LOANS, ACCOUNTS),
    (CARDS, ACCOUNTS),
    (INVESTMENTS, ACCOUNTS),
    (PENDING_TRANSACTIONS, ACCOUNTS),
    (FAILED_TRANSACTIONS, ACCOUNTS),
    (ACCOUNTS, BRANCHES),
    (EMPLOYEES, BRANCHES),
    (ATMS, BRANCHES),
)


def get_declared_types(entity: str) -> Mapping[str, str]:
    """Return column types by lowercase name. Empty for an unregistered entity, whose columns remain strings."""
    return ENTITIES[entity].columns if entity in ENTITIES else {}


def parse_merge_keys(config_json: str) -> MergeKeys:
    """Return the default merge keys, overridden by a JSON object such as {"FraudAlerts": ["alert_id"]}.

    Entries starting with an underscore are comments. An empty list means the merge compares entire rows.
    """
    config = json.loads(config_json)
    overrides = {entity: config[entity] for entity in business_columns(config)}
    for entity, key in overrides.items():
        if not isinstance(key, list) or not all(
            isinstance(column, str) for column in key
        ):
            raise ValueError(
                f"The key of {entity} must be a list of column names, not {key!r}"
            )
    return {**DEFAULT_KEYS, **overrides}
