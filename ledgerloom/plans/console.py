"""Ad hoc Spark SQL queries that reference tables by their warehouse names."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ledgerloom.functions.casts import quoted
from ledgerloom.plans.inventory import get_layer
from ledgerloom.session import create_local_df
from ledgerloom.sources.tables import Tables

CATALOG_VIEW = "_tables"

PRESETS = {
    "all_tables": f"SELECT table_name, layer FROM {CATALOG_VIEW} ORDER BY table_name",
    "customer_segments": "SELECT segment, count(*) AS row_count FROM stgCustomerProfiles GROUP BY ALL",
    "account_balances": """
        SELECT account_type, sum(balance) AS total, try_divide(double(sum(balance)), count(balance)) AS mean
        FROM stgAccountProducts GROUP BY ALL""",
    "loan_totals": "SELECT loan_type, count(*) AS row_count, sum(principal) AS total FROM stgLoans GROUP BY ALL",
    "failed_transactions": """
        SELECT error_code, count(*) AS row_count FROM stgFailedTransactions
        GROUP BY ALL ORDER BY row_count DESC, error_code""",
    "load_log": "SELECT * FROM _etl_log ORDER BY id DESC LIMIT 20",
}


class SqlError(ValueError):
    """Raised when a SQL statement fails. `condition` is the Spark error condition, if any."""

    def __init__(self, message: str, condition: str | None = None):
        super().__init__(message)
        self.condition = condition


def run_sql(
    tables: Tables, statement: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Plan a SQL statement, binding `args` to its :name parameters. Raises SqlError if it is invalid.

    Referenced tables are registered as read-only temporary views in `tables.spark`.
    """
    if not statement.strip():
        raise SqlError("The statement is empty")
    table_names = tables.names()
    query_text = f"{statement} {args}".lower()
    for name in table_names:
        if name.lower() in query_text or query_text.lstrip().startswith("show"):
            # The no-op filter makes the view read-only: a view of a bare Parquet relation would accept INSERT.
            tables.read(name).filter("true").createOrReplaceTempView(quoted(name))
    if CATALOG_VIEW in query_text:
        catalog = [(name, get_layer(name)) for name in table_names]
        create_local_df(
            tables.spark, catalog, "table_name string, layer string"
        ).createOrReplaceTempView(CATALOG_VIEW)
    with reporting_errors():
        return tables.spark.sql(statement, args=dict(args or {}))


@contextmanager
def reporting_errors() -> Iterator[None]:
    """Re-raise Spark exceptions as a one-line SqlError. Wrap actions in it to also catch runtime data errors."""
    try:
        yield
    except PySparkException as error:
        raise SqlError(
            str(error).strip().partition("\n")[0], error.getCondition()
        ) from error
