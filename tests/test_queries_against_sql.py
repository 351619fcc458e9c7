"""Tests that each query with an equivalent SQL statement matches DuckDB's result for that statement."""

import pytest

from ledgerloom.queries.catalog import QUERIES
from ledgerloom.queries.statements import get_equivalent_statements
from ledgerloom.session import run_in_parallel
from tests.helpers import assert_matches_sql

SQL_STATEMENTS = get_equivalent_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_equivalent_sql(spark, extracts, name):
    # Statements that guarantee row order have ORDER BY at the start of a line.
    is_ordered = "\nORDER BY" in SQL_STATEMENTS[name]

    def check_dataset(dataset):
        try:
            assert_matches_sql(
                QUERIES[name](spark, extracts[dataset]),
                SQL_STATEMENTS[name],
                extracts[dataset],
                is_ordered,
            )
        except Exception as error:
            error.add_note(f"on the {dataset} extracts")
            raise

    run_in_parallel(spark, check_dataset, ["realistic", "awkward", "empty"])
