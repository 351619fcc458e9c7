"""Tests for user-supplied ad hoc SQL."""

import pytest

from ledgerloom.plans.console import PRESETS, SqlError, reporting_errors
from ledgerloom.queries.dashboard import adhoc_sql
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize("preset", PRESETS)
def test_every_preset_runs(spark, extracts, preset):
    assert adhoc_sql(spark, extracts["awkward"], PRESETS[preset]).count() > 0


def test_binds_parameters_and_does_not_leak_temp_views(spark, warehouse):
    warehouse.table("stgThings").append(spark.range(5))
    statement = "SELECT id, :note FROM STGTHINGS WHERE id > :least"
    assert collect_sorted_rows(
        adhoc_sql(spark, warehouse.path, statement, {"least": 3, "note": "it's"})
    ) == [(4, "it's")]
    assert collect_sorted_rows(
        adhoc_sql(spark, warehouse.path, "SHOW TABLES"), "tableName"
    ) == [("stgthings",)]
    assert not spark.catalog.tableExists("stgThings")


@pytest.mark.parametrize(
    ("statement", "condition"),
    [
        ("  ", None),
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT * FROM stgNothing", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT nothing FROM stgLoans", "UNRESOLVED_COLUMN.WITH_SUGGESTION"),
        ("SELECT 1 / principal FROM stgLoans", "DIVIDE_BY_ZERO"),
    ],
)
def test_failed_statement_raises_sql_error_with_condition(
    spark, extracts, statement, condition
):
    with pytest.raises(SqlError) as exc_info, reporting_errors():
        adhoc_sql(spark, extracts["awkward"], statement).collect()
    assert exc_info.value.condition == condition


@pytest.mark.parametrize("verb", ["INTO", "OVERWRITE"])
def test_tables_are_read_only(spark, warehouse, verb):
    warehouse.table("stgThings").append(spark.range(2))
    with pytest.raises(SqlError):
        adhoc_sql(spark, warehouse.path, f"INSERT {verb} stgThings VALUES (9)")
    assert collect_sorted_rows(warehouse.read("stgThings")) == [(0,), (1,)]
